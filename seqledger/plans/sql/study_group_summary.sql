-- Distinct samples and lineages per study group and treatment status.
SELECT a.CGS_Number AS run, s."GROUP", s.RX_STATUS, count(DISTINCT a.SAMPLE_ID) AS samples,
       string_agg(DISTINCT a."Lineage", ',' ORDER BY a."Lineage") AS lineages
FROM (@analysis_rows@) a
JOIN (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, "group" AS "GROUP", rx_status AS RX_STATUS FROM study_sheet WHERE sample_id IS NOT NULL) s
  ON s.SAMPLE_ID = a.SAMPLE_ID
WHERE a.CGS_Number IS NOT NULL
GROUP BY 1, 2, 3
