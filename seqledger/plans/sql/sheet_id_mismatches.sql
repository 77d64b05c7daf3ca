-- Analysis IDs that miss their sheet row only for lack of sanitising.
WITH ids AS (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID FROM metadata_sheet WHERE sample_id IS NOT NULL UNION ALL SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') FROM assigned_sheet WHERE sample_id IS NOT NULL)
SELECT a.SAMPLE_ID, a.sanitized_id, a.runs, s.sheet_rows
FROM (SELECT SAMPLE_ID, regexp_replace(SAMPLE_ID, '[^A-Za-z0-9_]+', '', 'g') AS sanitized_id, count(DISTINCT CGS_Number) AS runs FROM (@analysis_rows@) x
      WHERE SAMPLE_ID NOT IN (SELECT SAMPLE_ID FROM ids) GROUP BY 1, 2) a
JOIN (SELECT SAMPLE_ID AS sanitized_id, count(*) AS sheet_rows FROM ids GROUP BY 1) s USING (sanitized_id)
