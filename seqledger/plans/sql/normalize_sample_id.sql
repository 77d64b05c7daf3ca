-- Raw sample names of metric and lineage files mapped to sample IDs.
SELECT raw_name, CASE WHEN contains(raw_name, '_') THEN regexp_replace(regexp_replace(raw_name, '^[^_]*_', ''), '_[^_]*$', '') END AS SAMPLE_ID, contains(raw_name, '_') AS mapped, CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM (SELECT sample AS raw_name, 0 AS src FROM cleaning_metrics UNION ALL SELECT sample, 1 FROM alignment_metrics
      UNION ALL SELECT sample, 2 FROM snp_metrics UNION ALL SELECT sequence_name, 3 FROM pangolin_calls
      UNION ALL SELECT seq_name, 4 FROM nextclade_calls) n
WHERE raw_name IS NOT NULL GROUP BY raw_name
