-- The positive control of every analysed folder.
WITH f AS (SELECT DISTINCT run, grouping, folder FROM (@data_files@) d WHERE regexp_matches(rest, '^_(metrics|snps)/[^/]+$'))
SELECT f.run, f.grouping, f.folder, c.coverage, coalesce(v.n, 0) AS variant_lines, l.lineages
FROM f
LEFT JOIN (SELECT run, grouping, folder, avg(COVERAGE) AS coverage FROM (@mean_paired_reads@) m
           WHERE CASE WHEN contains(SAMPLE, '_') THEN regexp_replace(regexp_replace(SAMPLE, '^[^_]*_', ''), '_[^_]*$', '') END = 'POSCTRL' GROUP BY 1, 2, 3) c USING (run, grouping, folder)
LEFT JOIN (SELECT run, grouping, folder, count(*) AS n FROM (@variant_rows@) v WHERE CASE WHEN contains(SAMPLE_ID, '_') THEN regexp_replace(regexp_replace(SAMPLE_ID, '^[^_]*_', ''), '_[^_]*$', '') END = 'POSCTRL' GROUP BY 1, 2, 3) v
  USING (run, grouping, folder)
LEFT JOIN (SELECT run, grouping, string_agg(DISTINCT "Lineage", ',' ORDER BY "Lineage") AS lineages FROM (@lineage_calls@) x
           WHERE CASE WHEN contains(SAMPLE, '_') THEN regexp_replace(regexp_replace(SAMPLE, '^[^_]*_', ''), '_[^_]*$', '') END = 'POSCTRL' GROUP BY 1, 2) l USING (run, grouping)
