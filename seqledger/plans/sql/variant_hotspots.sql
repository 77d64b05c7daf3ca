-- High-frequency substitution positions per gene.
SELECT FEATURE, CASE WHEN regexp_matches(BASE, '^[+-]?[0-9]+$') THEN TRY_CAST(BASE AS INTEGER) END AS position, count(DISTINCT (run, grouping, folder, SAMPLE_ID)) AS files, avg(CASE WHEN regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(FREQ AS DOUBLE) END) AS mean_freq
FROM (@variant_rows@) v
WHERE TYPE = 'SNP' AND CASE WHEN regexp_matches(BASE, '^[+-]?[0-9]+$') THEN TRY_CAST(BASE AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(FREQ AS DOUBLE) END >= 0.5
GROUP BY ALL
