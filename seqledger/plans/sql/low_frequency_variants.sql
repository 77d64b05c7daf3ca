-- Sub-clonal low-frequency variant lines per variant file.
SELECT run, grouping, folder, SAMPLE_ID, count(*) AS total, count(CASE WHEN regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(FREQ AS DOUBLE) END) AS parsed,
       count(*) FILTER (WHERE CASE WHEN regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(FREQ AS DOUBLE) END >= 0.05 AND CASE WHEN regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(FREQ AS DOUBLE) END < 0.5) AS low
FROM (@variant_rows@) v GROUP BY ALL
