SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, sample AS SAMPLE,
       avg(TRY_CAST(CASE WHEN coverage IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE coverage END AS DOUBLE)) AS COVERAGE,
       avg(TRY_CAST(CASE WHEN avg_depth IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE avg_depth END AS DOUBLE)) AS "AVG DEPTH",
       avg(TRY_CAST(CASE WHEN mapped_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE mapped_reads END AS DOUBLE)) AS "MAPPED READS"
FROM alignment_metrics WHERE sample IS NOT NULL GROUP BY ALL
