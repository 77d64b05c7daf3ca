-- Analysis rows whose raw name is missing or has no underscore.
SELECT run, grouping, raw_name, CASE WHEN raw_name IS NULL THEN 'null' ELSE 'no_underscore' END AS reason, count(*) AS rows
FROM (
  SELECT run, grouping, SAMPLE AS raw_name FROM (@joined_analysis@) j WHERE SAMPLE_ID IS NULL
  UNION ALL SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2), regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3), NULL FROM cleaning_metrics WHERE sample IS NULL
  UNION ALL SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2), regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3), NULL FROM alignment_metrics WHERE sample IS NULL
  UNION ALL SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2), regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3), NULL FROM snp_metrics WHERE sample IS NULL
) r GROUP BY run, grouping, raw_name
