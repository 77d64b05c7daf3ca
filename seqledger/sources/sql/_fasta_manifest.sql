SELECT regexp_extract(path, '^(.*?)/([^/]+)/Analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run,
       regexp_extract(path, '^(.*?)/([^/]+)/Analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping,
       regexp_extract(path, '^(.*?)/([^/]+)/Analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder,
       path AS FASTA_PATH,
       CASE WHEN contains(b, '_') THEN regexp_replace(regexp_replace(b, '^[^_]*_', ''), '_[^_]*$', '') END AS SAMPLE_ID
FROM (SELECT path, regexp_extract(path, '[^/]*$') AS b FROM run_files) r
WHERE contains(path, '/Analyzed_data/') AND contains(path, '/_genomes/') AND ends_with(path, '.fasta')
