-- Files below <root>/<run>/analyzed_data/<grouping>/<folder>/ with their scope.
SELECT path, size_bytes, modified_at,
       regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 1) AS root,
       regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run,
       regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping,
       regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder,
       regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 5) AS rest,
       regexp_extract(path, '[^/]*$') AS name
FROM run_files
WHERE regexp_matches(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$')
