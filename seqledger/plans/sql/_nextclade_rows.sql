SELECT regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, seq_name AS SAMPLE, CASE WHEN contains(seq_name, '_') THEN regexp_replace(regexp_replace(seq_name, '^[^_]*_', ''), '_[^_]*$', '') END AS SAMPLE_ID,
       CASE WHEN substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE substitutions END AS "substitutions", CASE WHEN aa_substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE aa_substitutions END AS "aaSubstitutions"
FROM nextclade_calls n JOIN (@chosen_files@) c ON c.path = n.path AND c.kind = 'nextclade'
WHERE seq_name IS NOT NULL
