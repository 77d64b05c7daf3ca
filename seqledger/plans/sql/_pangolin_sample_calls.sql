SELECT regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, CASE WHEN contains(sequence_name, '_') THEN regexp_replace(regexp_replace(sequence_name, '^[^_]*_', ''), '_[^_]*$', '') END AS SAMPLE_ID, lineage
FROM pangolin_calls p JOIN (@chosen_files@) c ON c.path = p.path AND c.kind = 'pangolin'
WHERE sequence_name IS NOT NULL AND sequence_name NOT IN ('NC_045512.2', 'NC_045512.2_v4') AND contains(sequence_name, '_')
  AND lineage IS NOT NULL AND lineage NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None')
