SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS SAMPLE_ID,
       line_no AS SEQ, CASE WHEN type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE type END AS "TYPE", CASE WHEN base IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE base END AS "BASE", CASE WHEN snp IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE snp END AS "SNP", CASE WHEN freq IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE freq END AS "FREQ", CASE WHEN codon IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE codon END AS "CODON", CASE WHEN feature IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE feature END AS "FEATURE", CASE WHEN depth IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE depth END AS "DEPTH", CASE WHEN del IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE del END AS "DEL", CASE WHEN ins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE ins END AS "INS", CASE WHEN scd IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE scd END AS "SCD", CASE WHEN note IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE note END AS "NOTE"
FROM variant_calls
WHERE regexp_matches(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$') AND regexp_matches(regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 5), '^_snps/[^/]+$')
  AND ends_with(path, '.snp') AND NOT ends_with(path, 'snpSummary.snp')
