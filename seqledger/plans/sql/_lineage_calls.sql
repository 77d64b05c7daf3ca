SELECT run, grouping, SAMPLE, pangolin_folder, nextclade_folder, "clade", "qc.overallScore", "totalSubstitutions", "totalAminoacidSubstitutions", "substitutions", "deletions", "insertions", "aaSubstitutions", "aaDeletions", "qc.privateMutations.total", "Lineage", "Ambiguity score", "Scorpio call", "Scorpio support", "pangolin version", "pangoLEARN version"
FROM (
  SELECT regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(p.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS pangolin_folder, sequence_name AS SAMPLE, CASE WHEN lineage IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE lineage END AS "Lineage", CASE WHEN ambiguity_score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE ambiguity_score END AS "Ambiguity score", CASE WHEN scorpio_call IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE scorpio_call END AS "Scorpio call", CASE WHEN scorpio_support IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE scorpio_support END AS "Scorpio support", CASE WHEN pangolin_version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE pangolin_version END AS "pangolin version", CASE WHEN pango_learn_version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE pango_learn_version END AS "pangoLEARN version"
  FROM pangolin_calls p JOIN (@chosen_files@) c ON c.path = p.path AND c.kind = 'pangolin'
  WHERE sequence_name IS NOT NULL AND sequence_name NOT IN ('NC_045512.2', 'NC_045512.2_v4')
) pa FULL JOIN (
  SELECT regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS nextclade_folder, seq_name AS SAMPLE, CASE WHEN clade IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE clade END AS "clade", CASE WHEN qc_overall_score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE qc_overall_score END AS "qc.overallScore", CASE WHEN total_substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE total_substitutions END AS "totalSubstitutions", CASE WHEN total_aminoacid_substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE total_aminoacid_substitutions END AS "totalAminoacidSubstitutions", CASE WHEN substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE substitutions END AS "substitutions", CASE WHEN deletions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE deletions END AS "deletions", CASE WHEN insertions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE insertions END AS "insertions", CASE WHEN aa_substitutions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE aa_substitutions END AS "aaSubstitutions", CASE WHEN aa_deletions IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE aa_deletions END AS "aaDeletions", CASE WHEN qc_private_mutations_total IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE qc_private_mutations_total END AS "qc.privateMutations.total"
  FROM nextclade_calls n JOIN (@chosen_files@) c ON c.path = n.path AND c.kind = 'nextclade'
  WHERE seq_name IS NOT NULL AND seq_name NOT IN ('NC_045512.2', 'NC_045512.2_v4')
) nc USING (run, grouping, SAMPLE)
