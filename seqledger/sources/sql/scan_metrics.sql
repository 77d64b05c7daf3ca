-- All metric rows aligned by header, with the headers present in each file.
SELECT regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, regexp_extract(x.path, '[^/]*$') AS metric_file, x.sample AS SAMPLE,
       map_from_entries(list_transform(list_filter([{'k': 'INPUT', 'v': CASE WHEN x.input IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.input END, 'p': h.has_input}, {'k': 'RAW READS', 'v': CASE WHEN x.raw_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.raw_reads END, 'p': h.has_raw_reads}, {'k': 'TRIMMED READS', 'v': CASE WHEN x.trimmed_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.trimmed_reads END, 'p': h.has_trimmed_reads}, {'k': 'PCT KEPT', 'v': CASE WHEN x.pct_kept IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.pct_kept END, 'p': h.has_pct_kept}, {'k': 'ADAPTER', 'v': CASE WHEN x.adapter IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.adapter END, 'p': h.has_adapter}, {'k': 'VERSION', 'v': CASE WHEN x.version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.version END, 'p': h.has_version}], lambda e: e.p), lambda e: {'k': e.k, 'v': e.v})) AS cells
FROM cleaning_metrics x JOIN (SELECT path, bool_or(input IS NOT NULL) AS has_input, bool_or(raw_reads IS NOT NULL) AS has_raw_reads, bool_or(trimmed_reads IS NOT NULL) AS has_trimmed_reads, bool_or(pct_kept IS NOT NULL) AS has_pct_kept, bool_or(adapter IS NOT NULL) AS has_adapter, bool_or(version IS NOT NULL) AS has_version FROM cleaning_metrics GROUP BY path) h ON h.path = x.path
UNION ALL
SELECT regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, regexp_extract(x.path, '[^/]*$') AS metric_file, x.sample AS SAMPLE,
       map_from_entries(list_transform(list_filter([{'k': 'READ', 'v': CASE WHEN x.read IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.read END, 'p': h.has_read}, {'k': 'COVERAGE', 'v': CASE WHEN x.coverage IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.coverage END, 'p': h.has_coverage}, {'k': 'AVG DEPTH', 'v': CASE WHEN x.avg_depth IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.avg_depth END, 'p': h.has_avg_depth}, {'k': 'MAPPED READS', 'v': CASE WHEN x.mapped_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.mapped_reads END, 'p': h.has_mapped_reads}, {'k': 'REF', 'v': CASE WHEN x.ref IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.ref END, 'p': h.has_ref}], lambda e: e.p), lambda e: {'k': e.k, 'v': e.v})) AS cells
FROM alignment_metrics x JOIN (SELECT path, bool_or(read IS NOT NULL) AS has_read, bool_or(coverage IS NOT NULL) AS has_coverage, bool_or(avg_depth IS NOT NULL) AS has_avg_depth, bool_or(mapped_reads IS NOT NULL) AS has_mapped_reads, bool_or(ref IS NOT NULL) AS has_ref FROM alignment_metrics GROUP BY path) h ON h.path = x.path
UNION ALL
SELECT regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(x.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, regexp_extract(x.path, '[^/]*$') AS metric_file, x.sample AS SAMPLE,
       map_from_entries(list_transform(list_filter([{'k': 'MUTATIONS', 'v': CASE WHEN x.mutations IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.mutations END, 'p': h.has_mutations}, {'k': 'MUT SYN', 'v': CASE WHEN x.mut_syn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.mut_syn END, 'p': h.has_mut_syn}, {'k': 'MUT NSYN', 'v': CASE WHEN x.mut_nsyn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.mut_nsyn END, 'p': h.has_mut_nsyn}, {'k': 'SUB CLONAL', 'v': CASE WHEN x.sub_clonal IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.sub_clonal END, 'p': h.has_sub_clonal}, {'k': 'INDELS', 'v': CASE WHEN x.indels IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.indels END, 'p': h.has_indels}, {'k': 'VERSION', 'v': CASE WHEN x.version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE x.version END, 'p': h.has_version}], lambda e: e.p), lambda e: {'k': e.k, 'v': e.v})) AS cells
FROM snp_metrics x JOIN (SELECT path, bool_or(mutations IS NOT NULL) AS has_mutations, bool_or(mut_syn IS NOT NULL) AS has_mut_syn, bool_or(mut_nsyn IS NOT NULL) AS has_mut_nsyn, bool_or(sub_clonal IS NOT NULL) AS has_sub_clonal, bool_or(indels IS NOT NULL) AS has_indels, bool_or(version IS NOT NULL) AS has_version FROM snp_metrics GROUP BY path) h ON h.path = x.path
