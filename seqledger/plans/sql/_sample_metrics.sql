SELECT run, grouping, folder, SAMPLE, "INPUT", "RAW READS", "TRIMMED READS", "PCT KEPT", "ADAPTER", "VERSION_x", "COVERAGE", "AVG DEPTH", "MAPPED READS", "MUTATIONS", "MUT SYN", "MUT NSYN", "SUB CLONAL", "INDELS", "VERSION_y", run AS CGS_Number,
       coalesce(r.GENBANK_REFERENCE_FILE, '') AS GENBANK_REFERENCE_FILE
FROM (
  SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, sample AS SAMPLE, CASE WHEN input IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE input END AS "INPUT", CASE WHEN raw_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE raw_reads END AS "RAW READS", CASE WHEN trimmed_reads IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE trimmed_reads END AS "TRIMMED READS", CASE WHEN pct_kept IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE pct_kept END AS "PCT KEPT", CASE WHEN adapter IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE adapter END AS "ADAPTER", CASE WHEN version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE version END AS "VERSION_x" FROM cleaning_metrics
  WHERE sample IS NOT NULL AND sample NOT IN ('Sample', 'Sequence')
) cl FULL JOIN (
  SELECT run, grouping, folder, SAMPLE, CAST(CAST(COVERAGE AS DECIMAL(18,4)) AS VARCHAR) AS COVERAGE,
         CAST(CAST("AVG DEPTH" AS DECIMAL(18,4)) AS VARCHAR) AS "AVG DEPTH", CAST(CAST("MAPPED READS" AS DECIMAL(18,4)) AS VARCHAR) AS "MAPPED READS"
  FROM (@mean_paired_reads@) m
) al USING (run, grouping, folder, SAMPLE) FULL JOIN (
  SELECT regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 3) AS grouping, regexp_extract(path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 4) AS folder, sample AS SAMPLE, CASE WHEN mutations IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE mutations END AS "MUTATIONS", CASE WHEN mut_syn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE mut_syn END AS "MUT SYN", CASE WHEN mut_nsyn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE mut_nsyn END AS "MUT NSYN", CASE WHEN sub_clonal IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sub_clonal END AS "SUB CLONAL", CASE WHEN indels IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE indels END AS "INDELS", CASE WHEN version IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE version END AS "VERSION_y" FROM snp_metrics WHERE sample IS NOT NULL
) sn USING (run, grouping, folder, SAMPLE)
LEFT JOIN (@reference_file_names@) r USING (run, grouping, folder)
