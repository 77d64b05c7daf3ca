SELECT run, grouping, coalesce(metrics_folder, pangolin_folder, nextclade_folder) AS folder, SAMPLE,
       CASE WHEN contains(SAMPLE, '_') THEN regexp_replace(regexp_replace(SAMPLE, '^[^_]*_', ''), '_[^_]*$', '') END AS SAMPLE_ID, "INPUT", "RAW READS", "TRIMMED READS", "PCT KEPT", "ADAPTER", "VERSION_x", "COVERAGE", "AVG DEPTH", "MAPPED READS", "MUTATIONS", "MUT SYN", "MUT NSYN", "SUB CLONAL", "INDELS", "VERSION_y", CGS_Number, GENBANK_REFERENCE_FILE, "clade", "qc.overallScore", "totalSubstitutions", "totalAminoacidSubstitutions", "substitutions", "deletions", "insertions", "aaSubstitutions", "aaDeletions", "qc.privateMutations.total", "Lineage", "Ambiguity score", "Scorpio call", "Scorpio support", "pangolin version", "pangoLEARN version"
FROM (SELECT * EXCLUDE (folder), folder AS metrics_folder FROM (@sample_metrics@) s) m
FULL JOIN (@lineage_calls@) l USING (run, grouping, SAMPLE)
