-- Zero-size files that a load reads.
SELECT r.path, k.kind, regexp_extract(r.path, '^(.*?)/([^/]+)/analyzed_data/', 2) AS run, r.modified_at
FROM (
  SELECT path, 'metrics' AS kind FROM (@data_files@) f
    WHERE rest IN ('_metrics/01_Cleaning.met', '_metrics/02_Aligned.met', '_metrics/03_SNP_Table.met')
  UNION ALL
  SELECT path, 'variants' FROM (@data_files@) f
    WHERE regexp_matches(rest, '^_snps/[^/]+$') AND ends_with(name, '.snp') AND NOT ends_with(name, 'snpSummary.snp')
  UNION ALL
  SELECT path, kind FROM (@chosen_files@) c
) k JOIN run_files r ON r.path = k.path
WHERE r.size_bytes = 0
