-- Analysed folders with their metrics and variant directories.
SELECT run, grouping, folder,
  min(CASE WHEN regexp_matches(rest, '^_metrics/[^/]+$')
      THEN root || '/' || run || '/analyzed_data/' || grouping || '/' || folder || '/_metrics' END) AS metrics_dir,
  min(CASE WHEN regexp_matches(rest, '^_snps/[^/]+$')
      THEN root || '/' || run || '/analyzed_data/' || grouping || '/' || folder || '/_snps' END) AS snps_dir,
  count(*) FILTER (WHERE regexp_matches(rest, '^_metrics/[^/]+$')) AS metric_files,
  count(*) FILTER (WHERE regexp_matches(rest, '^_snps/[^/]+$') AND ends_with(name, '.snp')
                   AND NOT ends_with(name, 'snpSummary.snp')) AS snp_files
FROM (@data_files@) f
WHERE regexp_matches(rest, '^_(metrics|snps)/[^/]+$')
GROUP BY run, grouping, folder
