-- Per-sample variant files, summary files excluded.
SELECT run, grouping, folder, path, regexp_replace(name, '\.[^.]*$', '') AS SAMPLE_ID, size_bytes
FROM (@data_files@) f
WHERE regexp_matches(rest, '^_snps/[^/]+$') AND ends_with(name, '.snp') AND NOT ends_with(name, 'snpSummary.snp')
