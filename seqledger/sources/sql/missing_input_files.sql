-- Expected inputs absent from analysed folders.
WITH folders AS (
  SELECT DISTINCT run, grouping, folder FROM (@data_files@) f WHERE regexp_matches(rest, '^_(metrics|snps)/[^/]+$')
), present AS (
  SELECT run, grouping, folder, name AS item FROM (@data_files@) f
    WHERE rest IN ('_metrics/01_Cleaning.met', '_metrics/02_Aligned.met', '_metrics/03_SNP_Table.met')
  UNION
  SELECT run, grouping, folder, CASE kind WHEN 'pangolin' THEN 'results' ELSE 'nextclade' END FROM (@chosen_files@) c
  UNION
  SELECT run, grouping, folder, 'variants' FROM (@data_files@) f
    WHERE regexp_matches(rest, '^_snps/[^/]+$') AND ends_with(name, '.snp') AND NOT ends_with(name, 'snpSummary.snp')
)
SELECT f.run, f.grouping, f.folder, i.item AS missing_item
FROM folders f
CROSS JOIN (VALUES ('01_Cleaning.met'), ('02_Aligned.met'), ('03_SNP_Table.met'), ('results'), ('nextclade'), ('variants')) i(item)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.run = f.run AND p.grouping = f.grouping AND p.folder = f.folder AND p.item = i.item)
