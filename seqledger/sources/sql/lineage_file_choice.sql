-- Chosen lineage-call and clade-call file per data folder; null path when none.
SELECT d.run, d.grouping, d.folder, k.kind, coalesce(c.candidates, 0) AS candidates, c.path
FROM (SELECT DISTINCT run, grouping, folder FROM (@data_files@) f) d
CROSS JOIN (VALUES ('pangolin'), ('nextclade')) k(kind)
LEFT JOIN (@chosen_files@) c USING (run, grouping, folder, kind)
