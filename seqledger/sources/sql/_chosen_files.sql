-- Lineage-call (results*) and clade-call (nextclade*) candidates per folder and the chosen one.
SELECT run, grouping, folder, kind, count(*) AS candidates, arg_min(path, name) AS path
FROM (
  SELECT *, CASE WHEN starts_with(name, 'results') THEN 'pangolin'
                 WHEN starts_with(name, 'nextclade') THEN 'nextclade' END AS kind
  FROM (@data_files@) f
  WHERE NOT contains(rest, '/')
) c
WHERE kind IS NOT NULL
GROUP BY run, grouping, folder, kind
