SELECT m.run, m.grouping, m.folder,
       coalesce(g.names, '') AS GENBANK_REFERENCE_FILE, coalesce(g.n, 0) AS gb_files
FROM (SELECT DISTINCT run, grouping, folder FROM (@data_files@) f WHERE regexp_matches(rest, '^_metrics/[^/]+$')) m
LEFT JOIN (
  SELECT run, grouping, folder, string_agg(name, '' ORDER BY name) AS names, count(*) AS n
  FROM (@data_files@) f WHERE NOT contains(rest, '/') AND ends_with(name, '.gb')
  GROUP BY run, grouping, folder
) g USING (run, grouping, folder)
