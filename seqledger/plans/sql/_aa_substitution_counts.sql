SELECT mutation, split_part(mutation, ':', 1) AS gene, count(DISTINCT SAMPLE_ID) AS samples, count(DISTINCT run) AS runs
FROM (SELECT run, SAMPLE_ID, unnest(string_split(aaSubstitutions, ',')) AS mutation FROM (@nextclade_sample_rows@) x WHERE aaSubstitutions IS NOT NULL) t
WHERE mutation <> '' GROUP BY mutation
