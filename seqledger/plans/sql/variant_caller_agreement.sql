-- Substitution positions of the variant caller against the clade caller.
WITH v AS (SELECT run, grouping, folder, SAMPLE_ID AS SAMPLE,
                  list_distinct(list(CASE WHEN regexp_matches(BASE, '^[+-]?[0-9]+$') THEN TRY_CAST(BASE AS INTEGER) END) FILTER (WHERE TYPE = 'SNP' AND CASE WHEN regexp_matches(BASE, '^[+-]?[0-9]+$') THEN TRY_CAST(BASE AS INTEGER) END IS NOT NULL)) AS vs
           FROM (@variant_rows@) x GROUP BY 1, 2, 3, 4),
n AS (SELECT run, grouping, folder, SAMPLE,
             list_distinct(list(TRY_CAST(regexp_extract(tok, '([0-9]+)', 1) AS INTEGER)) FILTER (WHERE regexp_matches(tok, '[0-9]'))) AS ns
      FROM (SELECT run, grouping, folder, SAMPLE, unnest(CASE WHEN substitutions IS NULL THEN [NULL] ELSE string_split(substitutions, ',') END) AS tok
            FROM (@nextclade_rows@) y) t
      GROUP BY 1, 2, 3, 4)
SELECT run, grouping, folder, SAMPLE,
       len(list_intersect(coalesce(vs, []), coalesce(ns, []))) AS both,
       len(list_filter(coalesce(vs, []), lambda x: NOT list_contains(coalesce(ns, []), x))) AS only_variants,
       len(list_filter(coalesce(ns, []), lambda x: NOT list_contains(coalesce(vs, []), x))) AS only_nextclade,
       CASE WHEN len(list_distinct(list_concat(coalesce(vs, []), coalesce(ns, [])))) > 0
            THEN len(list_intersect(coalesce(vs, []), coalesce(ns, []))) / len(list_distinct(list_concat(coalesce(vs, []), coalesce(ns, [])))) END AS jaccard
FROM v JOIN n USING (run, grouping, folder, SAMPLE)
