-- Share of each lineage's samples carrying each substitution.
WITH r AS (SELECT "Lineage" AS lineage, SAMPLE_ID, "aaSubstitutions" AS aa FROM (@analysis_rows@) a
           WHERE "Lineage" IS NOT NULL AND "aaSubstitutions" IS NOT NULL)
SELECT p.lineage, p.mutation, p.samples, p.samples / n.n AS share
FROM (SELECT lineage, mutation, count(DISTINCT SAMPLE_ID) AS samples
      FROM (SELECT lineage, SAMPLE_ID, unnest(string_split(aa, ',')) AS mutation FROM r) t WHERE mutation <> '' GROUP BY 1, 2) p
JOIN (SELECT lineage, count(DISTINCT SAMPLE_ID) AS n FROM r GROUP BY 1) n USING (lineage)
