-- Everything known about each sample ID across runs.
SELECT SAMPLE_ID, coalesce(string_agg(DISTINCT CGS_Number, ',' ORDER BY CGS_Number), '') AS runs, count(*) AS analyses,
       count(DISTINCT (run, grouping)) AS groupings,
       string_agg(DISTINCT "Lineage", ',' ORDER BY "Lineage") AS lineages, string_agg(DISTINCT clade, ',' ORDER BY clade) AS clades,
       min(CGS_Number) AS first_run, max(CGS_Number) AS last_run
FROM (@analysis_rows@) a GROUP BY SAMPLE_ID
