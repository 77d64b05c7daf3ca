-- Distinct samples per run and lineage.
SELECT run, lineage, count(DISTINCT SAMPLE_ID) AS samples FROM (@pangolin_sample_calls@) c GROUP BY run, lineage
