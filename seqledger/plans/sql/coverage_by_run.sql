-- Per-run coverage summary.
SELECT run, count(*) AS samples, avg(COVERAGE) AS mean_coverage, min(COVERAGE) AS min_coverage, max(COVERAGE) AS max_coverage,
       count(*) FILTER (WHERE COVERAGE < 90) AS below
FROM (@mean_paired_reads@) m WHERE COVERAGE IS NOT NULL GROUP BY run
