-- Samples listed more than once in one file, and whether the copies are identical.
SELECT a.path, a.sample, a.rows, v.versions = 1 AS identical FROM
  (SELECT path, sample AS sample, count(*) AS rows FROM cleaning_metrics WHERE sample IS NOT NULL AND sample NOT IN ('Sample', 'Sequence') GROUP BY ALL HAVING count(*) >= 2) a
  JOIN (SELECT path, sample AS sample, count(*) AS versions FROM (SELECT DISTINCT * FROM cleaning_metrics WHERE sample IS NOT NULL AND sample NOT IN ('Sample', 'Sequence')) d GROUP BY ALL) v
  USING (path, sample)
UNION ALL
SELECT a.path, a.sample, a.rows, v.versions = 1 AS identical FROM
  (SELECT path, sample AS sample, count(*) AS rows FROM snp_metrics WHERE sample IS NOT NULL AND sample NOT IN ('Sample', 'Sequence') GROUP BY ALL HAVING count(*) >= 2) a
  JOIN (SELECT path, sample AS sample, count(*) AS versions FROM (SELECT DISTINCT * FROM snp_metrics WHERE sample IS NOT NULL AND sample NOT IN ('Sample', 'Sequence')) d GROUP BY ALL) v
  USING (path, sample)
UNION ALL
SELECT a.path, a.sample, a.rows, v.versions = 1 AS identical FROM
  (SELECT path, sequence_name AS sample, count(*) AS rows FROM pangolin_calls WHERE sequence_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) a
  JOIN (SELECT path, sequence_name AS sample, count(*) AS versions FROM (SELECT DISTINCT * FROM pangolin_calls WHERE sequence_name IS NOT NULL) d GROUP BY ALL) v
  USING (path, sample)
UNION ALL
SELECT a.path, a.sample, a.rows, v.versions = 1 AS identical FROM
  (SELECT path, seq_name AS sample, count(*) AS rows FROM nextclade_calls WHERE seq_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) a
  JOIN (SELECT path, seq_name AS sample, count(*) AS versions FROM (SELECT DISTINCT * FROM nextclade_calls WHERE seq_name IS NOT NULL) d GROUP BY ALL) v
  USING (path, sample)
