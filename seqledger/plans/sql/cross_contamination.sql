-- Pairs of variant files of one folder where minor mutations of one are major in the other.
WITH m AS (
  SELECT run, grouping, folder, SAMPLE_ID, BASE, SNP, max(CAST(FREQ AS DOUBLE)) AS f
  FROM (SELECT * FROM (@variant_rows@) v WHERE regexp_matches(FREQ, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) v
  WHERE "TYPE" = 'SNP' AND BASE IS NOT NULL AND SNP IS NOT NULL GROUP BY ALL),
n AS (SELECT run, grouping, folder, SAMPLE_ID, count(*) AS minor FROM m WHERE f >= 0.05 AND f < 0.5 GROUP BY ALL)
SELECT a.run, a.grouping, a.folder, a.SAMPLE_ID, b.SAMPLE_ID AS donor, count(*) AS shared, n.minor, count(*) / n.minor AS share
FROM m a JOIN m b ON a.run = b.run AND a.grouping = b.grouping AND a.folder = b.folder AND a.BASE = b.BASE AND a.SNP = b.SNP AND a.SAMPLE_ID <> b.SAMPLE_ID
JOIN n ON a.run = n.run AND a.grouping = n.grouping AND a.folder = n.folder AND a.SAMPLE_ID = n.SAMPLE_ID
WHERE a.f >= 0.05 AND a.f < 0.5 AND b.f >= 0.5
GROUP BY a.run, a.grouping, a.folder, a.SAMPLE_ID, b.SAMPLE_ID, n.minor
