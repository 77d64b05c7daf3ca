-- Samples linked by substitution sets differing in at most one element, as components.
WITH RECURSIVE p AS (
  SELECT SAMPLE_ID, list_sort(list_distinct(list(tok))) AS toks
  FROM (SELECT SAMPLE_ID, unnest(string_split(substitutions, ',')) AS tok FROM (@nextclade_sample_rows@) r WHERE substitutions IS NOT NULL) t
  WHERE tok <> '' GROUP BY SAMPLE_ID
),
e AS (
  SELECT a.SAMPLE_ID AS x, b.SAMPLE_ID AS y FROM p a JOIN p b ON a.SAMPLE_ID <> b.SAMPLE_ID
  AND abs(len(a.toks) - len(b.toks)) <= 1
  AND len(list_distinct(list_concat(a.toks, b.toks))) - len(list_intersect(a.toks, b.toks)) <= 1
),
cc(id, label) AS (
  SELECT SAMPLE_ID, SAMPLE_ID FROM p
  UNION
  SELECT e.y, cc.label FROM cc JOIN e ON e.x = cc.id
),
comp AS (SELECT id, min(label) AS c FROM cc GROUP BY id),
sizes AS (SELECT c, count(*) AS n FROM comp GROUP BY c)
SELECT id AS SAMPLE_ID, c AS cluster_id, n AS cluster_size FROM comp JOIN sizes USING (c) WHERE n >= 2
