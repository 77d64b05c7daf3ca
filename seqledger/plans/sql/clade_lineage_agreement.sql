-- Lineage against clade calls.
SELECT "Lineage", clade, rows, runs, rows / sum(rows) OVER (PARTITION BY "Lineage") AS share
FROM (SELECT "Lineage", clade, count(*) AS rows, count(DISTINCT run) AS runs FROM (@lineage_calls@) l
      WHERE "Lineage" IS NOT NULL AND clade IS NOT NULL GROUP BY ALL) p
