-- Lineage and clade calls of each grouping joined on the raw name.
SELECT * FROM (@lineage_calls@) l
