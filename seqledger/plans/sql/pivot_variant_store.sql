-- Variant cells pivoted back to one row per (load, entity, line).
SELECT * FROM (@variant_lines@) v
