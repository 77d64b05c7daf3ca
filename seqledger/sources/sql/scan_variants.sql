-- Rows of every per-sample variant file with scope, stem and line.
SELECT * FROM (@variant_rows@) v
