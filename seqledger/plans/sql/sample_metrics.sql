-- Wide metrics per sample and folder.
SELECT * FROM (@sample_metrics@) s
