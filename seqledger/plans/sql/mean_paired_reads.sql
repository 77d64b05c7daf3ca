-- Alignment metrics averaged over the reads of each sample.
SELECT * FROM (@mean_paired_reads@) m
