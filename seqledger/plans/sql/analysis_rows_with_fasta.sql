-- Report-mode analysis rows, one per genome file of the same run and sample.
SELECT a.run, a.grouping, a.folder, a.SAMPLE, a.SAMPLE_ID, a.CGS_Number, a."Lineage", a.clade, f.FASTA_PATH
FROM (@analysis_rows@) a JOIN (@fasta_manifest@) f ON f.run = a.run AND f.SAMPLE_ID = a.SAMPLE_ID
