-- Analysed samples without exactly one genome file.
SELECT a.run, a.SAMPLE_ID, coalesce(g.genomes, 0) AS genomes, a.analyses
FROM (SELECT run, SAMPLE_ID, count(*) AS analyses FROM (@analysis_rows@) x GROUP BY 1, 2) a
LEFT JOIN (SELECT run, SAMPLE_ID, count(*) AS genomes FROM (@fasta_manifest@) f WHERE SAMPLE_ID IS NOT NULL GROUP BY 1, 2) g USING (run, SAMPLE_ID)
WHERE coalesce(g.genomes, 0) <> 1
