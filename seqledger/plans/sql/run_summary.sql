-- One line per analysed run.
WITH m AS (SELECT run, grouping, folder FROM (@data_files@) f WHERE regexp_matches(rest, '^_(metrics|snps)/[^/]+$'))
SELECT r.run, r.groupings, r.folders, coalesce(a.analyses, 0) AS analyses, coalesce(a.samples, 0) AS samples,
       coalesce(a.called, 0) AS called, coalesce(v.lines, 0) AS variant_lines, coalesce(g.genomes, 0) AS genomes
FROM (SELECT run, count(DISTINCT grouping) AS groupings, count(DISTINCT (grouping, folder)) AS folders FROM m GROUP BY run) r
LEFT JOIN (SELECT run, count(*) AS analyses, count(DISTINCT SAMPLE_ID) AS samples,
                  count(DISTINCT CASE WHEN "Lineage" IS NOT NULL THEN SAMPLE_ID END) AS called FROM (@analysis_rows@) x GROUP BY run) a USING (run)
LEFT JOIN (SELECT run, count(*) AS lines FROM (@variant_rows@) v GROUP BY run) v USING (run)
LEFT JOIN (SELECT run, count(*) AS genomes FROM (@fasta_manifest@) f GROUP BY run) g USING (run)
