-- Per-run clade-call QC summary.
SELECT regexp_extract(n.path, '^(.*?)/([^/]+)/analyzed_data/([^/]+)/([^/]+)/(.+)$', 2) AS run, count(*) AS rows,
       count(*) FILTER (WHERE qc_overall_status = 'good') AS good,
       count(*) FILTER (WHERE qc_overall_status = 'mediocre') AS mediocre,
       count(*) FILTER (WHERE qc_overall_status = 'bad') AS bad,
       count(errors) AS failed, avg(CASE WHEN regexp_matches(qc_overall_score, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(qc_overall_score AS DOUBLE) END) AS mean_score
FROM nextclade_calls n JOIN (@chosen_files@) c ON c.path = n.path AND c.kind = 'nextclade'
WHERE seq_name IS NOT NULL AND seq_name NOT IN ('NC_045512.2', 'NC_045512.2_v4')
GROUP BY 1
