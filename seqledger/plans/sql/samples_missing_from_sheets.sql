-- Analysed samples of each run found in neither sheet.
SELECT CGS_Number AS run, SAMPLE_ID, count(*) AS analyses FROM (@analysis_rows@) a
WHERE CGS_Number IS NOT NULL AND SAMPLE_ID NOT IN (SELECT SAMPLE_ID FROM (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID FROM metadata_sheet WHERE sample_id IS NOT NULL UNION ALL SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') FROM assigned_sheet WHERE sample_id IS NOT NULL) s)
GROUP BY 1, 2
