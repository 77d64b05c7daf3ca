-- Sheet IDs listed more than once and whether their rows disagree.
SELECT 'metadata' AS sheet, a.SAMPLE_ID, a.rows, v.versions AS distinct_versions, v.versions > 1 AS conflicting FROM
  (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, count(*) AS rows FROM metadata_sheet WHERE sample_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) a
  JOIN (SELECT SAMPLE_ID, count(*) AS versions FROM (SELECT DISTINCT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, CASE WHEN dmis_facility_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dmis_facility_name END AS "dmis_facility_name", CASE WHEN dmis_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dmis_id END AS "dmis_id", CASE WHEN date_collected IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE date_collected END AS "date_collected", CASE WHEN installation_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE installation_name END AS "installation_name", CASE WHEN state_code IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE state_code END AS "state_code", CASE WHEN age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE age END AS "age", CASE WHEN sex IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sex END AS "sex", CASE WHEN symptomatic IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE symptomatic END AS "symptomatic", CASE WHEN vaccine IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vaccine END AS "vaccine", CASE WHEN vax_date_1 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vax_date_1 END AS "vax_date_1", CASE WHEN vax_date_2 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vax_date_2 END AS "vax_date_2" FROM metadata_sheet WHERE sample_id IS NOT NULL) d GROUP BY 1) v
  USING (SAMPLE_ID)
UNION ALL
SELECT 'assigned' AS sheet, a.SAMPLE_ID, a.rows, v.versions AS distinct_versions, v.versions > 1 AS conflicting FROM
  (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, count(*) AS rows FROM assigned_sheet WHERE sample_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) a
  JOIN (SELECT SAMPLE_ID, count(*) AS versions FROM (SELECT DISTINCT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, CASE WHEN notes_next_steps IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE notes_next_steps END AS "notes_next_steps", CASE WHEN reason_for_sequencing IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE reason_for_sequencing END AS "reason_for_sequencing", CASE WHEN date_arrived IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE date_arrived END AS "date_arrived", CASE WHEN sequencing_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sequencing_date END AS "sequencing_date", CASE WHEN ct_value IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE ct_value END AS "ct_value", CASE WHEN method IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE method END AS "method", CASE WHEN type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE type END AS "type", CASE WHEN analysis_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE analysis_date END AS "analysis_date", CASE WHEN lab_personnel IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE lab_personnel END AS "lab_personnel", CASE WHEN sequencer IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sequencer END AS "sequencer" FROM assigned_sheet WHERE sample_id IS NOT NULL) d GROUP BY 1) v
  USING (SAMPLE_ID)
