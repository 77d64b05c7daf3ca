SELECT row_number() OVER (ORDER BY rnk, row_no) - 1 AS ROW_ID, * EXCLUDE (rnk, row_no) FROM (
  SELECT 0 AS rnk, row_no, regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS "SAMPLE_ID", CASE WHEN dmis_facility_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dmis_facility_name END AS "DMIS_FACILITY_NAME", CASE WHEN dmis_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dmis_id END AS "DMIS_ID", CASE WHEN date_collected IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE date_collected END AS "Date collected", CASE WHEN installation_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE installation_name END AS "INSTALLATION_NAME", CASE WHEN state_code IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE state_code END AS "STATE_CODE", CASE WHEN age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE age END AS "Age", CASE WHEN sex IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sex END AS "Sex", CASE WHEN symptomatic IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE symptomatic END AS "Symptomatic", CASE WHEN vaccine IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vaccine END AS "Vaccine", CASE WHEN vax_date_1 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vax_date_1 END AS "VAX date 1", CASE WHEN vax_date_2 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE vax_date_2 END AS "VAX date 2", NULL AS "Notes/Next steps", NULL AS "Reason For Sequencing", NULL AS "Date Arrived",
         NULL AS "Sequencing Date", NULL AS "CT value", NULL AS "Method", NULL AS "Type", NULL AS "Analysis Date", NULL AS "Lab Personnel",
         NULL AS "Sequencer", 'GEIS_Metadata.csv' AS FileName, '20211118, 09:05:01' AS "TIMESTAMP" FROM metadata_sheet
  UNION ALL BY NAME
  SELECT 1 AS rnk, row_no, regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS "SAMPLE_ID", CASE WHEN notes_next_steps IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE notes_next_steps END AS "Notes/Next steps", CASE WHEN reason_for_sequencing IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE reason_for_sequencing END AS "Reason For Sequencing", CASE WHEN date_arrived IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE date_arrived END AS "Date Arrived", CASE WHEN sequencing_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sequencing_date END AS "Sequencing Date", CASE WHEN ct_value IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE ct_value END AS "CT value", CASE WHEN method IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE method END AS "Method", CASE WHEN type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE type END AS "Type", CASE WHEN analysis_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE analysis_date END AS "Analysis Date", CASE WHEN lab_personnel IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE lab_personnel END AS "Lab Personnel", CASE WHEN sequencer IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sequencer END AS "Sequencer", NULL AS DMIS_FACILITY_NAME, NULL AS DMIS_ID, NULL AS "Date collected",
         NULL AS INSTALLATION_NAME, NULL AS STATE_CODE, NULL AS "Age", NULL AS "Sex", NULL AS "Symptomatic", NULL AS "Vaccine",
         NULL AS "VAX date 1", NULL AS "VAX date 2", 'GEIS_Assigned_samples.csv' AS FileName, '20211118, 09:05:01' AS "TIMESTAMP" FROM assigned_sheet
) s
