-- Both lab sheets as store cells of the current load.
WITH s AS (SELECT *, FileName = 'GEIS_Metadata.csv' AS is_meta FROM (@sheet_entities@) e)
SELECT (SELECT FILE_ID FROM (@current_load_id@) c) AS FILE_ID, ROW_ID, ATTR_ID, ATTR_VAL
FROM (SELECT ROW_ID, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'DMIS_FACILITY_NAME' AS ATTR_ID, "DMIS_FACILITY_NAME" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'DMIS_ID' AS ATTR_ID, "DMIS_ID" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'Date collected' AS ATTR_ID, "Date collected" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'INSTALLATION_NAME' AS ATTR_ID, "INSTALLATION_NAME" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'STATE_CODE' AS ATTR_ID, "STATE_CODE" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'Age' AS ATTR_ID, "Age" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'Sex' AS ATTR_ID, "Sex" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'Symptomatic' AS ATTR_ID, "Symptomatic" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'Vaccine' AS ATTR_ID, "Vaccine" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'VAX date 1' AS ATTR_ID, "VAX date 1" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'VAX date 2' AS ATTR_ID, "VAX date 2" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'FileName' AS ATTR_ID, "FileName" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'TIMESTAMP' AS ATTR_ID, "TIMESTAMP" AS ATTR_VAL FROM s WHERE is_meta UNION ALL SELECT ROW_ID, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Notes/Next steps' AS ATTR_ID, "Notes/Next steps" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Reason For Sequencing' AS ATTR_ID, "Reason For Sequencing" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Date Arrived' AS ATTR_ID, "Date Arrived" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Sequencing Date' AS ATTR_ID, "Sequencing Date" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'CT value' AS ATTR_ID, "CT value" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Method' AS ATTR_ID, "Method" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Type' AS ATTR_ID, "Type" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Analysis Date' AS ATTR_ID, "Analysis Date" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Lab Personnel' AS ATTR_ID, "Lab Personnel" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'Sequencer' AS ATTR_ID, "Sequencer" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'FileName' AS ATTR_ID, "FileName" AS ATTR_VAL FROM s WHERE NOT is_meta UNION ALL SELECT ROW_ID, 'TIMESTAMP' AS ATTR_ID, "TIMESTAMP" AS ATTR_VAL FROM s WHERE NOT is_meta) cells
