-- Per store table and attribute after an archive load of every run: loads, entities, cells, filled cells, distinct values.
WITH r AS (@loaded_runs@),
ax AS (SELECT row_number() OVER () AS row_id, * FROM (@analysis_rows@) a),
ve AS (SELECT * FROM (@variant_entities@) e WHERE FILE_ID IN (SELECT FILE_ID FROM r)),
se AS (@sheet_entities@),
ac AS (SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'INPUT' AS ATTR_ID, x."INPUT" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'RAW READS' AS ATTR_ID, x."RAW READS" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'TRIMMED READS' AS ATTR_ID, x."TRIMMED READS" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'PCT KEPT' AS ATTR_ID, x."PCT KEPT" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'ADAPTER' AS ATTR_ID, x."ADAPTER" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'VERSION_x' AS ATTR_ID, x."VERSION_x" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'COVERAGE' AS ATTR_ID, x."COVERAGE" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'AVG DEPTH' AS ATTR_ID, x."AVG DEPTH" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'MAPPED READS' AS ATTR_ID, x."MAPPED READS" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'MUTATIONS' AS ATTR_ID, x."MUTATIONS" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'MUT SYN' AS ATTR_ID, x."MUT SYN" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'MUT NSYN' AS ATTR_ID, x."MUT NSYN" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'SUB CLONAL' AS ATTR_ID, x."SUB CLONAL" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'INDELS' AS ATTR_ID, x."INDELS" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'VERSION_y' AS ATTR_ID, x."VERSION_y" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'CGS_Number' AS ATTR_ID, x."CGS_Number" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'GENBANK_REFERENCE_FILE' AS ATTR_ID, x."GENBANK_REFERENCE_FILE" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'clade' AS ATTR_ID, x."clade" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'qc.overallScore' AS ATTR_ID, x."qc.overallScore" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'totalSubstitutions' AS ATTR_ID, x."totalSubstitutions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'totalAminoacidSubstitutions' AS ATTR_ID, x."totalAminoacidSubstitutions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'substitutions' AS ATTR_ID, x."substitutions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'deletions' AS ATTR_ID, x."deletions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'insertions' AS ATTR_ID, x."insertions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'aaSubstitutions' AS ATTR_ID, x."aaSubstitutions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'aaDeletions' AS ATTR_ID, x."aaDeletions" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'qc.privateMutations.total' AS ATTR_ID, x."qc.privateMutations.total" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'Lineage' AS ATTR_ID, x."Lineage" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'Ambiguity score' AS ATTR_ID, x."Ambiguity score" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'Scorpio call' AS ATTR_ID, x."Scorpio call" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'Scorpio support' AS ATTR_ID, x."Scorpio support" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'pangolin version' AS ATTR_ID, x."pangolin version" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'pangoLEARN version' AS ATTR_ID, x."pangoLEARN version" AS v FROM ax x JOIN r USING (run) UNION ALL SELECT r.FILE_ID, x.run || '|' || row_id AS ent, 'SAMPLE_ID' AS ATTR_ID, x."SAMPLE_ID" AS v FROM ax x JOIN r USING (run)),
vc AS (SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'TYPE' AS ATTR_ID, "TYPE" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'BASE' AS ATTR_ID, "BASE" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'SNP' AS ATTR_ID, "SNP" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'FREQ' AS ATTR_ID, "FREQ" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'CODON' AS ATTR_ID, "CODON" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'FEATURE' AS ATTR_ID, "FEATURE" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'DEPTH' AS ATTR_ID, "DEPTH" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'DEL' AS ATTR_ID, "DEL" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'INS' AS ATTR_ID, "INS" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'SCD' AS ATTR_ID, "SCD" AS v FROM ve UNION ALL SELECT FILE_ID, CAST(ROW_ID AS VARCHAR) AS ent, 'NOTE' AS ATTR_ID, "NOTE" AS v FROM ve),
sc AS (SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'DMIS_FACILITY_NAME' AS ATTR_ID, "DMIS_FACILITY_NAME" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'DMIS_ID' AS ATTR_ID, "DMIS_ID" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Date collected' AS ATTR_ID, "Date collected" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'INSTALLATION_NAME' AS ATTR_ID, "INSTALLATION_NAME" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'STATE_CODE' AS ATTR_ID, "STATE_CODE" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Age' AS ATTR_ID, "Age" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Sex' AS ATTR_ID, "Sex" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Symptomatic' AS ATTR_ID, "Symptomatic" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Vaccine' AS ATTR_ID, "Vaccine" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'VAX date 1' AS ATTR_ID, "VAX date 1" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'VAX date 2' AS ATTR_ID, "VAX date 2" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'FileName' AS ATTR_ID, "FileName" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'TIMESTAMP' AS ATTR_ID, "TIMESTAMP" AS v FROM se WHERE FileName = 'GEIS_Metadata.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Notes/Next steps' AS ATTR_ID, "Notes/Next steps" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Reason For Sequencing' AS ATTR_ID, "Reason For Sequencing" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Date Arrived' AS ATTR_ID, "Date Arrived" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Sequencing Date' AS ATTR_ID, "Sequencing Date" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'CT value' AS ATTR_ID, "CT value" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Method' AS ATTR_ID, "Method" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Type' AS ATTR_ID, "Type" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Analysis Date' AS ATTR_ID, "Analysis Date" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Lab Personnel' AS ATTR_ID, "Lab Personnel" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'Sequencer' AS ATTR_ID, "Sequencer" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'FileName' AS ATTR_ID, "FileName" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv' UNION ALL SELECT CAST(ROW_ID AS VARCHAR) AS ent, 'TIMESTAMP' AS ATTR_ID, "TIMESTAMP" AS v FROM se WHERE FileName = 'GEIS_Assigned_samples.csv'),
nr AS (SELECT count(*) AS n FROM r)
SELECT 'ANALYZED_DATA_TABLE' AS store_table, ATTR_ID, count(DISTINCT FILE_ID) AS loads, count(DISTINCT (FILE_ID, ent)) AS entities,
       count(*) AS cells, count(v) AS non_null, count(DISTINCT v) AS distinct_values FROM ac GROUP BY ATTR_ID
UNION ALL
SELECT 'SAMPLE_VARIANTS_TABLE', ATTR_ID, count(DISTINCT FILE_ID), count(DISTINCT (FILE_ID, ent)), count(*), count(v), count(DISTINCT v) FROM vc GROUP BY ATTR_ID
UNION ALL
SELECT 'SAMPLE_METADATA_TABLE', ATTR_ID, (SELECT n FROM nr), count(DISTINCT ent) * (SELECT n FROM nr), count(*) * (SELECT n FROM nr),
       count(v) * (SELECT n FROM nr), count(DISTINCT v) FROM sc GROUP BY ATTR_ID
