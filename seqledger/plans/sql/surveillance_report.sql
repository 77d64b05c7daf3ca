-- Surveillance report of the latest run whose samples appear in the lab sheets.
WITH a AS (@report_analysis@), b AS (@report_sheets@),
r AS (SELECT max(CGS_NUMBER) AS run FROM a WHERE SAMPLE_ID IN (SELECT SAMPLE_ID FROM b)),
j AS (SELECT DISTINCT * FROM a LEFT JOIN b USING (SAMPLE_ID) WHERE CGS_NUMBER = (SELECT run FROM r))
SELECT SAMPLE_ID, string_agg(DISTINCT NOTES, ',' ORDER BY NOTES) AS NOTES, string_agg(DISTINCT REASON_FOR_SEQUENCING, ',' ORDER BY REASON_FOR_SEQUENCING) AS REASON_FOR_SEQUENCING, string_agg(DISTINCT FASTA_PATH, ',' ORDER BY FASTA_PATH) AS FASTA_PATH, string_agg(DISTINCT DATE_ARRIVED, ',' ORDER BY DATE_ARRIVED) AS DATE_ARRIVED, string_agg(DISTINCT SEQUENCING_DATE, ',' ORDER BY SEQUENCING_DATE) AS SEQUENCING_DATE, string_agg(DISTINCT CGS_NUMBER, ',' ORDER BY CGS_NUMBER) AS CGS_NUMBER, string_agg(DISTINCT CT_VALUE, ',' ORDER BY CT_VALUE) AS CT_VALUE, string_agg(DISTINCT SAMPLE_TYPE, ',' ORDER BY SAMPLE_TYPE) AS SAMPLE_TYPE, string_agg(DISTINCT COVERAGE, ',' ORDER BY COVERAGE) AS COVERAGE, string_agg(DISTINCT AVERAGE_DEPTH, ',' ORDER BY AVERAGE_DEPTH) AS AVERAGE_DEPTH, string_agg(DISTINCT MUTATIONS, ',' ORDER BY MUTATIONS) AS MUTATIONS, string_agg(DISTINCT MUT_SYN, ',' ORDER BY MUT_SYN) AS MUT_SYN, string_agg(DISTINCT MUT_NSYN, ',' ORDER BY MUT_NSYN) AS MUT_NSYN, string_agg(DISTINCT SUBCLONAL, ',' ORDER BY SUBCLONAL) AS SUBCLONAL, string_agg(DISTINCT INDELS, ',' ORDER BY INDELS) AS INDELS, string_agg(DISTINCT RAW_READS, ',' ORDER BY RAW_READS) AS RAW_READS, string_agg(DISTINCT RUN_INPUT, ',' ORDER BY RUN_INPUT) AS RUN_INPUT, string_agg(DISTINCT LINEAGE, ',' ORDER BY LINEAGE) AS LINEAGE, string_agg(DISTINCT SCORPIO_CALL, ',' ORDER BY SCORPIO_CALL) AS SCORPIO_CALL, string_agg(DISTINCT PANGOLIN_VERSION, ',' ORDER BY PANGOLIN_VERSION) AS PANGOLIN_VERSION, string_agg(DISTINCT CLADE, ',' ORDER BY CLADE) AS CLADE, string_agg(DISTINCT AA_SUBSTITUTIONS, ',' ORDER BY AA_SUBSTITUTIONS) AS AA_SUBSTITUTIONS, SAMPLE_ID AS SAMPLE_ID2, string_agg(DISTINCT ANALYSIS_DATE, ',' ORDER BY ANALYSIS_DATE) AS ANALYSIS_DATE, string_agg(DISTINCT LAB_PERSONNEL, ',' ORDER BY LAB_PERSONNEL) AS LAB_PERSONNEL, string_agg(DISTINCT MACHINE, ',' ORDER BY MACHINE) AS MACHINE, string_agg(DISTINCT SAMPLE_COLLECTION_DATE, ',' ORDER BY SAMPLE_COLLECTION_DATE) AS SAMPLE_COLLECTION_DATE, string_agg(DISTINCT DMIS_ID, ',' ORDER BY DMIS_ID) AS DMIS_ID, string_agg(DISTINCT METHOD, ',' ORDER BY METHOD) AS METHOD, string_agg(DISTINCT DMIS_FACILITY_NAME, ',' ORDER BY DMIS_FACILITY_NAME) AS DMIS_FACILITY_NAME, string_agg(DISTINCT MILITARY_INSTALLATION, ',' ORDER BY MILITARY_INSTALLATION) AS MILITARY_INSTALLATION, string_agg(DISTINCT STATE_CODE_IF_CONUS, ',' ORDER BY STATE_CODE_IF_CONUS) AS STATE_CODE_IF_CONUS, string_agg(DISTINCT AGE, ',' ORDER BY AGE) AS AGE, string_agg(SEX, ',' ORDER BY SEX) AS SEX, string_agg(DISTINCT SYMPTOM_STATUS, ',' ORDER BY SYMPTOM_STATUS) AS SYMPTOM_STATUS, string_agg(DISTINCT VACCINE_TYPE, ',' ORDER BY VACCINE_TYPE) AS VACCINE_TYPE, string_agg(DISTINCT FIRST_VACCINATION_DATE, ',' ORDER BY FIRST_VACCINATION_DATE) AS FIRST_VACCINATION_DATE, string_agg(DISTINCT SECOND_VACCINATION_DATE, ',' ORDER BY SECOND_VACCINATION_DATE) AS SECOND_VACCINATION_DATE, string_agg(DISTINCT TIMESTAMP, ',' ORDER BY TIMESTAMP) AS TIMESTAMP FROM j GROUP BY SAMPLE_ID
