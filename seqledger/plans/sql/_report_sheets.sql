SELECT "TIMESTAMP" AS TIMESTAMP, "Notes/Next steps" AS NOTES, "Reason For Sequencing" AS REASON_FOR_SEQUENCING, "Date Arrived" AS DATE_ARRIVED, "Sequencing Date" AS SEQUENCING_DATE, "CT value" AS CT_VALUE, "Method" AS METHOD, "Type" AS SAMPLE_TYPE, "Analysis Date" AS ANALYSIS_DATE, "Lab Personnel" AS LAB_PERSONNEL, "Sequencer" AS MACHINE, "DMIS_FACILITY_NAME" AS DMIS_FACILITY_NAME, "DMIS_ID" AS DMIS_ID, "Date collected" AS SAMPLE_COLLECTION_DATE, "INSTALLATION_NAME" AS MILITARY_INSTALLATION, "STATE_CODE" AS STATE_CODE_IF_CONUS, "Age" AS AGE, "Sex" AS SEX, "Symptomatic" AS SYMPTOM_STATUS, "Vaccine" AS VACCINE_TYPE, "VAX date 1" AS FIRST_VACCINATION_DATE, "VAX date 2" AS SECOND_VACCINATION_DATE, SAMPLE_ID
FROM (@sheet_entities@) e WHERE SAMPLE_ID IS NOT NULL
