-- Study report of the latest run whose samples appear in the study sheet.
WITH a AS (SELECT a."SAMPLE_ID" AS SAMPLE_ID, a."Lineage" AS LINEAGE, a."Scorpio call" AS SCORPIO_CALL, a."pangolin version" AS PANGOLIN_VERSION, a."clade" AS CLADE, a."CGS_Number" AS CGS_NUMBER, a."aaSubstitutions" AS AA_SUBSTITUTIONS, a."COVERAGE" AS COVERAGE, a."AVG DEPTH" AS AVERAGE_DEPTH, a."MUTATIONS" AS MUTATIONS, a."MUT SYN" AS MUT_SYN, a."MUT NSYN" AS MUT_NSYN, a."SUB CLONAL" AS SUBCLONAL, a."INDELS" AS INDELS, a."INPUT" AS RUN_INPUT, a."RAW READS" AS RAW_READS FROM (@analysis_rows@) a),
b AS (SELECT regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, CASE WHEN replicate_number IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE replicate_number END AS "REPLICATE_NUMBER", CASE WHEN rx_status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE rx_status END AS "RX_STATUS", CASE WHEN "group" IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE "group" END AS "GROUP",
             CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE animal_id END AS "ANIMAL_ID", '20211118, 09:05:01' AS "TIMESTAMP" FROM study_sheet WHERE sample_id IS NOT NULL),
r AS (SELECT max(CGS_NUMBER) AS run FROM a WHERE SAMPLE_ID IN (SELECT SAMPLE_ID FROM b)),
j AS (SELECT DISTINCT * FROM a LEFT JOIN b USING (SAMPLE_ID) WHERE CGS_NUMBER = (SELECT run FROM r))
SELECT SAMPLE_ID, string_agg(DISTINCT CGS_NUMBER, ',' ORDER BY CGS_NUMBER) AS CGS_NUMBER, string_agg(DISTINCT COVERAGE, ',' ORDER BY COVERAGE) AS COVERAGE, string_agg(DISTINCT AVERAGE_DEPTH, ',' ORDER BY AVERAGE_DEPTH) AS AVERAGE_DEPTH, string_agg(DISTINCT MUTATIONS, ',' ORDER BY MUTATIONS) AS MUTATIONS, string_agg(DISTINCT MUT_SYN, ',' ORDER BY MUT_SYN) AS MUT_SYN, string_agg(DISTINCT MUT_NSYN, ',' ORDER BY MUT_NSYN) AS MUT_NSYN, string_agg(DISTINCT SUBCLONAL, ',' ORDER BY SUBCLONAL) AS SUBCLONAL, string_agg(DISTINCT INDELS, ',' ORDER BY INDELS) AS INDELS, string_agg(DISTINCT RAW_READS, ',' ORDER BY RAW_READS) AS RAW_READS, string_agg(DISTINCT RUN_INPUT, ',' ORDER BY RUN_INPUT) AS RUN_INPUT, string_agg(DISTINCT LINEAGE, ',' ORDER BY LINEAGE) AS LINEAGE, string_agg(DISTINCT SCORPIO_CALL, ',' ORDER BY SCORPIO_CALL) AS SCORPIO_CALL, string_agg(DISTINCT PANGOLIN_VERSION, ',' ORDER BY PANGOLIN_VERSION) AS PANGOLIN_VERSION, string_agg(DISTINCT CLADE, ',' ORDER BY CLADE) AS CLADE, string_agg(DISTINCT AA_SUBSTITUTIONS, ',' ORDER BY AA_SUBSTITUTIONS) AS AA_SUBSTITUTIONS, SAMPLE_ID AS SAMPLE_ID2, string_agg(DISTINCT REPLICATE_NUMBER, ',' ORDER BY REPLICATE_NUMBER) AS REPLICATE_NUMBER, string_agg(DISTINCT RX_STATUS, ',' ORDER BY RX_STATUS) AS RX_STATUS, string_agg(DISTINCT "GROUP", ',' ORDER BY "GROUP") AS "GROUP", string_agg(DISTINCT ANIMAL_ID, ',' ORDER BY ANIMAL_ID) AS ANIMAL_ID, string_agg(DISTINCT TIMESTAMP, ',' ORDER BY TIMESTAMP) AS TIMESTAMP FROM j GROUP BY SAMPLE_ID
