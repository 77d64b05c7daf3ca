-- A study's sample sheet with sanitised IDs and 0-based row numbers.
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS ROW_ID, regexp_replace(sample_id, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID,
       CASE WHEN replicate_number IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE replicate_number END AS "REPLICATE_NUMBER", CASE WHEN rx_status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE rx_status END AS "RX_STATUS", CASE WHEN "group" IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE "group" END AS "GROUP", CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE animal_id END AS "ANIMAL_ID"
FROM study_sheet
