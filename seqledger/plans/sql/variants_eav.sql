-- Variant lines as store cells, one entity per sample stem and grouping.
WITH e AS (@variant_entities@)
SELECT FILE_ID, ROW_ID, SEQ, 'SAMPLE_ID' AS ATTR_ID, "SAMPLE_ID" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'TYPE' AS ATTR_ID, "TYPE" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'BASE' AS ATTR_ID, "BASE" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'SNP' AS ATTR_ID, "SNP" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'FREQ' AS ATTR_ID, "FREQ" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'CODON' AS ATTR_ID, "CODON" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'FEATURE' AS ATTR_ID, "FEATURE" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'DEPTH' AS ATTR_ID, "DEPTH" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'DEL' AS ATTR_ID, "DEL" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'INS' AS ATTR_ID, "INS" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'SCD' AS ATTR_ID, "SCD" AS ATTR_VAL FROM e UNION ALL SELECT FILE_ID, ROW_ID, SEQ, 'NOTE' AS ATTR_ID, "NOTE" AS ATTR_VAL FROM e
