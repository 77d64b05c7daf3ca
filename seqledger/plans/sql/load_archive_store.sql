-- Entities and cells per load and store table after an archive load of every run.
WITH r AS (@loaded_runs@),
a AS (SELECT r.FILE_ID, count(*) AS entities FROM (@analysis_rows@) x JOIN r USING (run) GROUP BY 1),
v AS (SELECT FILE_ID, count(DISTINCT ROW_ID) AS entities, count(*) AS lines FROM (@variant_entities@) e
      WHERE FILE_ID IN (SELECT FILE_ID FROM r) GROUP BY 1),
s AS (SELECT count(*) AS m FROM metadata_sheet), t AS (SELECT count(*) AS n FROM assigned_sheet)
SELECT FILE_ID, 'ANALYZED_DATA_TABLE' AS store_table, entities, entities * 34 AS cells FROM a
UNION ALL SELECT FILE_ID, 'SAMPLE_VARIANTS_TABLE', entities, lines * 12 FROM v
UNION ALL SELECT FILE_ID, 'SAMPLE_METADATA_TABLE', (SELECT m FROM s) + (SELECT n FROM t), (SELECT m FROM s) * 14 + (SELECT n FROM t) * 13 FROM r
