-- Both lab sheets with sanitised IDs; metadata rows first in the numbering.
SELECT sheet, row_no, row_number() OVER (ORDER BY rnk, row_no) - 1 AS ROW_ID, regexp_replace(raw, '[^A-Za-z0-9_]+', '', 'g') AS SAMPLE_ID, raw AS raw_sample_id
FROM (SELECT 'metadata' AS sheet, 0 AS rnk, row_no, sample_id AS raw FROM metadata_sheet
      UNION ALL SELECT 'assigned', 1, row_no, sample_id FROM assigned_sheet) s
