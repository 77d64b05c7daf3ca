-- Metadata sheet dates parsed from M/D/YYYY or YYYY-MM-DD, with bad cells counted.
SELECT row_no, coalesce(CASE WHEN regexp_matches(trim(date_collected), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(date_collected), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(date_collected), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(date_collected), '%Y-%m-%d') AS DATE) END) AS collected, coalesce(CASE WHEN regexp_matches(trim(vax_date_1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(vax_date_1), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(vax_date_1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(vax_date_1), '%Y-%m-%d') AS DATE) END) AS vax_date_1, coalesce(CASE WHEN regexp_matches(trim(vax_date_2), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(vax_date_2), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(vax_date_2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(vax_date_2), '%Y-%m-%d') AS DATE) END) AS vax_date_2,
       CAST(CASE WHEN date_collected IS NOT NULL AND date_collected NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None') AND coalesce(CASE WHEN regexp_matches(trim(date_collected), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(date_collected), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(date_collected), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(date_collected), '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN vax_date_1 IS NOT NULL AND vax_date_1 NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None') AND coalesce(CASE WHEN regexp_matches(trim(vax_date_1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(vax_date_1), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(vax_date_1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(vax_date_1), '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN vax_date_2 IS NOT NULL AND vax_date_2 NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None') AND coalesce(CASE WHEN regexp_matches(trim(vax_date_2), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(vax_date_2), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(trim(vax_date_2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(vax_date_2), '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS bad_dates
FROM metadata_sheet
