-- Deterministic load IDs at load time 2021-11-18 09:05:01.
SELECT run, ('0x' || substr(md5(run || ':2021-11-18 09:05:01'), 1, 15))::BIGINT AS FILE_ID,
       '20211118, 09:05:01' AS load_time
FROM (SELECT DISTINCT run FROM (@data_files@) f) r
