SELECT ('0x' || substr(md5(run || ':2021-11-18 09:05:01'), 1, 15))::BIGINT AS FILE_ID,
       dense_rank() OVER (PARTITION BY run ORDER BY grouping, SAMPLE_ID) + dense_rank() OVER (PARTITION BY run ORDER BY grouping) AS ROW_ID,
       *
FROM (@variant_rows@) v
