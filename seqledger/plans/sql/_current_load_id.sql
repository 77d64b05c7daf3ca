SELECT max(('0x' || substr(md5(run || ':2021-11-18 09:05:01'), 1, 15))::BIGINT) AS FILE_ID
FROM (SELECT DISTINCT run FROM (@data_files@) f WHERE rest IN ('_metrics/01_Cleaning.met', '_metrics/02_Aligned.met', '_metrics/03_SNP_Table.met')) r
