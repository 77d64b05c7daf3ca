-- Files written more than 30 days after their grouping's date.
WITH d AS (
  SELECT path, modified_at,
         regexp_extract(path, '^(.*?)/([^/]+)/[Aa]nalyzed_data/([^/]+)/', 2) AS run,
         regexp_extract(path, '^(.*?)/([^/]+)/[Aa]nalyzed_data/([^/]+)/', 3) AS grouping
  FROM run_files WHERE regexp_matches(path, '^(.*?)/([^/]+)/[Aa]nalyzed_data/([^/]+)/')
), g AS (
  SELECT *, CAST(try_strptime(NULLIF(regexp_extract(grouping, '_([0-9]{8})$', 1), ''), '%Y%m%d') AS DATE) AS grouping_date FROM d
), e AS (
  SELECT *, epoch_us(modified_at) - epoch_us(CAST(grouping_date AS TIMESTAMP)) AS late_us FROM g WHERE grouping_date IS NOT NULL
)
SELECT path, run, grouping, grouping_date, modified_at, CAST(floor(late_us / 86400000000.0) AS INTEGER) AS days_late
FROM e WHERE late_us > 30 * 86400000000
