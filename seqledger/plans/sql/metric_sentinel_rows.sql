-- Header lines repeated as data in cleaning files.
SELECT path, sample AS SAMPLE, count(*) AS rows FROM cleaning_metrics WHERE sample IN ('Sample', 'Sequence') GROUP BY path, sample
