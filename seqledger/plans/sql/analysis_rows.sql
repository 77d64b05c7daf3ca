-- One row per joined analysis with its sample ID.
SELECT * FROM (@analysis_rows@) a
