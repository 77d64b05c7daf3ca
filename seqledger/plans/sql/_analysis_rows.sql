SELECT * FROM (@joined_analysis@) j WHERE SAMPLE_ID IS NOT NULL
