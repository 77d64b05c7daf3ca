SELECT FILE_ID, ROW_ID, SEQ, string_agg("SAMPLE_ID", ',' ORDER BY "SAMPLE_ID") AS SAMPLE_ID, string_agg("TYPE", ',' ORDER BY "TYPE") AS TYPE, string_agg("BASE", ',' ORDER BY "BASE") AS BASE, string_agg("SNP", ',' ORDER BY "SNP") AS SNP, string_agg("FREQ", ',' ORDER BY "FREQ") AS FREQ, string_agg("CODON", ',' ORDER BY "CODON") AS CODON, string_agg("FEATURE", ',' ORDER BY "FEATURE") AS FEATURE, string_agg("DEPTH", ',' ORDER BY "DEPTH") AS DEPTH, string_agg("DEL", ',' ORDER BY "DEL") AS DEL, string_agg("INS", ',' ORDER BY "INS") AS INS, string_agg("SCD", ',' ORDER BY "SCD") AS SCD, string_agg("NOTE", ',' ORDER BY "NOTE") AS NOTE
FROM (@variant_entities@) e GROUP BY FILE_ID, ROW_ID, SEQ
