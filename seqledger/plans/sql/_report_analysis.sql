SELECT a."SAMPLE_ID" AS SAMPLE_ID, a."Lineage" AS LINEAGE, a."Scorpio call" AS SCORPIO_CALL, a."pangolin version" AS PANGOLIN_VERSION, a."clade" AS CLADE, a."CGS_Number" AS CGS_NUMBER, a."aaSubstitutions" AS AA_SUBSTITUTIONS, a."COVERAGE" AS COVERAGE, a."AVG DEPTH" AS AVERAGE_DEPTH, a."MUTATIONS" AS MUTATIONS, a."MUT SYN" AS MUT_SYN, a."MUT NSYN" AS MUT_NSYN, a."SUB CLONAL" AS SUBCLONAL, a."INDELS" AS INDELS, a."INPUT" AS RUN_INPUT, a."RAW READS" AS RAW_READS, f.FASTA_PATH
FROM (@analysis_rows@) a JOIN (@fasta_manifest@) f ON f.run = a.run AND f.SAMPLE_ID = a.SAMPLE_ID
