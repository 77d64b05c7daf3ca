"""A tiny run tree built in memory, covering the edge cases of loading and reporting.

All names and values are made up for the tests.
"""

from types import SimpleNamespace

from pyspark.sql import types as T

D = "/data/CGS_000302/analyzed_data"
G1 = f"{D}/100k_20211118/f0"
G2 = f"{D}/200k_20211201/f1"
GEN = "/genomes/CGS_000302/Analyzed_data"


def _df(spark, cols, rows):
    schema = T.StructType([T.StructField(c, T.IntegerType() if c == "line_no" else T.StringType()) for c in cols])
    return spark.createDataFrame(rows, schema)


def golden(spark):
    files = [
        f"{G1}/_metrics/01_Cleaning.met", f"{G1}/_metrics/02_Aligned.met", f"{G1}/_metrics/03_SNP_Table.met",
        f"{G1}/_snps/S1_AB_C_L1.snp", f"{G1}/_snps/S2_EF_L001.snp", f"{G1}/_snps/snpSummary.snp",
        f"{G1}/results.csv", f"{G1}/results_zz.csv", f"{G1}/nextclade.tsv", f"{G1}/b.gb", f"{G1}/a.gb",
        f"{G2}/_metrics/01_Cleaning.met", f"{G2}/_metrics/02_Aligned.met",
        f"{G2}/_snps/S1_AB_C_L1.snp", f"{G2}/_snps/S3_GH_L001.snp", f"{G2}/_snps/old_snpSummary.snp",
        f"{G2}/results.csv", f"{G2}/nextclade.tsv",
        f"{GEN}/100k_20211118/f0/_genomes/S1_AB_C_L1.fasta",
        f"{GEN}/200k_20211201/f1/_genomes/S5_AB_C_L2.fasta",
        f"{GEN}/100k_20211118/f0/_genomes/S9_LIN_L1.fasta",
    ]
    from datetime import datetime

    run_files = spark.createDataFrame(
        [(p, 0 if p.endswith("results_zz.csv") else 10, datetime(2021, 12, 30)) for p in files],
        "path string, size_bytes long, modified_at timestamp",
    )
    cleaning = _df(spark, ["path", "sample", "input", "raw_reads", "trimmed_reads", "pct_kept", "adapter", "version"], [
        (f"{G1}/_metrics/01_Cleaning.met", "S1_AB_C_L1", "100", "50", None, None, "ad", "1.0"),
        (f"{G1}/_metrics/01_Cleaning.met", "Sample", "INPUT", "RAW READS", None, None, "ADAPTER", "VERSION"),
        (f"{G1}/_metrics/01_Cleaning.met", "Sequence", "INPUT", "RAW READS", None, None, "ADAPTER", "VERSION"),
        (f"{G1}/_metrics/01_Cleaning.met", "AB", "7", "NA", None, None, "ad", "1.0"),
        (f"{G2}/_metrics/01_Cleaning.met", "S1_AB_C_L1", "200", "N/A", None, None, "ad", "1.1"),
        (f"{G2}/_metrics/01_Cleaning.met", None, "1", "1", None, None, "ad", "1.1"),
    ])
    alignment = _df(spark, ["path", "sample", "read", "coverage", "avg_depth", "mapped_reads", "ref"], [
        (f"{G1}/_metrics/02_Aligned.met", "S1_AB_C_L1", "R1", "98", "10", "5", "r"),
        (f"{G1}/_metrics/02_Aligned.met", "S1_AB_C_L1", "R2", "99", "11", "6", "r"),
        (f"{G1}/_metrics/02_Aligned.met", "S2_EF_L001", "R1", "98", "NaN", "5", "r"),
        (f"{G1}/_metrics/02_Aligned.met", "S2_EF_L001", "R2", None, "4", "5", "r"),
        (f"{G2}/_metrics/02_Aligned.met", "S1_AB_C_L1", "R1", "50", "1", "1", "r"),
    ])
    snp = _df(spark, ["path", "sample", "mutations", "mut_syn", "mut_nsyn", "sub_clonal", "indels", "version"], [
        (f"{G1}/_metrics/03_SNP_Table.met", "S1_AB_C_L1", "30", "10", "20", "1", "2", "2.0"),
    ])
    pangolin = _df(spark, ["path", "sequence_name", "lineage", "ambiguity_score", "scorpio_call", "scorpio_support",
                           "scorpio_conflict", "pangolin_version", "pango_learn_version", "status", "note"], [
        (f"{G1}/results.csv", "S1_AB_C_L1", "B.1.617.2", "0.9", "Delta (B.1.617.2-like)", "0.8", "0", "4.1", "2021", "passed_qc", "a, \"b\""),
        (f"{G1}/results.csv", "NC_045512.2", "A", "1", None, None, None, "4.1", "2021", "passed_qc", None),
        (f"{G1}/results.csv", "NC_045512.2_v4", "A", "1", None, None, None, "4.1", "2021", "passed_qc", None),
        (f"{G1}/results.csv", None, "A", "1", None, None, None, "4.1", "2021", "passed_qc", None),
        (f"{G1}/results.csv", "S9_LIN_L1", "B.1", "1", None, None, None, "4.1", "2021", "passed_qc", None),
        (f"{G1}/results_zz.csv", "S1_AB_C_L1", "IGNORED", "1", None, None, None, "4.1", "2021", "passed_qc", None),
        (f"{G2}/results.csv", "S1_AB_C_L1", "B.1.617", "0.9", None, None, None, "4.2", "2021", "passed_qc", None),
    ])
    nextclade = _df(spark, ["path", "seq_name", "clade", "qc_overall_score", "qc_overall_status", "total_substitutions",
                            "total_deletions", "total_insertions", "total_aminoacid_substitutions", "substitutions",
                            "deletions", "insertions", "aa_substitutions", "aa_deletions", "qc_private_mutations_total", "errors"], [
        (f"{G1}/nextclade.tsv", "S1_AB_C_L1", "21A", "1.5", "good", "2", "0", "0", "2", "C241T,A23403G", None, None, "S:D614G,ORF1a:T1001I", None, "0", None),
        (f"{G2}/nextclade.tsv", "S1_AB_C_L1", "21J", "2.5", "good", "1", "0", "0", "1", "C241T", None, None, "S:D614G", None, "0", None),
    ])
    variants = _df(spark, ["path", "line_no", "type", "base", "snp", "freq", "codon", "feature", "depth", "del", "ins", "scd", "note"], [
        (f"{G1}/_snps/S1_AB_C_L1.snp", 1, "SNP", "241", "C>T", "0.99", None, "5UTR", "100", None, None, None, None),
        (f"{G1}/_snps/S1_AB_C_L1.snp", 2, "SNP", "23403", "A>G", "0.2", None, "S", "100", None, None, "NSYN", None),
        (f"{G1}/_snps/S1_AB_C_L1.snp", 3, "DEL", "300", None, "NA", None, "ORF1a", "100", "3", None, None, None),
        (f"{G1}/_snps/S2_EF_L001.snp", 1, "SNP", "241", "C>T", "0.9", None, "5UTR", "10", None, None, None, None),
        (f"{G1}/_snps/snpSummary.snp", 1, "SUMMARY", None, None, None, None, None, None, None, None, None, None),
        (f"{G2}/_snps/S1_AB_C_L1.snp", 1, "SNP", "241", "C>T", "0.98", None, "5UTR", "90", None, None, None, None),
        (f"{G2}/_snps/S3_GH_L001.snp", 1, "SNP", "1", "A>C", "0.1", None, None, "90", None, None, None, None),
        (f"{G2}/_snps/old_snpSummary.snp", 1, "SUMMARY", None, None, None, None, None, None, None, None, None, None),
    ])
    metadata = spark.createDataFrame([
        (0, "AB_C ", "Fac", "1", "1/5/2021", "Fort", "VA", "30", "F", "Y", None, None, None),
        (1, "AB-C", "Fac", "1", "2021-01-05", "Fort", "VA", "30", "F", "Y", "mRNA", None, None),
        (2, None, None, None, "unknown", None, None, None, None, None, None, None, None),
    ], "row_no long, sample_id string, dmis_facility_name string, dmis_id string, date_collected string, installation_name string, "
       "state_code string, age string, sex string, symptomatic string, vaccine string, vax_date_1 string, vax_date_2 string")
    assigned = spark.createDataFrame([
        (10, "AB_C", "a,b", "Travel", None, None, "N/A", "M1", "swab", None, None, None),
        (11, "AB_C", "a", "Travel", None, None, "20", "M1", "swab", None, None, None),
    ], "row_no long, sample_id string, notes_next_steps string, reason_for_sequencing string, date_arrived string, "
       "sequencing_date string, ct_value string, method string, type string, analysis_date string, lab_personnel string, sequencer string")
    study = spark.createDataFrame([(5, "AB_C", "1", "treated", "G1", "AN-1"), (6, None, "2", "NA", "G2", "AN-2")],
                                  "row_no long, sample_id string, replicate_number string, rx_status string, group string, animal_id string")
    return SimpleNamespace(
        run_files=run_files, cleaning_metrics=cleaning, alignment_metrics=alignment, snp_metrics=snp,
        pangolin_calls=pangolin, nextclade_calls=nextclade, variant_calls=variants,
        metadata_sheet=metadata, assigned_sheet=assigned, study_sheet=study,
    )
