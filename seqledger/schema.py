"""Names shared by the whole library: raw tables, file headers and store attributes.

The raw tables name their columns after the file headers in lower case. The store
and the reports use the header text itself as the attribute name, so every header
the store needs is listed here next to the raw column that holds it.
"""

from __future__ import annotations

# Raw input tables, one Parquet table each.
RUN_FILES = "run_files"
CLEANING = "cleaning_metrics"
ALIGNMENT = "alignment_metrics"
SNP = "snp_metrics"
PANGOLIN = "pangolin_calls"
NEXTCLADE = "nextclade_calls"
VARIANTS = "variant_calls"
METADATA_SHEET = "metadata_sheet"
ASSIGNED_SHEET = "assigned_sheet"
STUDY_SHEET = "study_sheet"

# Store tables (EAV: FILE_ID, ROW_ID, ATTR_ID, ATTR_VAL; variants also SEQ).
ANALYSIS_TABLE = "ANALYZED_DATA_TABLE"
VARIANTS_TABLE = "SAMPLE_VARIANTS_TABLE"
SHEETS_TABLE = "SAMPLE_METADATA_TABLE"
STORE_TABLES = (ANALYSIS_TABLE, VARIANTS_TABLE, SHEETS_TABLE)

# Cell texts that mean "no value" in the delimited files and sheets.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")
# The shorter list used when deciding whether a lineage call or a date cell is empty.
CALL_MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "None")

# Header lines repeated as data inside cleaning metric files.
SENTINEL_SAMPLES = ("Sample", "Sequence")
# Reference genomes listed among lineage calls; they are not samples.
REFERENCE_GENOME_IDS = ("NC_045512.2", "NC_045512.2_v4")
# Sample ID of the positive control sequenced in every folder.
CONTROL_ID = "POSCTRL"

# Metric file names inside a folder's _metrics directory.
METRIC_FILES = ("01_Cleaning.met", "02_Aligned.met", "03_SNP_Table.met")

# Raw column -> file header, per metric table (sample key excluded).
CLEANING_HEADERS = {
    "input": "INPUT",
    "raw_reads": "RAW READS",
    "trimmed_reads": "TRIMMED READS",
    "pct_kept": "PCT KEPT",
    "adapter": "ADAPTER",
    "version": "VERSION",
}
ALIGNMENT_HEADERS = {
    "read": "READ",
    "coverage": "COVERAGE",
    "avg_depth": "AVG DEPTH",
    "mapped_reads": "MAPPED READS",
    "ref": "REF",
}
# Alignment columns averaged over the reads of a pair; READ and REF are text.
ALIGNMENT_NUMERIC = ("COVERAGE", "AVG DEPTH", "MAPPED READS")
SNP_HEADERS = {
    "mutations": "MUTATIONS",
    "mut_syn": "MUT SYN",
    "mut_nsyn": "MUT NSYN",
    "sub_clonal": "SUB CLONAL",
    "indels": "INDELS",
    "version": "VERSION",
}

# Lineage-call (Pangolin) and clade-call (Nextclade) headers kept for the store.
PANGOLIN_HEADERS = {
    "lineage": "Lineage",
    "ambiguity_score": "Ambiguity score",
    "scorpio_call": "Scorpio call",
    "scorpio_support": "Scorpio support",
    "pangolin_version": "pangolin version",
    "pango_learn_version": "pangoLEARN version",
}
NEXTCLADE_HEADERS = {
    "clade": "clade",
    "qc_overall_score": "qc.overallScore",
    "total_substitutions": "totalSubstitutions",
    "total_aminoacid_substitutions": "totalAminoacidSubstitutions",
    "substitutions": "substitutions",
    "deletions": "deletions",
    "insertions": "insertions",
    "aa_substitutions": "aaSubstitutions",
    "aa_deletions": "aaDeletions",
    "qc_private_mutations_total": "qc.privateMutations.total",
}
# The 16 call columns in the order the store keeps them.
CALL_COLUMNS = (
    "clade", "qc.overallScore", "totalSubstitutions", "totalAminoacidSubstitutions",
    "substitutions", "deletions", "insertions", "aaSubstitutions", "aaDeletions",
    "qc.privateMutations.total", "Lineage", "Ambiguity score", "Scorpio call",
    "Scorpio support", "pangolin version", "pangoLEARN version",
)

# Per-sample variant table headers, in file order.
VARIANT_HEADERS = {
    "type": "TYPE",
    "base": "BASE",
    "snp": "SNP",
    "freq": "FREQ",
    "codon": "CODON",
    "feature": "FEATURE",
    "depth": "DEPTH",
    "del": "DEL",
    "ins": "INS",
    "scd": "SCD",
    "note": "NOTE",
}
VARIANT_COLUMNS = tuple(VARIANT_HEADERS.values())

# Lab sheets: raw column -> sheet header.
METADATA_HEADERS = {
    "sample_id": "SAMPLE_ID",
    "dmis_facility_name": "DMIS_FACILITY_NAME",
    "dmis_id": "DMIS_ID",
    "date_collected": "Date collected",
    "installation_name": "INSTALLATION_NAME",
    "state_code": "STATE_CODE",
    "age": "Age",
    "sex": "Sex",
    "symptomatic": "Symptomatic",
    "vaccine": "Vaccine",
    "vax_date_1": "VAX date 1",
    "vax_date_2": "VAX date 2",
}
ASSIGNED_HEADERS = {
    "sample_id": "SAMPLE_ID",
    "notes_next_steps": "Notes/Next steps",
    "reason_for_sequencing": "Reason For Sequencing",
    "date_arrived": "Date Arrived",
    "sequencing_date": "Sequencing Date",
    "ct_value": "CT value",
    "method": "Method",
    "type": "Type",
    "analysis_date": "Analysis Date",
    "lab_personnel": "Lab Personnel",
    "sequencer": "Sequencer",
}
STUDY_HEADERS = {
    "sample_id": "SAMPLE_ID",
    "replicate_number": "REPLICATE_NUMBER",
    "rx_status": "RX_STATUS",
    "group": "GROUP",
    "animal_id": "ANIMAL_ID",
}
# File names stamped on sheet cells as the FileName attribute.
METADATA_FILE_NAME = "GEIS_Metadata.csv"
ASSIGNED_FILE_NAME = "GEIS_Assigned_samples.csv"
STUDY_FILE_NAME = "override.txt"
