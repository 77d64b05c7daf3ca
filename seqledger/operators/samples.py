"""Assembly of one analysis row per sample: metrics, lineage and clade calls joined.

Joins are scoped by run, grouping (and folder for metrics) through key columns, so a
sample analysed in two groupings yields two rows instead of joining across them.
Rows whose raw sample name cannot be mapped to a sample ID are kept apart as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths
from seqledger.schema import (
    ALIGNMENT_HEADERS,
    ALIGNMENT_NUMERIC,
    CALL_COLUMNS,
    CLEANING_HEADERS,
    NEXTCLADE_HEADERS,
    PANGOLIN_HEADERS,
    REFERENCE_GENOME_IDS,
    SENTINEL_SAMPLES,
    SNP_HEADERS,
)
from seqledger.sources import manifest
from seqledger.sources.manifest import SCOPE
from seqledger.sources.scans import headed

KEY = SCOPE + ["SAMPLE"]

# Metric attributes of an analysis row, in store order. VERSION occurs in the
# cleaning and SNP files; the clash keeps both as VERSION_x and VERSION_y.
CLEANING_ATTRS = ["INPUT", "RAW READS", "TRIMMED READS", "PCT KEPT", "ADAPTER", "VERSION_x"]
ALIGNMENT_ATTRS = list(ALIGNMENT_NUMERIC)
SNP_ATTRS = ["MUTATIONS", "MUT SYN", "MUT NSYN", "SUB CLONAL", "INDELS", "VERSION_y"]
METRIC_ATTRS = CLEANING_ATTRS + ALIGNMENT_ATTRS + SNP_ATTRS
ANALYSIS_ATTRS = METRIC_ATTRS + ["CGS_Number", "GENBANK_REFERENCE_FILE"] + list(CALL_COLUMNS) + ["SAMPLE_ID"]
ANALYSIS_COLUMNS = SCOPE + ["SAMPLE", "SAMPLE_ID"] + [a for a in ANALYSIS_ATTRS if a != "SAMPLE_ID"]


def _scoped(df: DataFrame) -> list:
    p = F.col("path")
    return [paths.data_run(p).alias("run"), paths.data_grouping(p).alias("grouping"), paths.data_folder(p).alias("folder")]


def cleaning_rows(cleaning: DataFrame) -> DataFrame:
    """Cleaning metrics without the header lines repeated as data."""
    renamed = dict(CLEANING_HEADERS, version="VERSION_x")
    sample = F.col("sample")
    return cleaning.where(sample.isNull() | ~sample.isin(*SENTINEL_SAMPLES)).select(
        *_scoped(cleaning), sample.alias("SAMPLE"), *headed(cleaning, renamed)
    )


def snp_rows(snp: DataFrame) -> DataFrame:
    renamed = dict(SNP_HEADERS, version="VERSION_y")
    return snp.select(*_scoped(snp), F.col("sample").alias("SAMPLE"), *headed(snp, renamed))


def mean_paired_reads(alignment: DataFrame) -> DataFrame:
    """Alignment metrics averaged over the reads of each sample in a folder.

    Values are parsed as numbers after missing tokens become null; nulls are skipped.
    Rows without a sample name are left out (they are reported as rejects)."""
    numeric = {raw: h for raw, h in ALIGNMENT_HEADERS.items() if h in ALIGNMENT_NUMERIC}
    parsed = alignment.where(F.col("sample").isNotNull()).select(
        *_scoped(alignment),
        F.col("sample").alias("SAMPLE"),
        *[keys.missing_to_null(F.col(raw)).try_cast("double").alias(h) for raw, h in numeric.items()],
    )
    return parsed.groupBy(*KEY).agg(*[F.avg(keys.q(h)).alias(h) for h in ALIGNMENT_ATTRS])


def sample_metrics(cleaning: DataFrame, alignment: DataFrame, snp: DataFrame, run_files: DataFrame) -> DataFrame:
    """Wide metrics per sample and folder: cleaning, averaged alignment and SNP metrics
    full-outer-joined on the raw sample name, stamped with the run (``CGS_Number``)
    and the folder's GenBank reference names."""
    clean = cleaning_rows(cleaning).where(F.col("SAMPLE").isNotNull())
    snps = snp_rows(snp).where(F.col("SAMPLE").isNotNull())
    means = mean_paired_reads(alignment).select(
        *KEY, *[keys.render_mean(keys.q(h)).alias(h) for h in ALIGNMENT_ATTRS]
    )
    joined = clean.join(means, KEY, "full").join(snps, KEY, "full")
    refs = manifest.reference_file_names(run_files).select(*SCOPE, "GENBANK_REFERENCE_FILE")
    return joined.join(refs, SCOPE, "left").select(
        *KEY,
        *[keys.q(a) for a in METRIC_ATTRS],
        F.col("run").alias("CGS_Number"),
        F.coalesce("GENBANK_REFERENCE_FILE", F.lit("")).alias("GENBANK_REFERENCE_FILE"),
    )


def chosen_rows(calls: DataFrame, run_files: DataFrame, kind: str) -> DataFrame:
    """Rows of the lineage (``pangolin``) or clade (``nextclade``) file chosen per folder."""
    chosen = manifest.chosen_lineage_files(run_files, kind).select("path")
    return calls.join(chosen, "path", "left_semi")


def _call_side(calls: DataFrame, key: str, headers: dict[str, str], folder_name: str) -> DataFrame:
    k = F.col(key)
    return calls.where(k.isNotNull() & ~k.isin(*REFERENCE_GENOME_IDS)).select(
        paths.data_run(F.col("path")).alias("run"),
        paths.data_grouping(F.col("path")).alias("grouping"),
        paths.data_folder(F.col("path")).alias(folder_name),
        k.alias("SAMPLE"),
        *headed(calls, headers),
    )


def lineage_calls(pangolin: DataFrame, nextclade: DataFrame, run_files: DataFrame) -> DataFrame:
    """Lineage and clade calls of each grouping, full-outer-joined on the raw name.

    Only the chosen file of each folder is read. Rows without a name and the
    reference genomes are dropped. Keeps the key and the 16 call columns, plus the
    folder each side came from."""
    pango = _call_side(chosen_rows(pangolin, run_files, "pangolin"), "sequence_name", PANGOLIN_HEADERS, "pangolin_folder")
    clade = _call_side(chosen_rows(nextclade, run_files, "nextclade"), "seq_name", NEXTCLADE_HEADERS, "nextclade_folder")
    joined = pango.join(clade, ["run", "grouping", "SAMPLE"], "full")
    return joined.select(
        "run", "grouping", "SAMPLE", "pangolin_folder", "nextclade_folder", *[keys.q(c) for c in CALL_COLUMNS]
    )


def joined_analysis(raw) -> DataFrame:
    """Metrics full-outer-joined with the calls of the same grouping on the raw name,
    before sample IDs are derived. ``raw`` is a ``RawTables``."""
    metrics = sample_metrics(raw.cleaning_metrics, raw.alignment_metrics, raw.snp_metrics, raw.run_files)
    calls = lineage_calls(raw.pangolin_calls, raw.nextclade_calls, raw.run_files)
    joined = metrics.withColumnRenamed("folder", "metrics_folder").join(calls, ["run", "grouping", "SAMPLE"], "full")
    folder = F.coalesce("metrics_folder", "pangolin_folder", "nextclade_folder")
    return joined.withColumn("folder", folder).withColumn("SAMPLE_ID", keys.normalize_sample_id(F.col("SAMPLE")))


def measured_samples(raw) -> DataFrame:
    """Run and sample ID of every sample with metrics. Only analyses with metrics carry
    their run, so this is enough to find the run to report, without any call."""
    metrics = sample_metrics(raw.cleaning_metrics, raw.alignment_metrics, raw.snp_metrics, raw.run_files)
    return metrics.select("run", "CGS_Number", keys.normalize_sample_id(F.col("SAMPLE")).alias("SAMPLE_ID"))


def analysis_rows(raw) -> DataFrame:
    """One row per joined analysis with its sample ID; unmappable names excluded."""
    joined = joined_analysis(raw)
    return joined.where(F.col("SAMPLE_ID").isNotNull()).select(*[keys.q(c) for c in ANALYSIS_COLUMNS])


def sample_id_rejects(raw) -> DataFrame:
    """Analysis rows whose raw name is missing (``null``) or has no ``_``
    (``no_underscore``), counted per run, grouping and name."""
    joined = joined_analysis(raw).where(F.col("SAMPLE_ID").isNull()).select(
        "run", "grouping", F.col("SAMPLE").alias("raw_name")
    )
    candidates = joined
    for df in (raw.cleaning_metrics, raw.alignment_metrics, raw.snp_metrics):
        nameless = df.where(F.col("sample").isNull()).select(
            paths.data_run(F.col("path")).alias("run"),
            paths.data_grouping(F.col("path")).alias("grouping"),
            F.lit(None).cast("string").alias("raw_name"),
        )
        candidates = candidates.unionByName(nameless)
    reason = F.when(F.col("raw_name").isNull(), "null").otherwise("no_underscore")
    return candidates.groupBy("run", "grouping", "raw_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "run", "grouping", "raw_name", reason.alias("reason"), "rows"
    )


def analysis_rows_with_fasta(analysis: DataFrame, fastas: DataFrame) -> DataFrame:
    """Report-mode rows: each analysis row once per genome file of the same run and
    exactly equal sample ID; rows without a genome are dropped."""
    genomes = fastas.where(F.col("SAMPLE_ID").isNotNull()).select(
        "run", "SAMPLE_ID", "FASTA_PATH"
    )
    return analysis.join(genomes, ["run", "SAMPLE_ID"], "inner")
