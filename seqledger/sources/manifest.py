"""File manifests of a run tree, built from its file listing (``run_files``).

A manifest is a DataFrame over the listing, so discovering the folders of every run
is one scan and a few aggregations instead of walking directories on one machine.
Directory order plays no role: wherever one file must be picked, the smallest base
name wins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths
from seqledger.schema import METRIC_FILES

SCOPE = ["run", "grouping", "folder"]


def data_files(run_files: DataFrame) -> DataFrame:
    """Files below an ``analyzed_data`` folder, with scope columns, ``rest`` (the path
    below the folder), ``name`` (base name) and ``folder_dir``."""
    p = F.col("path")
    return (
        run_files.where(paths.is_data_path(p))
        .withColumns(
            {
                "run": paths.data_run(p),
                "grouping": paths.data_grouping(p),
                "folder": paths.data_folder(p),
                "rest": paths.data_rest(p),
                "name": paths.base_name(p),
                "folder_dir": paths.folder_path(p),
            }
        )
    )


def _in_dir(rest, directory: str):
    """True for a file lying directly in ``<folder>/<directory>``."""
    return rest.rlike("^" + directory + "/[^/]+$")


def _is_variant_file(df: DataFrame):
    name = F.col("name")
    return _in_dir(F.col("rest"), "_snps") & name.endswith(".snp") & ~name.endswith("snpSummary.snp")


def run_manifest(run_files: DataFrame) -> DataFrame:
    """One row per analysed folder (a folder with a file directly in ``_metrics`` or
    ``_snps``) with its metrics and variant directories and file counts."""
    files = data_files(run_files)
    in_metrics = _in_dir(F.col("rest"), "_metrics")
    in_snps = _in_dir(F.col("rest"), "_snps")
    return (
        files.where(in_metrics | in_snps)
        .groupBy(*SCOPE)
        .agg(
            F.min(F.when(in_metrics, F.concat(F.col("folder_dir"), F.lit("/_metrics")))).alias("metrics_dir"),
            F.min(F.when(in_snps, F.concat(F.col("folder_dir"), F.lit("/_snps")))).alias("snps_dir"),
            F.count(F.when(in_metrics, 1)).alias("metric_files"),
            F.count(F.when(_is_variant_file(files), 1)).alias("snp_files"),
        )
    )


def fasta_manifest(run_files: DataFrame) -> DataFrame:
    """Genome files under ``.../<run>/Analyzed_data/<grouping>/<folder>/_genomes/``.

    Only names are used; contents are never read. ``SAMPLE_ID`` applies the sample
    rule to the base name, so the extension leaves with the last ``_`` token
    (``S1_AB.fasta`` keeps ``AB.fasta``)."""
    p = F.col("path")
    return run_files.where(
        p.contains("/" + paths.GENOME_DIR + "/") & p.contains("/_genomes/") & p.endswith(".fasta")
    ).select(
        paths.genome_run(p).alias("run"),
        paths.genome_grouping(p).alias("grouping"),
        paths.genome_folder(p).alias("folder"),
        p.alias("FASTA_PATH"),
        keys.normalize_sample_id(paths.base_name(p)).alias("SAMPLE_ID"),
    )


def variant_manifest(run_files: DataFrame) -> DataFrame:
    """Per-sample variant files: directly in ``_snps``, ending ``.snp``, summary files
    (any name ending ``snpSummary.snp``) excluded. ``SAMPLE_ID`` is the file stem."""
    files = data_files(run_files)
    return files.where(_is_variant_file(files)).select(
        *SCOPE, "path", paths.file_stem(F.col("path")).alias("SAMPLE_ID"), "size_bytes"
    )


LINEAGE_KINDS = {"pangolin": "results", "nextclade": "nextclade"}


def lineage_file_candidates(run_files: DataFrame) -> DataFrame:
    """Files directly in a folder whose name marks them as lineage or clade calls."""
    files = data_files(run_files).where(~F.col("rest").contains("/"))
    kind = F.when(F.col("name").startswith(LINEAGE_KINDS["pangolin"]), "pangolin").when(
        F.col("name").startswith(LINEAGE_KINDS["nextclade"]), "nextclade"
    )
    return files.withColumn("kind", kind).where(F.col("kind").isNotNull())


def lineage_file_choice(run_files: DataFrame) -> DataFrame:
    """For each data folder and kind, the number of candidate files and the chosen one
    (smallest base name); ``path`` is null when the folder has none."""
    folders = data_files(run_files).select(*SCOPE).distinct()
    kinds = folders.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in LINEAGE_KINDS])))
    picked = lineage_file_candidates(run_files).groupBy(*SCOPE, "kind").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min(F.struct("name", "path"))["path"].alias("path"),
    )
    return kinds.join(picked, SCOPE + ["kind"], "left").select(
        *SCOPE, "kind", F.coalesce("candidates", F.lit(0)).alias("candidates"), "path"
    )


def chosen_lineage_files(run_files: DataFrame, kind: str) -> DataFrame:
    """``(run, grouping, folder, path)`` of the chosen file of one kind per folder."""
    return (
        lineage_file_candidates(run_files)
        .where(F.col("kind") == kind)
        .groupBy(*SCOPE)
        .agg(F.min(F.struct("name", "path"))["path"].alias("path"))
    )


def reference_file_names(run_files: DataFrame) -> DataFrame:
    """GenBank reference names of each analysed folder (one with a file directly in
    ``_metrics``), sorted and concatenated without separator; ``''`` when none."""
    files = data_files(run_files)
    folders = files.where(_in_dir(F.col("rest"), "_metrics")).select(*SCOPE).distinct()
    gb = files.where(~F.col("rest").contains("/") & F.col("name").endswith(".gb")).groupBy(*SCOPE).agg(
        F.array_join(F.array_sort(F.collect_list("name")), "").alias("GENBANK_REFERENCE_FILE"),
        F.count(F.lit(1)).alias("gb_files"),
    )
    return folders.join(gb, SCOPE, "left").select(
        *SCOPE,
        F.coalesce("GENBANK_REFERENCE_FILE", F.lit("")).alias("GENBANK_REFERENCE_FILE"),
        F.coalesce("gb_files", F.lit(0)).alias("gb_files"),
    )


def metric_files(run_files: DataFrame) -> DataFrame:
    """The three metric files of every folder that has them."""
    files = data_files(run_files)
    return files.where(F.col("rest").isin(*["_metrics/" + m for m in METRIC_FILES]))


def empty_input_files(run_files: DataFrame) -> DataFrame:
    """Zero-size files that a load reads: they yield no rows although listed."""
    listing = run_files.select("path", "size_bytes", "modified_at")
    metrics = metric_files(run_files).select("path", F.lit("metrics").alias("kind"))
    variants = variant_manifest(run_files).select("path", F.lit("variants").alias("kind"))
    chosen = [
        chosen_lineage_files(run_files, kind).select("path", F.lit(kind).alias("kind")) for kind in LINEAGE_KINDS
    ]
    read = metrics.unionByName(variants)
    for c in chosen:
        read = read.unionByName(c)
    return (
        read.join(listing.where(F.col("size_bytes") == 0), "path")
        .select("path", "kind", paths.data_run(F.col("path")).alias("run"), "modified_at")
    )


EXPECTED_ITEMS = list(METRIC_FILES) + ["results", "nextclade", "variants"]


def missing_input_files(run_files: DataFrame) -> DataFrame:
    """Expected inputs absent from analysed folders (empty files count as present)."""
    folders = run_manifest(run_files).select(*SCOPE)
    files = data_files(run_files)
    metric_items = files.where(F.col("rest").isin(*["_metrics/" + m for m in METRIC_FILES])).select(
        *SCOPE, F.col("name").alias("item")
    )
    call_items = lineage_file_candidates(run_files).select(
        *SCOPE, F.when(F.col("kind") == "pangolin", "results").otherwise("nextclade").alias("item")
    )
    variant_items = variant_manifest(run_files).select(*SCOPE, F.lit("variants").alias("item"))
    present = metric_items.unionByName(call_items).unionByName(variant_items).distinct()
    expected = folders.withColumn("item", F.explode(F.array(*[F.lit(i) for i in EXPECTED_ITEMS])))
    return expected.join(present, SCOPE + ["item"], "left_anti").select(
        *SCOPE, F.col("item").alias("missing_item")
    )


def late_files(run_files: DataFrame, days: int = 30) -> DataFrame:
    """Files written more than ``days`` days after their grouping's analysis date."""
    pattern = r"^(.*?)/([^/]+)/[Aa]nalyzed_data/([^/]+)/"
    p = F.col("path")
    dated = run_files.where(p.rlike(pattern)).select(
        "path",
        F.regexp_extract(p, pattern, 2).alias("run"),
        F.regexp_extract(p, pattern, 3).alias("grouping"),
        "modified_at",
    ).withColumn("grouping_date", paths.grouping_date(F.col("grouping")))
    start = F.unix_date("grouping_date").cast("long") * 86400 * 1_000_000
    late_micros = F.unix_micros("modified_at") - start
    day = 86400 * 1_000_000
    return dated.where(F.col("grouping_date").isNotNull() & (late_micros > days * day)).select(
        "path", "run", "grouping", "grouping_date", "modified_at",
        F.floor(late_micros / day).cast("int").alias("days_late"),
    )


def load_ids(run_files: DataFrame, load_time: datetime) -> DataFrame:
    """Deterministic ``FILE_ID`` and store load time of every run in the listing."""
    runs = data_files(run_files).select("run").distinct()
    return runs.select(
        "run",
        keys.load_id(F.col("run"), load_time).alias("FILE_ID"),
        F.lit(keys.format_store_time(load_time)).alias("load_time"),
    )
