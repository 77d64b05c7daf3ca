"""Validations of inputs and of the store: quarantine lists, sheet checks, load audits.

Each audit is a DataFrame a data team can schedule next to the loads; none of them
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths
from seqledger.schema import (
    ASSIGNED_HEADERS,
    CALL_MISSING_TOKENS,
    CONTROL_ID,
    METADATA_HEADERS,
    SENTINEL_SAMPLES,
    STORE_TABLES,
)
from seqledger.sources import manifest


def metric_sentinel_rows(cleaning: DataFrame) -> DataFrame:
    """Header lines repeated as data in cleaning metric files, counted per file."""
    return cleaning.where(F.col("sample").isin(*SENTINEL_SAMPLES)).groupBy(
        "path", F.col("sample").alias("SAMPLE")
    ).agg(F.count(F.lit(1)).alias("rows"))


def repeated_metric_rows(cleaning: DataFrame, snp: DataFrame, pangolin: DataFrame, nextclade: DataFrame) -> DataFrame:
    """Samples listed more than once in one metric or lineage file, and whether the
    repeated rows are identical in every column."""
    parts = []
    for df, key in ((cleaning, "sample"), (snp, "sample"), (pangolin, "sequence_name"), (nextclade, "seq_name")):
        rows = df.where(F.col(key).isNotNull())
        if key == "sample":
            rows = rows.where(~F.col(key).isin(*SENTINEL_SAMPLES))
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            rows.groupBy("path", F.col(key).alias("sample")).agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("_versions")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") >= 2).select(
        "path", "sample", "rows", (F.col("_versions") == 1).alias("identical")
    )


def duplicate_sheet_ids(metadata: DataFrame, assigned: DataFrame) -> DataFrame:
    """Sanitised sample IDs listed more than once per sheet, with the number of
    distinct versions of their rows (missing tokens compare as null)."""
    parts = []
    for name, df, headers in (("metadata", metadata, METADATA_HEADERS), ("assigned", assigned, ASSIGNED_HEADERS)):
        other = [c for c in headers if c != "sample_id"]
        version = F.struct(*[keys.missing_to_null(F.col(c)).alias(c) for c in other])
        rows = df.select(keys.sanitize_sample_id(F.col("sample_id")).alias("SAMPLE_ID"), version.alias("_v"))
        parts.append(
            rows.where(F.col("SAMPLE_ID").isNotNull()).groupBy("SAMPLE_ID").agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct("_v").alias("distinct_versions")
            ).select(F.lit(name).alias("sheet"), "SAMPLE_ID", "rows", "distinct_versions")
        )
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("rows") >= 2).withColumn("conflicting", F.col("distinct_versions") > 1)


def normalize_sample_id_map(raw) -> DataFrame:
    """Every distinct raw sample name of the metric and lineage files with its sample
    ID, whether it maps, and in how many of the five name columns it occurs."""
    sources = [
        (raw.cleaning_metrics, "sample"),
        (raw.alignment_metrics, "sample"),
        (raw.snp_metrics, "sample"),
        (raw.pangolin_calls, "sequence_name"),
        (raw.nextclade_calls, "seq_name"),
    ]
    names = None
    for i, (df, col) in enumerate(sources):
        part = df.where(F.col(col).isNotNull()).select(F.col(col).alias("raw_name"), F.lit(i).alias("_src")).distinct()
        names = part if names is None else names.unionByName(part)
    per_name = names.groupBy("raw_name").agg(F.count_distinct("_src").cast("int").alias("sources"))
    sample_id = keys.normalize_sample_id(F.col("raw_name"))
    return per_name.select("raw_name", sample_id.alias("SAMPLE_ID"), sample_id.isNotNull().alias("mapped"), "sources")


def sheet_ids(metadata: DataFrame, assigned: DataFrame) -> DataFrame:
    """Sanitised, non-null sample IDs of both lab sheets, one row per sheet row."""
    return metadata.select(keys.sanitize_sample_id(F.col("sample_id")).alias("SAMPLE_ID")).unionByName(
        assigned.select(keys.sanitize_sample_id(F.col("sample_id")).alias("SAMPLE_ID"))
    ).where(F.col("SAMPLE_ID").isNotNull())


def samples_missing_from_sheets(analysis: DataFrame, metadata: DataFrame, assigned: DataFrame) -> DataFrame:
    """Analysed samples of each run that appear in neither lab sheet."""
    per_sample = analysis.where(F.col("CGS_Number").isNotNull()).groupBy(
        F.col("CGS_Number").alias("run"), "SAMPLE_ID"
    ).agg(F.count(F.lit(1)).alias("analyses"))
    known = sheet_ids(metadata, assigned).distinct()
    return per_sample.join(known, "SAMPLE_ID", "left_anti").select("run", "SAMPLE_ID", "analyses")


def sheet_id_mismatches(analysis: DataFrame, metadata: DataFrame, assigned: DataFrame) -> DataFrame:
    """Analysed sample IDs that miss their sheet row only because they are not
    sanitised like sheet IDs (e.g. ``MX-12`` against ``MX12``)."""
    per_sample = analysis.groupBy("SAMPLE_ID").agg(F.count_distinct("CGS_Number").alias("runs"))
    ids = sheet_ids(metadata, assigned)
    sheet_counts = ids.groupBy(F.col("SAMPLE_ID").alias("sanitized_id")).agg(F.count(F.lit(1)).alias("sheet_rows"))
    unmatched = per_sample.join(ids.distinct(), "SAMPLE_ID", "left_anti").withColumn(
        "sanitized_id", keys.sanitize_sample_id(F.col("SAMPLE_ID"))
    )
    return unmatched.join(sheet_counts, "sanitized_id").select("SAMPLE_ID", "sanitized_id", "runs", "sheet_rows")


def fasta_multiplicity(analysis: DataFrame, fastas: DataFrame) -> DataFrame:
    """Analysed (run, sample) pairs without exactly one genome file."""
    per_sample = analysis.groupBy("run", "SAMPLE_ID").agg(F.count(F.lit(1)).alias("analyses"))
    genomes = fastas.where(F.col("SAMPLE_ID").isNotNull()).groupBy("run", "SAMPLE_ID").agg(
        F.count(F.lit(1)).alias("genomes")
    )
    joined = per_sample.join(genomes, ["run", "SAMPLE_ID"], "left").withColumn(
        "genomes", F.coalesce("genomes", F.lit(0).cast("long"))
    )
    return joined.where(F.col("genomes") != 1).select("run", "SAMPLE_ID", "genomes", "analyses")


def sheet_dates(metadata: DataFrame) -> DataFrame:
    """Dates of the metadata sheet parsed from ``M/D/YYYY`` or ``YYYY-MM-DD`` text,
    with the number of non-empty cells that are not dates."""
    cells = {"collected": "date_collected", "vax_date_1": "vax_date_1", "vax_date_2": "vax_date_2"}

    def parse(col):
        t = F.trim(col)
        us = F.try_to_date(F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), t), "M/d/yyyy")
        iso = F.try_to_date(F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t), "yyyy-MM-dd")
        return F.coalesce(us, iso)

    parsed = {out: parse(F.col(src)) for out, src in cells.items()}
    bad = [
        F.when(F.col(src).isNotNull() & ~F.col(src).isin(*CALL_MISSING_TOKENS) & parsed[out].isNull(), 1).otherwise(0)
        for out, src in cells.items()
    ]
    return metadata.select(
        "row_no", *[parsed[out].alias(out) for out in cells], (bad[0] + bad[1] + bad[2]).cast("int").alias("bad_dates")
    )


def run_summary(run_files: DataFrame, analysis: DataFrame, scanned_variants: DataFrame) -> DataFrame:
    """One line per analysed run: groupings, folders, analyses, samples, called
    samples, variant lines and genome files."""
    folders = manifest.run_manifest(run_files).groupBy("run").agg(
        F.count_distinct("grouping").alias("groupings"),
        F.count_distinct("grouping", "folder").alias("folders"),
    )
    analyses = analysis.groupBy("run").agg(
        F.count(F.lit(1)).alias("analyses"),
        F.count_distinct("SAMPLE_ID").alias("samples"),
        F.count_distinct(F.when(F.col("Lineage").isNotNull(), F.col("SAMPLE_ID"))).alias("called"),
    )
    lines = scanned_variants.groupBy("run").agg(F.count(F.lit(1)).alias("variant_lines"))
    genomes = manifest.fasta_manifest(run_files).groupBy("run").agg(F.count(F.lit(1)).alias("genomes"))
    out = folders.join(analyses, "run", "left").join(lines, "run", "left").join(genomes, "run", "left")
    counts = ["analyses", "samples", "called", "variant_lines", "genomes"]
    return out.select(
        "run", "groupings", "folders", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]
    )


def control_sample_metrics(
    run_files: DataFrame, means: DataFrame, lineage_calls: DataFrame, scanned_variants: DataFrame,
    control: str = CONTROL_ID,
) -> DataFrame:
    """The positive control of every analysed folder: its mean coverage, variant
    lines and lineage calls."""
    scope = ["run", "grouping", "folder"]
    folders = manifest.run_manifest(run_files).select(*scope)

    def is_control(name):
        return keys.normalize_sample_id(name) == F.lit(control)

    coverage = means.where(is_control(F.col("SAMPLE"))).groupBy(*scope).agg(F.avg("COVERAGE").alias("coverage"))
    lines = scanned_variants.where(is_control(F.col("SAMPLE_ID"))).groupBy(*scope).agg(
        F.count(F.lit(1)).alias("variant_lines")
    )
    calls = lineage_calls.where(is_control(F.col("SAMPLE"))).groupBy("run", "grouping").agg(
        keys.sorted_join(F.collect_set("Lineage")).alias("lineages")
    )
    return (
        folders.join(coverage, scope, "left")
        .join(lines, scope, "left")
        .join(calls, ["run", "grouping"], "left")
        .select(*scope, "coverage", F.coalesce("variant_lines", F.lit(0).cast("long")).alias("variant_lines"), "lineages")
    )


def eav_attribute_profile(cells_by_table: dict[str, DataFrame], copied: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per store table and attribute: loads, entities and cells carrying it, filled
    cells and distinct values.

    Entities are counted within each load first (an entity belongs to one load), so
    only one distinct count runs per aggregation level instead of several at once.

    A table in ``copied`` holds the same cells in each of the loads given there, one row per
    load. Its cells are then those of one load, which are counted once for all."""
    parts = []
    for table in STORE_TABLES:
        cells = cells_by_table[table].select("FILE_ID", "ROW_ID", "ATTR_ID", "ATTR_VAL")
        per_load = cells.groupBy("ATTR_ID", "FILE_ID").agg(
            F.count_distinct("ROW_ID").alias("entities"),
            F.count(F.lit(1)).alias("cells"),
            F.count("ATTR_VAL").alias("non_null"),
        )
        totals = per_load.groupBy("ATTR_ID").agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("entities").alias("entities"),
            F.sum("cells").alias("cells"),
            F.sum("non_null").alias("non_null"),
        )
        if copied and table in copied:
            n = copied[table].agg(F.count(F.lit(1)).alias("n")).where("n > 0")
            counts = ["loads", "entities", "cells", "non_null"]
            totals = totals.crossJoin(n).select("ATTR_ID", *[(F.col(c) * F.col("n")).alias(c) for c in counts])
        values = cells.where(F.col("ATTR_VAL").isNotNull()).groupBy("ATTR_ID").agg(
            F.count_distinct("ATTR_VAL").alias("distinct_values")
        )
        parts.append(
            totals.join(values, "ATTR_ID", "left").select(
                F.lit(table).alias("store_table"), "ATTR_ID", "loads", "entities", "cells", "non_null",
                F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_run_loads(analysis_cells: DataFrame) -> DataFrame:
    """Runs stored under more than one load, which double their samples in reports."""
    runs = analysis_cells.where((F.col("ATTR_ID") == "CGS_Number") & F.col("ATTR_VAL").isNotNull())
    per_run = runs.groupBy(F.col("ATTR_VAL").alias("run")).agg(
        F.count_distinct("FILE_ID").alias("loads"), F.count_distinct("FILE_ID", "ROW_ID").alias("entities")
    )
    return per_run.where(F.col("loads") >= 2)


def sheet_load_times(sheet_cells: DataFrame) -> DataFrame:
    """When each sheet copy was loaded: ``FILE_ID`` and ``loaded``."""
    stamps = sheet_cells.where(F.col("ATTR_ID") == "TIMESTAMP")
    return stamps.groupBy("FILE_ID").agg(
        F.max(F.try_to_timestamp(F.col("ATTR_VAL"), F.lit("yyyyMMdd, HH:mm:ss"))).alias("loaded"))


def current_sheet_load(sheet_cells: DataFrame) -> DataFrame:
    """One row with the ``FILE_ID`` of the latest sheet copy (the greatest one on ties)."""
    return sheet_load_times(sheet_cells).agg(F.max(F.struct("loaded", "FILE_ID")).alias("_top")).select("_top.FILE_ID")


def current_sheet_rows(sheet_cells: DataFrame) -> DataFrame:
    """Cells of the latest sheet load (latest TIMESTAMP, then greatest FILE_ID)."""
    latest = F.broadcast(current_sheet_load(sheet_cells))
    return sheet_cells.join(latest, "FILE_ID").select("FILE_ID", "ROW_ID", "ATTR_ID", "ATTR_VAL")
