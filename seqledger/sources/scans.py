"""Scans of the rows read from run-tree files and lab sheets.

Every scan keeps source text (no number reformatting) and turns the missing-value
tokens into nulls. Scope columns (run, grouping, folder) come from each row's path,
so rows of any number of runs are handled together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths
from seqledger.operators.numbering import number_rows
from seqledger.schema import (
    ALIGNMENT_HEADERS,
    ASSIGNED_HEADERS,
    CLEANING_HEADERS,
    METADATA_HEADERS,
    SNP_HEADERS,
    STUDY_HEADERS,
    VARIANT_HEADERS,
)
from seqledger.sources.manifest import SCOPE

METRIC_TABLES = {
    "cleaning_metrics": CLEANING_HEADERS,
    "alignment_metrics": ALIGNMENT_HEADERS,
    "snp_metrics": SNP_HEADERS,
}


def headed(df: DataFrame, headers: dict[str, str], normalize: bool = True) -> list:
    """Select expressions renaming raw columns to their headers, with missing tokens
    turned into nulls when ``normalize`` is set."""
    out = []
    for raw, header in headers.items():
        value = F.col(raw)
        out.append((keys.missing_to_null(value) if normalize else value).alias(header))
    return out


def _cells_of_file(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Add a ``cells`` map holding the headers present in each row's file.

    The rows of all files share one table, so a header absent from a file shows as a
    column that is null on every row of that file; such keys are left out."""
    present = df.groupBy("path").agg(
        *[F.max(F.col(raw).isNotNull()).alias("_has_" + raw) for raw in headers]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(header).alias("k"),
                keys.missing_to_null(F.col(raw)).alias("v"),
                F.col("_has_" + raw).alias("p"),
            )
            for raw, header in headers.items()
        ]
    )
    kept = F.transform(F.filter(entries, lambda e: e["p"]), lambda e: F.struct(e["k"], e["v"]))
    return df.join(present, "path").withColumn("cells", F.map_from_entries(kept))


def scan_metrics(cleaning: DataFrame, alignment: DataFrame, snp: DataFrame) -> DataFrame:
    """All rows of the three metric files of every folder, aligned by header name."""
    frames = []
    for df, headers in ((cleaning, CLEANING_HEADERS), (alignment, ALIGNMENT_HEADERS), (snp, SNP_HEADERS)):
        p = F.col("path")
        frames.append(
            _cells_of_file(df, headers).select(
                paths.data_run(p).alias("run"),
                paths.data_grouping(p).alias("grouping"),
                paths.data_folder(p).alias("folder"),
                paths.base_name(p).alias("metric_file"),
                F.col("sample").alias("SAMPLE"),
                "cells",
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def is_variant_path(path):
    """True for a per-sample variant file: directly in a folder's ``_snps``, ending
    ``.snp`` and not a summary (``...snpSummary.snp``)."""
    return (
        paths.data_rest(path).rlike(r"^_snps/[^/]+$")
        & path.endswith(".snp")
        & ~path.endswith("snpSummary.snp")
    )


def scan_variants(variant_calls: DataFrame) -> DataFrame:
    """Rows of every per-sample variant file, tagged with scope, file stem and line."""
    p = F.col("path")
    return variant_calls.where(is_variant_path(p)).select(
        paths.data_run(p).alias("run"),
        paths.data_grouping(p).alias("grouping"),
        paths.data_folder(p).alias("folder"),
        paths.file_stem(p).alias("SAMPLE_ID"),
        F.col("line_no").alias("SEQ"),
        *headed(variant_calls, VARIANT_HEADERS),
    )


def scan_sheets(metadata: DataFrame, assigned: DataFrame) -> DataFrame:
    """Rows of both lab sheets with sanitised IDs and store row numbers: metadata rows
    0..m-1 in sheet order, then assigned rows m..m+a-1."""
    both = metadata.select(
        F.lit("metadata").alias("sheet"), F.lit(0).alias("_rank"), "row_no", F.col("sample_id").alias("raw_sample_id")
    ).unionByName(
        assigned.select(
            F.lit("assigned").alias("sheet"), F.lit(1).alias("_rank"), "row_no", F.col("sample_id").alias("raw_sample_id")
        )
    )
    numbered = number_rows(both, [], ["_rank", "row_no"], start=0)
    return numbered.select(
        "sheet", "row_no", "ROW_ID", keys.sanitize_sample_id(F.col("raw_sample_id")).alias("SAMPLE_ID"), "raw_sample_id"
    )


def sheet_rows(sheet: DataFrame, headers: dict[str, str]) -> DataFrame:
    """A sheet with header-named columns: sanitised ``SAMPLE_ID``, other cells with
    missing tokens as nulls, and ``row_no`` kept for ordering."""
    cols = [keys.sanitize_sample_id(F.col("sample_id")).alias("SAMPLE_ID")]
    cols += headed(sheet, {k: v for k, v in headers.items() if k != "sample_id"})
    return sheet.select("row_no", *cols)


def scan_study_sheet(study: DataFrame) -> DataFrame:
    """A study's sample sheet with sanitised IDs and 0-based store row numbers."""
    rows = sheet_rows(study, STUDY_HEADERS)
    numbered = number_rows(rows, [], ["row_no"], start=0)
    return numbered.select("row_no", "ROW_ID", "SAMPLE_ID", *[h for k, h in STUDY_HEADERS.items() if k != "sample_id"])


__all__ = [
    "METRIC_TABLES",
    "SCOPE",
    "headed",
    "scan_metrics",
    "scan_variants",
    "scan_sheets",
    "scan_study_sheet",
    "sheet_rows",
    "METADATA_HEADERS",
    "ASSIGNED_HEADERS",
]
