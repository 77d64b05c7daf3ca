"""Report export: materialise a report once, then write one headed CSV per run.

The report is first written as Parquet (this cuts the lineage of the whole load and
pivot plan), and the CSV files are produced from that copy. Each run's report is a
single file with a fixed name, so its rows are gathered into one task per run; a
report holds one row per sample of a run.
"""

from __future__ import annotations

import os
from typing import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _move_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one CSV part file Spark wrote into ``folder`` to ``target``."""
    fs, jvm = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"{len(parts)} CSV parts in {folder} instead of one; is spark.sql.files.maxRecordsPerFile set?")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target))


def export_report(report: DataFrame, out_dir: str, names: dict[str, str]) -> DataFrame:
    """Write a one-run report as Parquet and as ``out_dir/<name>.csv``; return the
    Parquet copy."""
    spark = report.sparkSession
    table = os.path.join(out_dir, "table")
    report.write.parquet(table)
    saved = spark.read.parquet(table)
    ((run, name),) = names.items()
    staging = os.path.join(out_dir, "_csv_" + (run or "none"))
    saved.coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
    _move_single_part(spark, staging, os.path.join(out_dir, name))
    return saved


def export_reports_by_run(report: DataFrame, out_dir: str, name_of: Callable[[str], str]) -> DataFrame:
    """Write a multi-run report (leading ``run`` column) as Parquet and one CSV per
    run named by ``name_of(run)``; return the Parquet copy."""
    spark = report.sparkSession
    table = os.path.join(out_dir, "table")
    report.write.parquet(table)
    saved = spark.read.parquet(table)
    staging = os.path.join(out_dir, "_csv")
    saved.repartition("run").write.partitionBy("run").options(**CSV_OPTIONS).csv(staging)
    fs, jvm = _fs(spark, staging)
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        folder = status.getPath().getName()
        if status.isDirectory() and folder.startswith("run="):
            run = _unescape(folder[len("run="):])
            _move_single_part(spark, status.getPath().toString(), os.path.join(out_dir, name_of(run)))
    return saved


def _unescape(value: str) -> str:
    """Partition folder names escape special characters as ``%XX``."""
    return unquote(value)


def report_files(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the report CSV files in an export folder."""
    fs, jvm = _fs(spark, out_dir)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(out_dir))
        if s.getPath().getName().endswith(".csv")
    )


__all__ = ["export_report", "export_reports_by_run", "report_files"]
