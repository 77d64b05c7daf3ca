"""Spark session defaults and the shared folder jobs write to.

Jobs that materialise data (store loads, report exports, iterative graph steps)
write below the folder the cluster names in ``spark.checkpoint.dir``. Only a session in
local mode may leave it unset; it then uses the warehouse folder. Each job run takes a fresh,
uniquely named subfolder, so a run never touches another run's files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "seqledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE with skew-join splitting,
    UTC, dynamic partition overwrite). Extra settings override the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised data: ``spark.checkpoint.dir`` if set, else,
    in local mode only, the warehouse folder. Also makes it the RDD checkpoint folder so
    ``DataFrame.checkpoint()`` cuts lineage there. The URI keeps its scheme."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "seqledger-checkpoints"))
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder path below the shared folder (not yet created)."""
    return os.path.join(shared_dir(spark), "seqledger", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the length of a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def dealt_by(df: DataFrame, column: str) -> DataFrame:
    """Deal the rows of small results over several tasks per core, those of one value together.

    Adaptive execution puts little data into one task. When each value is written to a folder of
    its own, that task opens one file after the other, which takes far longer than the rows."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, column)


def materialise(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage where every executor can read the result, so a lost executor costs
    no recomputation, and gives the planner true sizes. Spark drops the shuffle files of the
    write as soon as it is done: nothing reads them again.

    Parquet holds at least a hundred rows of a file in memory when writing, and thousands when
    reading. Where single rows take megabytes, ``rows_per_file`` bounds that."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with changed_setting(spark, SHUFFLE_CLEANUP, "true"):
        (df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
