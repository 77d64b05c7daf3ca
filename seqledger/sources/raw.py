"""Access to the raw input tables of a run tree.

Each table is one Parquet dataset named after the table inside a root folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so a job
that needs two columns of ``variant_calls`` reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.functions import paths


def table_path(root: str, name: str) -> str:
    """Location of a raw table below ``root``: ``<root>/<name>.parquet`` when it exists,
    else ``<root>/<name>`` (a directory of Parquet files)."""
    single = os.path.join(root, name + ".parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


class RawTables:
    """Lazy handles on the raw tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class ListedTables:
    """Raw tables restricted to the runs of a given listing.

    ``run_files`` is replaced by ``listing`` (so manifests and file choices see only
    listed files); every table whose rows carry a ``path`` keeps the rows of the
    listed runs. Sheets (no ``path``) pass through."""

    def __init__(self, base: RawTables, listing: DataFrame):
        self.base = base
        self.run_files = listing
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name == "run_files":
            return self.run_files
        if name not in self._cache:
            df = self.base.table(name)
            if "path" in df.columns:
                runs = self.run_files.select(paths.data_run(F.col("path")).alias("_run")).distinct()
                df = df.withColumn("_run", paths.data_run(F.col("path"))).join(runs, "_run", "left_semi").drop("_run")
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("base",):
            raise AttributeError(name)
        return self.table(name)


class RunTables(RawTables):
    """Raw tables cut to the named runs, genome files included; sheets (no ``path``) stay whole."""

    def __init__(self, base: RawTables, runs: list[str]):
        super().__init__(base.spark, base.root)
        self.runs = runs

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if "path" not in df.columns:
            return df
        return df.where(F.coalesce(paths.data_run(F.col("path")), paths.genome_run(F.col("path"))).isin(self.runs))
