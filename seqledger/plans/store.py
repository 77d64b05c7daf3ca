"""The EAV store: three Parquet tables partitioned by ``FILE_ID`` (one load per run).

Two load modes share one code path:

* **archive** -- every run is appended as its own load, each with a full copy of
  both lab sheets;
* **report** -- analyses are restricted to samples with genome files (one entity per
  genome path) and the sheet table is replaced by one current copy.

Load IDs are derived from the run and the load time, and every write uses dynamic
partition overwrite, so retrying a load (or re-running after a crash) rewrites the
same partitions and leaves the store as one clean load would.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqledger.functions import keys, paths
from seqledger.operators import eav, samples
from seqledger.schema import ANALYSIS_TABLE, SHEETS_TABLE, STORE_TABLES, VARIANTS_TABLE
from seqledger.session import changed_setting, dealt_by, materialise, shared_dir
from seqledger.sources import manifest
from seqledger.sources.files import open_root
from seqledger.sources.raw import ListedTables, RawTables, RunTables
from seqledger.sources.scans import scan_variants

EAV_SCHEMA = T.StructType(
    [
        T.StructField("FILE_ID", T.LongType()),
        T.StructField("ROW_ID", T.LongType()),
        T.StructField("ATTR_ID", T.StringType()),
        T.StructField("ATTR_VAL", T.StringType()),
    ]
)
VARIANT_SCHEMA = T.StructType(
    [
        T.StructField("FILE_ID", T.LongType()),
        T.StructField("ROW_ID", T.LongType()),
        T.StructField("SEQ", T.IntegerType()),
        T.StructField("ATTR_ID", T.StringType()),
        T.StructField("ATTR_VAL", T.StringType()),
    ]
)
SCHEMAS = {ANALYSIS_TABLE: EAV_SCHEMA, VARIANTS_TABLE: VARIANT_SCHEMA, SHEETS_TABLE: EAV_SCHEMA}

#: Spark's setting for how many partitions a task writes side by side before it sorts its rows.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Spark's setting for making as many small partitions as there are cores.
MANY_PARTS = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
#: More loads than a task gets when each load has a task of its own, but for chance.
LOADS_PER_TASK = 16


@dataclass
class StoreCells:
    """Cells of the three store tables for one job, before they are written.

    In archive mode ``sheets`` repeats the cells of ``sheet_copy`` for every row of ``loads``;
    ``write_archive`` writes them without shuffling that product."""

    analysis: DataFrame
    variants: DataFrame
    sheets: DataFrame
    sheet_copy: DataFrame | None = None
    loads: DataFrame | None = None

    def by_table(self) -> dict[str, DataFrame]:
        return {ANALYSIS_TABLE: self.analysis, VARIANTS_TABLE: self.variants, SHEETS_TABLE: self.sheets}


def loaded_runs(raw, load_time: datetime) -> DataFrame:
    """Runs that form a load (a data path with a metrics file) and their FILE_IDs."""
    runs = manifest.metric_files(raw.run_files).select("run").distinct()
    return runs.select("run", keys.load_id(F.col("run"), load_time).alias("FILE_ID"))


def current_load_id(raw, load_time: datetime) -> int:
    """The greatest load ID among the runs of a job: the FILE_ID of the current sheet
    copy in report mode. One scalar."""
    value = loaded_runs(raw, load_time).agg(F.max("FILE_ID")).first()[0]
    return int(value) if value is not None else 0


def _of_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    return df.join(runs.select("run"), "run", "left_semi")


def archive_cells(raw, load_time: datetime) -> StoreCells:
    """Store cells of an archive-mode load of every run in ``raw``."""
    return _with_sheets(raw, eav.sheet_cells(raw.metadata_sheet, raw.assigned_sheet, load_time, F.lit(None).cast("long")), load_time)


def study_cells(raw, load_time: datetime) -> StoreCells:
    """Store cells of every run in ``raw``, with the study's own sheet in place of the lab sheets."""
    return _with_sheets(raw, eav.study_sheet_cells(raw.study_sheet, load_time, F.lit(None).cast("long")), load_time)


def _with_sheets(raw, sheet_once: DataFrame, load_time: datetime) -> StoreCells:
    runs = loaded_runs(raw, load_time)
    rows = _of_runs(samples.analysis_rows(raw), runs)
    variants = _of_runs(scan_variants(raw.variant_calls), runs)
    # Each load holds a full sheet copy; the copies differ only in FILE_ID. The load list
    # has one row per run.
    sheets = sheet_once.drop("FILE_ID").crossJoin(runs.select("FILE_ID"))
    return StoreCells(
        analysis=eav.analysis_cells(rows, load_time),
        variants=eav.variant_cells(variants, load_time),
        sheets=sheets.select(*eav.EAV_COLUMNS),
        sheet_copy=sheet_once,
        loads=runs,
    )


def report_rows(raw, analysis: DataFrame, load_time: datetime) -> DataFrame:
    """Rows of ``analysis`` from loaded runs, each once per genome file of its sample."""
    rows = _of_runs(analysis, loaded_runs(raw, load_time))
    return samples.analysis_rows_with_fasta(rows, manifest.fasta_manifest(raw.run_files))


def report_cells(raw, load_time: datetime) -> StoreCells:
    """Store cells of a report-mode load: analyses joined to genome paths, and one
    sheet copy under the greatest FILE_ID of the runs loaded."""
    runs = loaded_runs(raw, load_time)
    variants = _of_runs(scan_variants(raw.variant_calls), runs)
    sheets = eav.sheet_cells(raw.metadata_sheet, raw.assigned_sheet, load_time, current_load_id(raw, load_time))
    return StoreCells(
        analysis=eav.analysis_cells(report_rows(raw, samples.analysis_rows(raw), load_time), load_time, with_fasta=True),
        variants=eav.variant_cells(variants, load_time),
        sheets=sheets.select(*eav.EAV_COLUMNS),
    )


class Store:
    """A store rooted at one folder; each table is a Parquet folder partitioned by
    ``FILE_ID``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def write(self, table: str, cells: DataFrame, loads: DataFrame | None = None, replace_table: bool = False, rebalance: bool = True) -> None:
        """Write cells partitioned by FILE_ID. Partitions of the FILE_IDs in ``loads`` are
        replaced and others kept, unless ``replace_table`` replaces the whole table. Spark only
        replaces partitions that get rows, so a load that no longer has any cells is emptied
        afterwards; a repeated write does that too if this one stops in between."""
        replaced = None
        if loads is not None and _exists(self.spark, self.path(table)):
            replaced = materialise(self._files(table, loads), "replaced-files")
        self._save(table, cells.select(*SCHEMAS[table].fieldNames()), "static" if replace_table else "dynamic", rebalance)
        if replaced is not None and not replaced.isEmpty():
            left = self._files(table, loads).join(replaced, ["FILE_ID", "file"], "left_semi").select("FILE_ID").distinct()
            self.empty(table, [row.FILE_ID for row in left.collect()])

    def write_copies(self, table: str, copy: DataFrame, loads: DataFrame) -> None:
        """Write the cells of ``copy`` under the FILE_ID of every row of ``loads``, as ``write`` would
        their product. Only the copy is sorted, entity by entity, which keeps its files small.

        The files of all loads are alike, so they are made once and copied. One entity is written
        as cells, which replaces what the loads held before. Where Arrow does not know the file
        system, all cells are written that way."""
        columns = [name for name in SCHEMAS[table].fieldNames() if name != "FILE_ID"]
        with changed_setting(self.spark, MANY_PARTS, "false"):
            once = materialise(copy.select(*columns).repartitionByRange("ROW_ID").sortWithinPartitions("ROW_ID"), "copied-cells")
        ids = materialise(loads.select("FILE_ID").distinct(), "copied-loads")
        by_file = can_copy(self.path(table)) and can_copy(shared_dir(self.spark))
        lowest = once.agg(F.min("ROW_ID")).first()[0] if by_file else None
        first = F.lit(True) if lowest is None else F.col("ROW_ID").eqNullSafe(F.lit(lowest))
        with changed_setting(self.spark, OPEN_WRITERS, str(LOADS_PER_TASK)):
            # Every load gets this entity, so none is left with earlier cells only.
            self.write(table, repeated(once.where(first), ids), ids if lowest is None else None, rebalance=False)
        if lowest is not None:
            copy_files(materialise(once.where(~first), "copied-files"), ids, self.path(table))

    def _save(self, table: str, cells: DataFrame, overwrite: str, rebalance: bool) -> None:
        """Replace the whole table (``static``) or the partitions that ``cells`` has (``dynamic``).
        The rebalance hint lets adaptive execution split a large load across tasks
        while keeping few files per partition."""
        (cells.hint("rebalance", "FILE_ID") if rebalance else cells).write.partitionBy("FILE_ID").mode("overwrite").option(
            "partitionOverwriteMode", overwrite).parquet(self.path(table))

    def _files(self, table: str, loads: DataFrame) -> DataFrame:
        """The files that hold cells of ``loads``."""
        files = self.read(table).select("FILE_ID", F.col("_metadata.file_name").alias("file"))
        return files.join(loads.select("FILE_ID"), "FILE_ID", "left_semi").distinct()

    def empty(self, table: str, file_ids: Iterable[int]) -> None:
        """Replace the partitions of ``file_ids`` by ones without cells. Each is replaced whole,
        so repeating this after a stop halfway gives the same table."""
        columns = T.StructType([field for field in SCHEMAS[table] if field.name != "FILE_ID"])
        nothing = self.spark.createDataFrame([], columns)
        for file_id in file_ids:
            nothing.write.mode("overwrite").parquet(os.path.join(self.path(table), f"FILE_ID={file_id}"))

    def write_side(self, name: str, df: DataFrame, loads: DataFrame, partition: str = "run") -> None:
        """Write a side output (rejects) partitioned by run, replacing the runs in ``loads``.
        A run without rejects leaves one row that holds nothing but the run."""
        df = materialise(df, name)
        df = df.unionByName(loads.select(partition).distinct().join(df.select(partition), partition, "left_anti"), allowMissingColumns=True)
        dealt_by(df, partition).write.partitionBy(partition).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(os.path.join(self.root, "_" + name))

    def summary(self, file_ids: DataFrame) -> DataFrame:
        """Entities and cells per (FILE_ID, store_table) for the given loads."""
        parts = []
        for table in STORE_TABLES:
            cells = self.read(table).join(file_ids.select("FILE_ID").distinct(), "FILE_ID", "left_semi")
            parts.append(
                cells.groupBy("FILE_ID").agg(
                    F.count_distinct("ROW_ID").alias("entities"), F.count(F.lit(1)).alias("cells")
                ).select("FILE_ID", F.lit(table).alias("store_table"), "entities", "cells")
            )
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repeated(copy: DataFrame, loads: DataFrame) -> DataFrame:
    """``copy`` for every FILE_ID of ``loads``. A task gets a part of the copy for a few loads, one
    load after the other, so the product can be written without a shuffle or a sort."""
    return loads.repartition(max(1, loads.count()), "FILE_ID").hint("shuffle_replicate_nl").crossJoin(copy)


def can_copy(path: str) -> bool:
    """Whether Arrow knows the file system of ``path``."""
    try:
        open_root(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def copy_files(cells: DataFrame, loads: DataFrame, table_path: str) -> None:
    """Put a copy of the files of ``cells`` into the partition of every FILE_ID of ``loads``. Each
    appears under its name once it is complete, so a repeated task leaves no other files."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, top = open_root(table_path)
        for batch in batches:
            for row in batch.to_pylist():
                source, file = fs.FileSystem.from_uri(row["file"])
                folder, name = f"{top}/FILE_ID={row['FILE_ID']}", posixpath.basename(file)
                hidden = f"{folder}/.{name}-{uuid.uuid4().hex}"
                fs.copy_files(file, hidden, source_filesystem=source, destination_filesystem=target)
                target.move(hidden, f"{folder}/{name}")
            yield batch

    files = cells.sparkSession.createDataFrame([(file,) for file in cells.inputFiles()], "file string")
    pairs = dealt_by(loads.select("FILE_ID").crossJoin(files), "FILE_ID")
    pairs.mapInArrow(of_batches, pairs.schema).write.format("noop").mode("overwrite").save()
    cells.sparkSession.catalog.refreshByPath(table_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_rejects(store: Store, raw, loads: DataFrame) -> None:
    store.write_side("sample_id_rejects", samples.sample_id_rejects(raw), loads)
    store.write_side("missing_input_files", manifest.missing_input_files(raw.run_files), loads)


def write_archive(store: Store, cells: StoreCells, loads: DataFrame) -> None:
    """Write the cells of an archive-mode load, with a full copy of the sheets for each of ``loads``."""
    store.write(ANALYSIS_TABLE, cells.analysis, loads)
    store.write(VARIANTS_TABLE, cells.variants, loads)
    store.write_copies(SHEETS_TABLE, cells.sheet_copy, loads)


def load_archive_store(raw, store: Store, load_time: datetime) -> DataFrame:
    """Load every run of ``raw`` into the store in archive mode and return one row per
    (FILE_ID, store_table) with the entities and cells stored for the loads."""
    loads = materialise(loaded_runs(raw, load_time), "loads")
    write_archive(store, archive_cells(raw, load_time), loads)
    _write_rejects(store, raw, loads)
    return store.summary(loads)


def load_named_runs(raw: RawTables, store: Store, load_time: datetime, runs: list[str]) -> DataFrame:
    """Load only ``runs`` in archive mode; all other loads stay as they are.

    Leaves what a joint load of all runs would leave for these. Returns one row per run and
    table with cells: ``run``, ``FILE_ID``, ``store_table``, ``entities``, ``cells`` and
    ``filled`` (cells with a value). A name without such a run changes nothing."""
    named = RunTables(raw, runs)
    load_archive_store(named, store, load_time)
    loads = loaded_runs(named, load_time)
    return _counts_by_run(store, loads)


def _counts_by_run(store: Store, loads: DataFrame) -> DataFrame:
    counts = [
        store.read(table).join(loads, "FILE_ID").groupBy("run", "FILE_ID").agg(
            F.count_distinct("ROW_ID").alias("entities"), F.count(F.lit(1)).alias("cells"), F.count("ATTR_VAL").alias("filled")
        ).select("run", "FILE_ID", F.lit(table).alias("store_table"), "entities", "cells", "filled")
        for table in STORE_TABLES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def study_runs(raw) -> DataFrame:
    """Runs with a data folder whose name starts with ``study``."""
    folders = paths.with_data_scope(raw.run_files.select("path"))
    return folders.where(F.col("folder").startswith("study")).select("run").distinct()


def load_study_store(raw, store: Store, load_time: datetime) -> DataFrame:
    """Load the study runs of ``raw``, one load each, with the study's sheet as sample metadata.

    A study's samples are not in the lab sheets, so they get a store of their own; study
    reports read it like any other. Returns counts per run and table as for named runs."""
    listing = raw.run_files.withColumn("_run", F.coalesce(paths.data_run(F.col("path")), paths.genome_run(F.col("path"))))
    study = ListedTables(raw, listing.join(study_runs(raw).withColumnRenamed("run", "_run"), "_run", "left_semi").drop("_run"))
    loads = materialise(loaded_runs(study, load_time), "loads")
    write_archive(store, study_cells(study, load_time), loads)
    _write_rejects(store, study, loads)
    return _counts_by_run(store, loads)


def load_report_store(raw, store: Store, load_time: datetime) -> DataFrame:
    """Load runs in report mode: analysis and variant partitions of the runs are
    replaced, the sheet table is replaced by the current sheets. Returns the summary
    for the loaded runs; the sheet table reports only its current FILE_ID."""
    cells, loads = report_cells(raw, load_time), materialise(loaded_runs(raw, load_time), "loads")
    store.write(ANALYSIS_TABLE, cells.analysis, loads)
    store.write(VARIANTS_TABLE, cells.variants, loads)
    store.write(SHEETS_TABLE, cells.sheets, replace_table=True)
    _write_rejects(store, raw, loads)
    return store.summary(loads)
