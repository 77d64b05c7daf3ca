"""Metrics of every sample with all columns that its files have.

Columns are data here, not part of a schema: a row carries an array of (name, value), and the
metric files of a folder are joined on the sample as in ``samples.sample_metrics``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths
from seqledger.operators.numbering import number_rows
from seqledger.schema import METRIC_FILES
from seqledger.sources.manifest import SCOPE
from seqledger.sources.metric_lines import SAMPLE, file_columns, parsed_lines, unusable_lines

CLEANING, ALIGNED, SNP = METRIC_FILES
KEY = [*SCOPE, SAMPLE]
CELLS = "array<struct<name:string,value:string>>"


def _scoped(df: DataFrame) -> DataFrame:
    path = F.col("path")
    return df.withColumns({"run": paths.data_run(path), "grouping": paths.data_grouping(path), "folder": paths.data_folder(path),
                           "file": paths.base_name(path)})


def _text_columns(aligned: DataFrame) -> DataFrame:
    """Columns of each file in which any value is not a number."""
    cells = aligned.where(F.col("values").isNotNull()).select("path", F.explode(F.arrays_zip("names", "values")).alias("cell"))
    return cells.where(F.col("cell.values").isNotNull() & ~keys.is_number(F.col("cell.values"))).groupBy("path").agg(
        F.collect_set("cell.names").alias("texts"))


def folder_columns(columns: DataFrame, texts: DataFrame) -> DataFrame:
    """Per folder, a map from each file's columns to the names under which they are stored.

    Columns of both the cleaning and the SNP file get ``_x`` and ``_y``. Of the aligned file only
    columns without text are stored; one whose name another file has too gets ``_mean``."""
    own = lambda file: F.coalesce(F.max(F.when(F.col("file") == file, F.col("stored"))), F.array().cast("array<string>"))
    stored = F.array_except("names", F.array_append(F.coalesce("texts", F.array().cast("array<string>")), F.lit(SAMPLE)))
    folders = columns.join(texts, "path", "left").withColumn("stored", stored).groupBy(*SCOPE).agg(
        own(CLEANING).alias("_c"), own(ALIGNED).alias("_a"), own(SNP).alias("_s"))
    renamed = lambda names, mark, *others: F.transform(names, lambda name: F.struct(
        name.alias("column"), F.when(F.array_contains(F.concat(*others), name), F.concat(name, F.lit(mark))).otherwise(name).alias("name")))
    return folders.select(*SCOPE, renamed("_c", "_x", "_s").alias("cleaning"), renamed("_s", "_y", "_c").alias("snp"),
                          renamed("_a", "_mean", "_c", "_s").alias("aligned"))


def _file_rows(rows: DataFrame, folders: DataFrame, file: str, side: str) -> DataFrame:
    """Rows of one file per folder with their cells under the stored names."""
    value = lambda column: F.get("values", (F.array_position("names", column) - 1).cast("int"))
    cells = F.transform(side, lambda c: F.struct(c["name"].alias("name"), value(c["column"]).alias("value")))
    return rows.where(F.col("file") == file).join(folders.select(*SCOPE, side), SCOPE).select(*KEY, cells.alias(side))


def _means(aligned: DataFrame) -> DataFrame:
    """The cells of a sample's reads averaged column by column."""
    values = aligned.select(*KEY, F.explode("aligned").alias("cell")).groupBy(*KEY, "cell.name").agg(
        F.avg(F.col("cell.value").try_cast("double")).alias("mean"))
    means = values.groupBy(*KEY).agg(F.collect_list(F.struct("name", keys.render_mean(F.col("mean")).alias("value"))).alias("aligned"))
    # Samples of files without any averaged column stay.
    return aligned.select(*KEY).distinct().join(means, KEY, "left")


def open_metric_rows(metric_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per joined sample (run, grouping, folder, SAMPLE, SAMPLE_ID and all ``cells``),
    and the lines that could not be used.

    Rows of a grouping have the same cell names: every column that any of its folders has, null
    where the own folder lacks it."""
    parsed = _scoped(parsed_lines(metric_lines))
    folders = folder_columns(_scoped(file_columns(metric_lines)), _text_columns(parsed.where(F.col("file") == ALIGNED)))
    rows = parsed.where(F.col("values").isNotNull() & keys.normalize_sample_id(F.col(SAMPLE)).isNotNull())
    sides = {side: _file_rows(rows, folders, file, side) for side, file in (("cleaning", CLEANING), ("aligned", ALIGNED), ("snp", SNP))}
    joined = sides["cleaning"].join(_means(sides["aligned"]), KEY, "full").join(sides["snp"], KEY, "full")

    every = F.concat(*[F.transform(side, lambda c: c["name"]) for side in sides])
    groupings = folders.groupBy("run", "grouping").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(every)))).alias("columns"))
    own = F.concat(*[F.coalesce(side, F.array().cast(CELLS)) for side in sides])
    lacking = F.transform(F.array_except("columns", F.transform("own", lambda c: c["name"])),
                          lambda name: F.struct(name.alias("name"), F.lit(None).cast("string").alias("value")))
    cells = joined.withColumn("own", own).join(groupings, ["run", "grouping"]).select(
        *KEY, keys.normalize_sample_id(F.col(SAMPLE)).alias("SAMPLE_ID"), F.array_sort(F.concat("own", lacking)).alias("cells"))
    return cells, unusable_lines(parsed)


def open_metric_cells(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Joined samples as store cells: one load per run, entities numbered from 1, every column
    an attribute, and the run and sample ID as ``CGS_Number`` and ``SAMPLE_ID``."""
    keyed = rows.withColumn("FILE_ID", keys.load_id(F.col("run"), load_time))
    numbered = number_rows(keyed, ["FILE_ID"], ["grouping", "folder", SAMPLE, F.xxhash64("cells")])
    named = F.array(*[F.struct(F.lit(name).alias("name"), F.col(column).alias("value")) for name, column in (("CGS_Number", "run"), ("SAMPLE_ID", "SAMPLE_ID"))])
    return numbered.select("FILE_ID", "ROW_ID", F.inline(F.concat("cells", named)).alias("ATTR_ID", "ATTR_VAL"))
