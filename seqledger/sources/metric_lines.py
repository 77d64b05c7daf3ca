"""Metric files read line by line, with whatever columns their headers name.

The first line of a file that is not empty names its columns, so new metrics need no change
here. Nothing depends on the order of columns. Lines that cannot be used are kept apart with
the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys, paths

SAMPLE = "SAMPLE"
EXTRA_FIELDS, NO_SAMPLE_ID = "more fields than the header", "no sample ID"


def _column_names(header):
    """Names of a header line. A name that occurs again gets the number of earlier ones, as in
    ``DEPTH.1``, so that no column is lost."""
    names = F.split(header, "\t", -1)
    earlier = lambda name, i: F.size(F.filter(F.slice(names, 1, i), lambda other: other == name))
    return F.transform(names, lambda name, i: F.when(earlier(name, i) > 0, F.concat(name, F.lit("."), earlier(name, i).cast("string"))).otherwise(name))


def parsed_lines(metric_lines: DataFrame) -> DataFrame:
    """Every line below its file's header: ``path``, ``line_no``, ``line``, the file's column
    ``names``, the line's ``values`` in the same order and its raw ``SAMPLE``.

    Missing last fields and missing-value tokens are null values. ``values`` is null for a line
    with more fields than names. Empty lines are left out; a line delivered twice counts once."""
    lines = metric_lines.where(F.length("line") > 0).select("path", "line_no", "line")
    # All steps below work file by file, so lines are exchanged once.
    lines = lines.repartition("path").dropDuplicates(["path", "line_no"])
    headers = lines.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("header")).select(
        "path", F.col("header.line_no").alias("header_no"), _column_names(F.col("header.line")).alias("names"))
    fields = F.split("line", "\t", -1)
    values = F.transform("names", lambda name, i: keys.missing_to_null(F.get(fields, i)))
    return lines.join(headers, "path").where(F.col("line_no") > F.col("header_no")).select(
        "path", "line_no", "line", "names", F.when(F.size(fields) <= F.size("names"), values).alias("values")
    ).withColumn(SAMPLE, F.get("values", (F.array_position("names", SAMPLE) - 1).cast("int")))


def file_columns(metric_lines: DataFrame) -> DataFrame:
    """Column names of every metric file, also of those that hold only a header."""
    headers = metric_lines.where(F.length("line") > 0).groupBy("path").agg(F.min_by("line", "line_no").alias("header"))
    return headers.select("path", _column_names(F.col("header")).alias("names"))


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """Lines with too many fields or without a sample ID: run, path, line_no, line, reason."""
    reason = F.when(F.col("values").isNull(), EXTRA_FIELDS).when(keys.normalize_sample_id(F.col(SAMPLE)).isNull(), NO_SAMPLE_ID)
    return parsed.select(paths.data_run(F.col("path")).alias("run"), "path", "line_no", "line", reason.alias("reason")).where("reason is not null")
