"""Entity-attribute-value (EAV) cells: melting wide rows into the store and back.

Store tables hold ``FILE_ID, ROW_ID, ATTR_ID, ATTR_VAL`` (variants add ``SEQ``):
one load per ``FILE_ID``, one entity per ``(FILE_ID, ROW_ID)``. Any header becomes an
attribute, so files whose columns drift over time load without schema changes.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.functions import keys
from seqledger.operators.numbering import dense_number, null_safe_join, number_rows
from seqledger.operators.samples import ANALYSIS_ATTRS
from seqledger.schema import (
    ASSIGNED_FILE_NAME,
    ASSIGNED_HEADERS,
    METADATA_FILE_NAME,
    METADATA_HEADERS,
    STUDY_FILE_NAME,
    STUDY_HEADERS,
    VARIANT_COLUMNS,
)
from seqledger.sources.scans import sheet_rows

EAV_COLUMNS = ["FILE_ID", "ROW_ID", "ATTR_ID", "ATTR_VAL"]
VARIANT_EAV_COLUMNS = ["FILE_ID", "ROW_ID", "SEQ", "ATTR_ID", "ATTR_VAL"]


def melt(df: DataFrame, id_cols: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per (entity, attribute): ``ATTR_ID`` is the column name and
    ``ATTR_VAL`` its value as text; null cells are kept."""
    cells = F.array(
        *[F.struct(F.lit(a).alias("ATTR_ID"), keys.q(a).cast("string").alias("ATTR_VAL")) for a in attrs]
    )
    return df.select(*id_cols, F.inline(cells))


def pivot(cells: DataFrame, key_cols: Sequence[str], spec: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per entity; column ``name`` joins the entity's non-null values of
    attribute ``attr`` sorted by code point with ``,`` (repeats kept), null if none.

    Cells of other attributes are filtered out first, so a Parquet store reads only
    the listed attributes."""
    attrs = sorted({a for _, a in spec})
    wanted = cells.where(F.col("ATTR_ID").isin(*attrs))
    aggs = [
        keys.sorted_join(F.collect_list(F.when(F.col("ATTR_ID") == F.lit(a), F.col("ATTR_VAL")))).alias(name)
        for name, a in spec
    ]
    return wanted.groupBy(*key_cols).agg(*aggs)


def _content_order(df: DataFrame, lead: Sequence[str]) -> list[Column]:
    """A repeatable total order: the leading columns, then a hash of every column."""
    return [keys.q(c) for c in lead] + [F.xxhash64(*[keys.q(c) for c in df.columns])]


def analysis_cells(rows: DataFrame, load_time: datetime, with_fasta: bool = False) -> DataFrame:
    """Melt analysis rows into store cells: one load per run (``FILE_ID`` from the
    run and load time), entities numbered 1..n within each load. With ``with_fasta``
    each entity also carries its ``FASTA_PATH``."""
    attrs = list(ANALYSIS_ATTRS) + (["FASTA_PATH"] if with_fasta else [])
    keyed = rows.withColumn("FILE_ID", keys.load_id(F.col("run"), load_time))
    order = _content_order(rows, ["grouping", "folder", "SAMPLE", "SAMPLE_ID"])
    numbered = number_rows(keyed, ["FILE_ID"], order, start=1)
    return melt(numbered, ["FILE_ID", "ROW_ID"], attrs)


def variant_cells(scanned: DataFrame, load_time: datetime) -> DataFrame:
    """Melt variant lines into store cells, one entity per sample file stem and
    grouping: ``ROW_ID`` = dense rank of (grouping, stem) + dense rank of grouping
    within the load, so numbering starts at 2 and skips one between groupings."""
    keyed = scanned.withColumn("FILE_ID", keys.load_id(F.col("run"), load_time))
    # Both ranks are found on the few entities, so the lines are joined once.
    entities = keyed.select("FILE_ID", "grouping", "SAMPLE_ID").distinct()
    by_sample = number_rows(entities, ["FILE_ID"], ["grouping", "SAMPLE_ID"], name="_sample_rank")
    by_grouping = dense_number(by_sample, ["FILE_ID"], ["grouping"], name="_grouping_rank")
    ranked = by_grouping.select("FILE_ID", "grouping", "SAMPLE_ID", (F.col("_sample_rank") + F.col("_grouping_rank")).alias("ROW_ID"))
    numbered = null_safe_join(keyed, ranked, ["FILE_ID", "grouping", "SAMPLE_ID"])
    return melt(numbered, ["FILE_ID", "ROW_ID", "SEQ"], ["SAMPLE_ID", *VARIANT_COLUMNS])


def _stamped_sheet(sheet: DataFrame, headers: dict[str, str], file_name: str, load_time: datetime) -> DataFrame:
    return sheet_rows(sheet, headers).withColumns(
        {"FileName": F.lit(file_name), "TIMESTAMP": F.lit(keys.format_store_time(load_time))}
    )


def sheet_cells(
    metadata: DataFrame,
    assigned: DataFrame,
    load_time: datetime,
    file_id: Column | int,
    metadata_name: str = METADATA_FILE_NAME,
    assigned_name: str = ASSIGNED_FILE_NAME,
) -> DataFrame:
    """Both lab sheets as store cells of one load: metadata rows are entities
    0..m-1, assigned rows m..m+a-1, each with every sheet column plus ``FileName``
    and ``TIMESTAMP``. Repeated sheet rows stay separate entities."""
    meta = _stamped_sheet(metadata, METADATA_HEADERS, metadata_name, load_time).withColumn("_rank", F.lit(0))
    assign = _stamped_sheet(assigned, ASSIGNED_HEADERS, assigned_name, load_time).withColumn("_rank", F.lit(1))
    both = meta.unionByName(assign, allowMissingColumns=True)
    numbered = number_rows(both, [], ["_rank", "row_no"], start=0).withColumn(
        "FILE_ID", file_id if isinstance(file_id, Column) else F.lit(file_id).cast("long")
    )
    meta_attrs = list(METADATA_HEADERS.values()) + ["FileName", "TIMESTAMP"]
    assign_attrs = list(ASSIGNED_HEADERS.values()) + ["FileName", "TIMESTAMP"]
    return melt(numbered.where(F.col("_rank") == 0), ["FILE_ID", "ROW_ID"], meta_attrs).unionByName(
        melt(numbered.where(F.col("_rank") == 1), ["FILE_ID", "ROW_ID"], assign_attrs)
    )


def study_sheet_cells(study: DataFrame, load_time: datetime, file_id: Column | int) -> DataFrame:
    """A study's sample sheet as the store's sheet cells: row i (by row number) is
    entity i-1, with sanitised ``SAMPLE_ID``, the study columns, ``FileName`` and
    ``TIMESTAMP``."""
    rows = _stamped_sheet(study, STUDY_HEADERS, STUDY_FILE_NAME, load_time)
    numbered = number_rows(rows, [], ["row_no"], start=0).withColumn(
        "FILE_ID", file_id if isinstance(file_id, Column) else F.lit(file_id).cast("long")
    )
    return melt(numbered, ["FILE_ID", "ROW_ID"], list(STUDY_HEADERS.values()) + ["FileName", "TIMESTAMP"])


def next_row_id(cells: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Next free ``ROW_ID`` per requested ``FILE_ID``: greatest stored ROW_ID + 1, or
    1 when the table has no row for it."""
    top = cells.groupBy("FILE_ID").agg(F.max("ROW_ID").alias("_max"))
    return file_ids.select("FILE_ID").distinct().join(top, "FILE_ID", "left").select(
        "FILE_ID", F.coalesce(F.col("_max") + 1, F.lit(1).cast("long")).alias("next_row_id")
    )
