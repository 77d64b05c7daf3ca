"""Consecutive row numbers within groups, without funnelling a group into one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a group
to a single task; one load (one run) may hold a large share of all rows. Here rows
are range-partitioned on ``(group, order)`` so a large group spans many partitions,
each partition is sorted, and a row's number is the count of its group's rows in
earlier partitions (a small per-partition table) plus its position inside its own
partition. The partitioned rows are written to the shared folder first: counts and rows
must come from one and the same partitioning, which two branches of a plan need not share.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqledger.session import materialise

_ID = "_nr_id"
_PART = "_nr_part"
_POS = "_nr_pos"
_CNT = "_nr_cnt"
_FIRST = "_nr_first"
_BEFORE = "_nr_before"
_ALL = "_nr_all"


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols``, where null equals null."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
    joined = left.join(right, cond)
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in cols])


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    start: int = 1,
    name: str = "ROW_ID",
) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... to the rows of each group in order.

    ``order_cols`` should be a total order for repeatable numbers; rows tied on every
    order column get distinct numbers in an unspecified order.
    """
    groups = list(group_cols) or [_ALL]
    base = df if group_cols else df.withColumn(_ALL, F.lit(0))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(g) for g in groups] + order
    tagged = materialise(
        base.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ID), 33))
        .withColumn(_POS, F.col(_ID).bitwiseAND(F.lit((1 << 33) - 1))),
        "numbered-rows",
    )
    chunks = tagged.groupBy(*groups, _PART).agg(
        F.count(F.lit(1)).alias(_CNT), F.min(_POS).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(_BEFORE, F.coalesce(F.sum(_CNT).over(earlier), F.lit(0)))
    numbered = null_safe_join(tagged, chunks.drop(_CNT), groups + [_PART])
    numbered = numbered.withColumn(
        name, (F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST) + F.lit(start)).cast("long")
    )
    drop = [_ID, _PART, _POS, _FIRST, _BEFORE] + ([] if group_cols else [_ALL])
    return numbered.drop(*drop)


def dense_number(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    start: int = 1,
    name: str = "ROW_ID",
) -> DataFrame:
    """Dense rank of ``key_cols`` (ascending) within each group, starting at ``start``.

    Distinct keys are numbered once (a table far smaller than ``df``), then joined back.
    """
    distinct_keys = df.select(*group_cols, *key_cols).distinct()
    numbered = number_rows(distinct_keys, group_cols, list(key_cols), start=start, name=name)
    return null_safe_join(df, numbered, list(group_cols) + list(key_cols))
