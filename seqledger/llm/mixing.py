"""Mix sources of documents to target weights by fitting token budgets exactly.

Every source gets a word budget from its weight. A budget above the source's size repeats
the whole source; what remains is a subset-sum problem. Documents of equal length are
interchangeable, so the fit works on counts by exact length: most of the budget is spread
over all lengths in proportion, and a bounded-knapsack table over the lengths still free, in
seeded order, finds the counts that fill the rest. So documents of every length can enter. Then that many documents of each length are picked in
the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqledger.session import materialise

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
_SLOTS = 4096
_TABLE = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total
    size by weight. A target stops at ``max_copies`` times its source's size and the excess
    is shared again by weight: the targets are the least of that limit and one common level
    times the weight. The level is found over sources sorted by the level at which they
    stop; only one row per source is sorted."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_nth") % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_nth", F.row_number().over(order) - 1).withColumn("_weight", weight)
    ranked = ranked.withColumn("_most", F.col("source_size") * float(max_copies)).withColumn("_stop", F.col("_most") / F.col("_weight"))
    everything = Window.partitionBy(F.lit(0))
    filled = everything.orderBy("_stop", "_nth")
    level = (F.sum("source_size").over(everything) - F.sum("_most").over(filled) + F.col("_most")) / (
        F.sum("_weight").over(everything) - F.sum("_weight").over(filled) + F.col("_weight"))
    ranked = ranked.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") <= F.col("_stop"), F.struct("_stop", "_nth", "_level"))).over(everything)["_level"]
    return ranked.withColumn("target", F.least("_most", F.coalesce(common, F.lit(0.0)) * F.col("_weight"))).select(
        *sizes.columns, "target")


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17) -> np.ndarray:
    """How many documents of each length to take so their words sum to ``budget``, or to
    the nearest sum below it that the search finds. ``lengths`` are distinct and ascending."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    rng = np.random.default_rng(seed)
    # Remainders carry over from length to length, so lengths with few documents get their share.
    upto = np.floor(np.cumsum(counts) * (max(0, budget - _TABLE // 2) / total) + rng.random()).astype(np.int64)
    taken = np.minimum(np.diff(upto, prepend=0), counts)
    rest = budget - int((lengths * taken).sum())
    order = rng.permutation(len(lengths))
    for i in order:
        fewer = min(int(taken[i]), -(min(0, rest) // int(lengths[i])))
        taken[i] -= fewer
        rest += fewer * int(lengths[i])
    for i in order:
        extra = min(int(counts[i] - taken[i]), max(0, rest - _TABLE // 2) // int(lengths[i]))
        taken[i] += extra
        rest -= extra * int(lengths[i])
    # reachable[k]: sums of the first k choices, one bit per number of words up to the rest.
    chunks, reachable = [], [1]
    room = (1 << (rest + 1)) - 1
    for i in order:
        free = min(int(counts[i] - taken[i]), rest // int(lengths[i]))
        size = 1
        while free > 0 and not reachable[-1] >> rest & 1:
            size = min(size, free)
            chunks.append((i, size))
            reachable.append((reachable[-1] | reachable[-1] << size * int(lengths[i])) & room)
            free, size = free - size, size * 2
    left = reachable[-1].bit_length() - 1
    for (i, size), before in zip(reversed(chunks), reversed(reachable[:-1]), strict=True):
        if not before >> left & 1:
            taken[i] += size
            left -= size * int(lengths[i])
    return taken


def _fit_source(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Copies that all documents of a length get, and how many get one more."""
    rows = rows.sort_values("size")
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole, rest = divmod(round(target), size)
    picked = fit_counts(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), rest, seed)
    return rows[["source", "size"]].assign(copies=whole, picked=picked)


def _picked(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Mark the first ``picked`` documents of each source and length in hash order.

    Whole slots of the hash range are taken or left by their counts; only documents of the
    one slot in which the number is reached are sorted."""
    same = ["source", "size"]
    slotted = docs.withColumn("_slot", F.pmod("_order", F.lit(_SLOTS)))
    slots = slotted.groupBy(*same, "_slot").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*same).orderBy("_slot"))
    joined = slots.withColumn("_upto", upto).join(
        plan, slots["source"].eqNullSafe(plan["source"]) & (slots["size"] == plan["size"])
    ).select(slots["source"].alias("_source"), slots["size"].alias("_size"), F.col("_slot").alias("_in"), "copies",
             (F.col("picked") - F.col("_upto") + F.col("_n")).alias("_wanted"), "_n")
    marked = slotted.join(
        joined, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_slot") == F.col("_in")), "left")
    border = (F.col("_wanted") > 0) & (F.col("_wanted") < F.col("_n"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "_slot").orderBy("_order", "doc_id", "_row"))
    inner = marked.where(border).withColumn("_more", (rank <= F.col("_wanted")).cast("long"))
    outer = marked.where(~F.coalesce(border, F.lit(False))).withColumn("_more", F.coalesce((F.col("_wanted") >= F.col("_n")).cast("long"), F.lit(0)))
    return inner.unionByName(outer).withColumn("copies", F.coalesce("copies", F.lit(0)) + F.col("_more"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 17
) -> DataFrame:
    """Choose how often each document enters the mix.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``. Null and empty texts have size 0
    and never enter; a null source is a source of its own; the same input and seed give the
    same mix. Rows that repeat a doc_id are chosen one by one."""
    counted = materialise(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("_row")),
        "document-sizes",
    ).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
    lengths = counted.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialise(source_targets(sizes, weights, max_copies), "source-targets")
    wanted = targets.select(F.col("source").alias("_source"), "source_size", "target")
    with_target = lengths.where("size > 0").join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    kind = dict(docs.dtypes)["source"]
    plan = materialise(
        with_target.groupBy("source").applyInPandas(lambda rows: _fit_source(rows, seed), f"source {kind}, size long, copies long, picked long"), "mix-plan")
    chosen = _picked(counted, plan)
    return chosen.join(wanted.withColumnRenamed("_source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "copies")
