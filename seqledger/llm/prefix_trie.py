"""Conversations that begin alike, as a trie of their turns.

A node is a sequence of turns with which at least one conversation begins. Few turns need to be
looked at one by one:

1. The turns of a conversation are cut into blocks of fixed length. A block has a digest, and
   the digests of all blocks up to it are folded into one key, in as many steps as the number
   of blocks can be halved. Conversations with the same key are the same up to there.
2. Where all conversations that go on after a block go on with the same next block, its turns
   have the same conversations as the block. Only where they go on with different ones, digests
   of shorter and shorter starts of these blocks tell at which turn they part.
3. Sums over subtrees are taken by doubling: each step adds what lies twice as far below.

A node is known by its depth and its smallest conversation, which no other node of that depth
has. Texts are replaced by digests before anything is shuffled, and no step gathers a
conversation, a node's conversations or its children in one place. Digests are SHA-256, so
different turns are never taken for equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.operators.numbering import number_rows
from seqledger.session import materialise

BLOCK_TURNS = 4
ENDS = "depth long, conv_id long, ends_sha256 string"
NODE = ["depth", "conv_id"]


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def turn_digests(turns: DataFrame) -> DataFrame:
    """Turns in order as ``conv_id``, ``place`` (from 0), ``digest`` and ``chars``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        _digest(F.length(role).cast("string").cast("binary"), F.lit(":").cast("binary"), role.cast("binary"), text.cast("binary")).alias("digest"))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    return number_rows(slim, ["conv_id"], order, start=0, name="place").select("conv_id", "place", "digest", "chars")


def blocks_of(turns: DataFrame, length: int) -> DataFrame:
    """Blocks of up to ``length`` turns: ``conv_id``, ``block`` (from 1), ``turns``, ``key`` (of all
    turns up to the block's end) and ``before`` (the key of the block before, null for the first)."""
    blocks = materialise(
        turns.groupBy("conv_id", (F.floor(F.col("place") / length) + 1).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "chars"))).alias("turns")
        ).withColumn("key", _digest(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "").cast("binary"))),
        "turn-blocks")
    keys, reach = blocks.select("conv_id", "block", "key"), 1
    last = keys.agg(F.max("block")).first()[0] or 0
    while reach < last:
        earlier = keys.select("conv_id", (F.col("block") + reach).alias("block"), F.col("key").alias("earlier"))
        keys = materialise(keys.join(earlier, ["conv_id", "block"], "left").select(
            "conv_id", "block", F.when(F.col("earlier").isNull(), F.col("key")).otherwise(_digest("earlier", "key")).alias("key")), "block-keys")
        reach *= 2
    before = keys.select("conv_id", (F.col("block") + 1).alias("block"), F.col("key").alias("before"))
    return blocks.drop("key").join(keys, ["conv_id", "block"]).join(before, ["conv_id", "block"], "left")


def _turn_keys(blocks: DataFrame, length: int) -> DataFrame:
    """A row per turn of every block: ``depth``, its ``key`` and that of the turn above, ``over``.
    Here the last turn of a full block has the block's key, on which the next block builds."""
    start = F.coalesce("before", F.lit(b""))
    upto = lambda i: F.when(i == 0, start).when(i == length, F.col("key")).otherwise(F.unhex(F.sha2(F.concat(
        start, F.array_join(F.transform(F.slice("turns", 1, i), lambda t: F.hex(t["digest"])), "").cast("binary")), 256)))
    steps = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(
        upto(i).alias("key"), upto(i - 1).alias("over"), F.element_at("turns", i)["chars"].alias("chars"),
        (F.element_at("turns", i)["place"] + 1).alias("depth")))
    kept = [c for c in blocks.columns if c not in ("key", "before", "turns")]
    return blocks.select(*kept, F.explode(steps).alias("s")).select(*kept, "s.*")


def _nodes(blocks: DataFrame, length: int) -> DataFrame:
    """Every node but the root: ``depth``, ``key``, ``over``, ``conv_id``, ``n_convs``, ``chars``."""
    groups = materialise(
        blocks.groupBy("block", "before", "key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "block-groups")
    ways = groups.groupBy("block", "before").agg((F.count(F.lit(1)) > 1).alias("parts"))
    same_start = (groups["block"] == ways["block"]) & groups["before"].eqNullSafe(ways["before"])
    groups = groups.join(ways, same_start).select(groups["*"], "parts")
    shown = _turn_keys(groups.join(blocks.select("conv_id", "block", "turns"), ["conv_id", "block"]), length)
    parting = shown.where("parts").groupBy("depth", "key").agg(
        F.first("over").alias("over"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("chars").alias("chars"))
    return shown.where("not parts").select(parting.columns).unionByName(parting)


def _add_subtrees(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over the node's subtree, itself included.

    In each step a node has the sum of all nodes less than ``reach`` below it and gives it to
    ``up``, its ancestor ``reach`` above. Nodes without one are done giving."""
    above = F.col("parent_conv_id").alias("up")
    givers, reach, gains = nodes.where("depth > 0").select(*NODE, above, *columns), 1, []
    while not givers.isEmpty():
        gained = materialise(givers.groupBy((F.col("depth") - reach).alias("depth"), F.col("up").alias("conv_id")).agg(
            *[F.sum(c).alias(c) for c in columns]), "subtree-gains")
        gains.append(gained)
        jumps = givers.select((F.col("depth") + reach).alias("depth"), F.col("conv_id").alias("up"), F.col("up").alias("next"))
        more = gained.select(*NODE, *[F.col(c).alias(f"more_{c}") for c in columns])
        givers = materialise(
            givers.where(F.col("depth") >= 2 * reach).join(jumps, ["depth", "up"]).join(more, NODE, "left").select(
                *NODE, F.col("next").alias("up"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]),
            "subtree-givers")
        reach *= 2
    parts = reduce(DataFrame.unionByName, gains, nodes.select(*NODE, *columns))
    return nodes.drop(*columns).join(parts.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in columns]), NODE)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node. They pass by in order, one at a time."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for *here, member in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if here == node:
                    digest.update(b",%d" % member)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256(b"%d" % member)
            yield _end_rows(done)
        if node:
            yield _end_rows([(*node, digest.hexdigest())])

    return ends.select(*NODE, "member").repartition(*NODE).sortWithinPartitions(*NODE, "member").mapInArrow(of_batches, ENDS)


def _end_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, nulls first, then of role and text digest; repeated rows are turns
    of their own. A null role or text is empty, rows without ``conv_id`` are left out.
    ``conversations`` may name further ``conv_id``s, which have no turns. Returns per node:

    * ``conv_id``: the smallest conversation that begins with it; ``depth``: its number of turns;
    * ``parent_conv_id``: that of the node one turn shorter (null for the root, of no turns);
    * ``n_convs``: conversations that begin with it; ``n_children``; ``n_leaves``: childless nodes
      in its subtree, itself included;
    * ``saved_tokens``: characters that need not be stored or computed again in its subtree, as each
      node's last text serves all its conversations;
    * ``ends_sha256``: SHA-256 of the conversations that end there, ascending and joined by commas.

    Without conversations there are no nodes.
    """
    ordered = turn_digests(turns)
    blocks = materialise(blocks_of(ordered, block_turns), "keyed-blocks")
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("key"), F.lit(None).cast("binary").alias("over"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"))
    keyed = materialise(_nodes(blocks, block_turns).unionByName(root), "trie-nodes")

    parents = keyed.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("over"), F.col("conv_id").alias("parent_conv_id"))
    linked = keyed.join(parents, ["depth", "over"], "left")
    children = linked.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(linked.join(children, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "linked-nodes")

    last = blocks.groupBy("conv_id").agg(F.max("block").alias("block"))
    final = _turn_keys(blocks.withColumnRenamed("conv_id", "member").join(
        last.withColumnRenamed("conv_id", "member"), ["member", "block"]).withColumn("size", F.size("turns")), block_turns)
    final = final.where(F.col("depth") == (F.col("block") - 1) * block_turns + F.col("size")).select("member", "depth", "key")
    turnless = ids.join(last, "conv_id", "left_anti").select(F.col("conv_id").alias("member"), F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("key"))
    ends = _end_digests(final.unionByName(turnless).join(keyed.select("depth", "key", "conv_id"), ["depth", "key"]))

    return _add_subtrees(nodes, ["n_leaves", "saved_tokens"]).join(ends, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
