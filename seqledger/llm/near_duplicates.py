"""Near-duplicate documents by MinHash over word shingles.

1. Each document's set of word shingles is cut into ``BANDS * BAND_ROWS`` bins by the top
   bits of the shingle hashes; the smallest hash of a bin is its minimum (one permutation
   for all bins). An empty bin takes the minimum of another bin, found by a probe order of
   its own, so sparse sets still give nearly independent values.
2. Documents with equal sets form one class; only its smallest document goes on.
3. Documents that agree on all bins of a band share a bucket. Each bucket is compared as a
   star, one centre against all other members, so candidates grow with the bucket's size and
   not with its square. The centre is the member that shares most buckets with others: in a
   group of copies that is the one they were made from, which joins the group at once.
4. Stars miss members that resemble each other but not the centre. So the members of all
   buckets that still hold several components are joined on the rarest shingles of their
   sets, counted over all of these. Similar sets always share one of these, so this finds every
   pair that is left.
5. A candidate becomes a link only if its full shingle sets are similar enough.

Rows without text or words have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.components import components
from seqledger.llm.words import WHITE_SPACE, mix, signed, split_words, window_hashes, word_rules
from seqledger.session import materialise

BANDS, BAND_ROWS = 32, 4
_BINS = BANDS * BAND_ROWS
_WORDS = word_rules(WHITE_SPACE, lower_case=True)
_PROBES = np.stack([np.random.default_rng(bin_).permutation(_BINS) for bin_ in range(_BINS)])
_EDGES = np.arange(1, _BINS, dtype=np.uint64) << np.uint64(64 - _BINS.bit_length() + 1)
_BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

SIGNATURES = "doc_id long, n_shingles long, set_sum long, set_mix long, buckets array<long>"
SETS = "doc_id long, shingles array<long>"


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a text of fewer words is one shingle."""
    words = split_words(column, _WORDS)
    windows = window_hashes(words.hashes, width)
    for begin, end in zip(words.splits[:-1], words.splits[1:], strict=True):
        if end - begin >= width:
            hashes = np.sort(windows[begin : end - width + 1])
            yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        elif end > begin:
            yield window_hashes(words.hashes[begin:end], int(end - begin))
        else:
            yield words.hashes[:0]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """One bucket per band of a non-empty sorted shingle set."""
    cuts = np.concatenate([[0], np.searchsorted(hashes, _EDGES), [len(hashes)]])
    filled = cuts[:-1] < cuts[1:]
    minima = hashes[np.minimum(cuts[:-1], len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        probes = _PROBES[empty]
        minima[empty] = minima[probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]]
    rows = minima.reshape(BANDS, BAND_ROWS)
    total = _BAND_SALT.copy()
    for i in range(BAND_ROWS):
        total = mix(total + rows[:, i])
    return total


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and fingerprints of its shingle set, and its bucket per band."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixes, buckets = [], [], [], []
            for hashes in _shingle_sets(batch.column(1), width):
                sizes.append(len(hashes))
                sums.append(hashes.sum(dtype=np.uint64))
                mixes.append(mix(hashes ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                buckets.append(_buckets(hashes) if len(hashes) else hashes)
            splits = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *buckets])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), signed(np.array(sums, np.uint64)),
                 signed(np.array(mixes, np.uint64)), pa.ListArray.from_arrays(pa.array(splits), signed(flat))],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, SIGNATURES)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Full set of shingle hashes of each document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                sets = list(_shingle_sets(part.column(1), width))
                splits = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                flat = np.concatenate([np.zeros(0, np.uint64), *sets])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(splits), signed(flat))], names=["doc_id", "shingles"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, SETS)


def _centres(buckets: DataFrame) -> DataFrame:
    """The best connected member of every bucket."""
    degrees = buckets.groupBy("member").agg(F.sum("n").alias("degree"))
    return buckets.join(degrees, "member").groupBy("bucket").agg(
        F.max(F.struct("degree", "member", "size")).alias("centre")).select("bucket", "centre")


def _star_pairs(buckets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pairs of a centre and a member of its bucket with sets of similar size."""
    return buckets.join(_centres(buckets), "bucket").where(
        (F.col("centre.member") != F.col("member"))
        & (F.least("size", "centre.size") * ratio.denominator >= F.greatest("size", "centre.size") * ratio.numerator)
    ).select(F.least("member", "centre.member").alias("a"), F.greatest("member", "centre.member").alias("b")).distinct()


def _open_members(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their component, of buckets that hold several components."""
    labelled = buckets.select("bucket", "member").join(
        labels.withColumnRenamed("node", "member"), "member", "left"
    ).withColumn("component", F.coalesce("component", "member"))
    several = labelled.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    return labelled.join(several, "bucket", "left_semi").select("member", "component").distinct()


def _rarest_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """The shingles of each set of which similar sets of other components share at least one.

    With all sets in one order of shingles, two sets that share ``ratio`` of their union meet
    within the first 1 - ``ratio`` of each. Shingles that only one component has come first: no
    set of another component can meet there, so a set with enough of them is done. The others
    follow by the number of sets that hold them, rarest first. ``sets`` has ``row`` (unique),
    ``doc_id``, ``component`` and ``shingles``. ``place`` counts from 0."""
    held = sets.select("row", "component", F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    others = held.select("row", "shingle").join(spread.select("shingle", "n"), "shingle").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("others"))
    needed = F.expr(f"(size * {ratio.numerator}L + {ratio.denominator - 1}L) div {ratio.denominator}L")
    left = (F.size("others") + 1 - needed).cast("int")
    sized = sets.select("row", F.col("doc_id").alias("member"), "component", F.size("shingles").alias("size"))
    return sized.join(others.withColumn("own", F.size("others")), "row").withColumn("left", left).where("left > 0").select(
        "member", "component", "size", (F.col("size") - F.col("own")).alias("own"), F.posexplode(F.slice("others", F.lit(1), F.col("left"))).alias("nth", "other")
    ).select(F.col("other.shingle").alias("shingle"), "member", "component", "size", (F.col("own") + F.col("nth")).alias("place"))


def _remaining_pairs(members: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """All pairs from different components of ``members`` whose sets can be similar enough."""
    open_sets = materialise(
        sets.where(F.size("shingles") > 0).join(members.withColumnRenamed("member", "doc_id"), "doc_id")
        .withColumn("row", F.monotonically_increasing_id()), "open-sets")
    rows = materialise(_rarest_shingles(open_sets, ratio), "rarest-shingles")
    a, b = rows.alias("a"), rows.alias("b")
    # What two sets can share from their first common shingle on.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.member") < F.col("b.member"))
                  & (F.col("a.component") != F.col("b.component"))
                  & (most * (ratio.numerator + ratio.denominator) >= (F.col("a.size") + F.col("b.size")) * ratio.numerator)
                  ).select(F.col("a.member").alias("a"), F.col("b.member").alias("b")).distinct()


def _versions(found: DataFrame, classes: DataFrame, same_set: list[str]) -> DataFrame:
    """Links between the classes of a doc_id that occurs with different sets."""
    repeated = found.where("n_shingles > 0").groupBy("doc_id").agg(
        F.min("set_mix").alias("_low"), F.max("set_mix").alias("_high")).where("_low < _high")
    own = found.join(repeated.select("doc_id"), "doc_id").join(classes, same_set).select("doc_id", "member")
    first = own.groupBy("doc_id").agg(F.min("member").alias("first"))
    return own.join(first, "doc_id").where("member > first").select(F.col("first").alias("a"), F.col("member").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Words are runs of non-white-space with A-Z lower-cased; documents link when
    |A and B| / |A or B| >= ``similarity`` (a decimal, compared exactly). Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable by links, itself included) and ``kept`` (doc_id = component_id). Rows that
    repeat a doc_id are versions of one document, which links if any version does. Rows
    without a doc_id are left out.
    """
    ratio = Fraction(similarity)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = materialise(signatures(docs, width), "signatures")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    classes = found.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("member"))

    members = found.join(classes.select(F.col("member").alias("doc_id"), *same_set), ["doc_id", *same_set], "left_semi")
    rows = members.select(
        F.explode("buckets").alias("bucket"), F.col("doc_id").alias("member"), F.col("n_shingles").alias("size")
    )
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = materialise(rows.join(shared, "bucket"), "buckets")
    candidates = buckets.select(F.col("member").alias("doc_id")).distinct()
    sets = materialise(shingle_sets(docs.join(candidates, "doc_id", "left_semi"), width), "shingle-sets")

    labels, links = None, materialise(_versions(found, classes, same_set), "versions")
    if not buckets.isEmpty():
        stars = materialise(_compare(_star_pairs(buckets, ratio), sets, ratio), "compared")
        links = links.unionByName(stars.where("linked").select("a", "b"))
        pairs = _remaining_pairs(_open_members(buckets, components(links)), sets, ratio).join(stars, ["a", "b"], "left_anti")
        rest = materialise(_compare(pairs, sets, ratio), "compared")
        links = links.unionByName(rest.where("linked").select("a", "b"))
    if not links.isEmpty():
        labels = components(links)

    of_class = classes if labels is None else classes.join(
        labels.withColumnRenamed("node", "member"), "member", "left"
    )
    component = F.col("member") if labels is None else F.coalesce("component", "member")
    return found.join(of_class.select(*same_set, component.alias("component_id")), same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compare(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Whether the full sets of each pair are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - F.col("both")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", both.alias("both"), "in_a", "in_b")
        .select("a", "b", (F.col("both") * ratio.denominator >= union * ratio.numerator).alias("linked"))
        .groupBy("a", "b").agg(F.max("linked").alias("linked"))
    )
