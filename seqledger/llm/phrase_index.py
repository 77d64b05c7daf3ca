"""Positional inverted index over a corpus, and phrase search for benchmark contamination.

The index is a table of segments. A segment covers some documents and holds, for every term
in them, the sorted list of its positions; positions count the words of the segment. Terms
are 64-bit word hashes. Segments are written to the shared folder once and can be searched
for any number of test sets.

A search splits test items into windows of consecutive words. A window is looked up from its
rarest term in the corpus: that term's positions, moved by its offset in the window, are
intersected with the lists of the next rarest terms. Test items are taken in blocks of
bounded size, so the part of them that each task holds never grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seqledger.llm.words import PUNCTUATION, signed, split_words, word_rules
from seqledger.session import materialise

SEGMENT_BYTES = 8 << 20
SEGMENTS_PER_FILE = 1
BLOCK_WORDS = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_WORDS = word_rules(PUNCTUATION, lower_case=True)

# The long lists are stored as the bytes of NumPy arrays: for every element of an array column,
# Parquet readers also keep two levels in memory.
SEGMENTS = """rows array<long>, doc_ids array<long>, first_words array<int>,
              terms binary, first_positions binary, positions binary"""
STORED = {"terms": np.uint64, "first_positions": np.int32, "positions": np.int32}
MATCHES = "row long, item int, begin int, end int"


def word_count(text: Column) -> Column:
    """Number of words as the index counts them; null for null."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"))


def build_index(docs: DataFrame) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) and return it.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. Every row
    gets a number of its own (``rows``), so repeated doc_ids stay apart."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                words = split_words(part.column(2), _WORDS)
                order = np.argsort(words.hashes, kind="stable")
                terms = words.hashes[order]
                heads = np.flatnonzero(np.concatenate([[len(terms) > 0], terms[1:] != terms[:-1]])[: len(terms)])
                yield pa.RecordBatch.from_arrays(
                    [_one(part.column(0)), _one(part.column(1)), _one(words.splits), _stored("terms", terms[heads]),
                     _stored("first_positions", np.append(heads, len(terms))), _stored("positions", order)],
                    names=["rows", "doc_ids", "first_words", "terms", "first_positions", "positions"],
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialise(numbered.mapInArrow(of_batches, SEGMENTS), "phrase-index", SEGMENTS_PER_FILE)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about SEGMENT_BYTES of text each."""
    size = max(1, int(len(batch) * SEGMENT_BYTES / max(1, batch.column(2).nbytes)))
    for begin in range(0, len(batch), size):
        yield batch.slice(begin, size)


def _one(values: np.ndarray | pa.Array) -> pa.Array:
    """A list column with a single row."""
    values = values if isinstance(values, pa.Array) else pa.array(values.astype(np.int32))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _stored(name: str, values: np.ndarray) -> pa.Array:
    """A binary column with a single row."""
    return pa.array([values.astype(STORED[name]).tobytes()], pa.binary())


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The lists of one segment after the other, by column name."""
    for batch in batches:
        for i in range(len(batch)):
            yield {
                name: np.frombuffer(column[i].as_buffer(), STORED[name]) if name in STORED else column[i].values.to_numpy()
                for name, column in zip(batch.schema.names, batch.columns, strict=True)
            }


@contextmanager
def _one_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Tasks run inside hand segments to Python one by one. Spark would gather as many as their
    partition has, up to a batch of megabytes that it holds several times over."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


class Windows(NamedTuple):
    """Windows of test items: item number, word count, and per word its term and offset,
    rarest term first. Short windows repeat their first term to fill the row."""

    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def _windows(texts: list[str | None], width: int) -> Windows:
    words = split_words(pa.array(texts, pa.string()), _WORDS)
    counts = np.diff(words.splits)
    per_item = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(texts)), per_item)
    starts = np.arange(len(items)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + words.splits[items]
    lengths = np.minimum(counts[items], width)
    offsets = np.arange(width) * (np.arange(width) < lengths[:, None])
    return Windows(items, lengths, words.hashes[starts[:, None] + offsets], offsets)


def _rarest_first(windows: Windows, index: DataFrame) -> Windows:
    """Order each window's terms by how often they occur in the corpus."""
    vocabulary = np.unique(windows.terms)
    wanted = index.sparkSession.sparkContext.broadcast(vocabulary)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            ours = np.isin(segment["terms"], wanted.value)
            sizes = np.diff(segment["first_positions"])[ours]
            yield pa.RecordBatch.from_arrays([signed(segment["terms"][ours]), pa.array(sizes, pa.int64())], names=["term", "n"])

    found = index.select("terms", "first_positions").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(vocabulary), np.int64)
    with _one_at_a_time(index.sparkSession):
        for row in found.toLocalIterator():
            frequency[np.searchsorted(vocabulary, np.array([row.term]).view(np.uint64)[0])] = row.n
    order = np.argsort(frequency[np.searchsorted(vocabulary, windows.terms)], axis=1, kind="stable")
    return windows._replace(
        terms=np.take_along_axis(windows.terms, order, 1), offsets=np.take_along_axis(windows.offsets, order, 1)
    )


def _occurrences(windows: Windows, segment: dict[str, np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and start positions of all matches in one segment."""
    terms, firsts, positions = segment["terms"], segment["first_positions"], segment["positions"]
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranks = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    live = np.flatnonzero((terms[ranks] == windows.terms).all(axis=1))
    ranks, offsets = ranks[live], windows.offsets[live]
    counts = firsts[ranks[:, 0] + 1] - firsts[ranks[:, 0]]
    which = np.repeat(np.arange(len(live)), counts)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = positions[firsts[ranks[which, 0]] + nth].astype(np.int64) - offsets[which, 0]
    keys = (np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(firsts)) << 32) + positions
    for i in range(1, offsets.shape[1]):
        wanted = (ranks[which, i].astype(np.int64) << 32) + np.maximum(starts + offsets[which, i], 0)
        at = np.searchsorted(keys, np.maximum(wanted - slop, ranks[which, i].astype(np.int64) << 32))
        ok = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= wanted + slop)
        which, starts = which[ok], starts[ok]
    ends = starts + windows.lengths[live[which]]
    doc = np.searchsorted(segment["first_words"], np.maximum(starts, 0), side="right") - 1
    inside = (starts >= 0) & (ends <= segment["first_words"][np.minimum(doc + 1, len(segment["first_words"]) - 1)])
    return live[which[inside]], starts[inside]


def find_phrases(index: DataFrame, texts: list[str | None], width: int, slop: int = 0) -> DataFrame:
    """Where windows of ``width`` words of ``texts`` occur in indexed documents.

    With ``slop`` 0 the words must follow each other exactly; otherwise each may stand up
    to that many words from its place. One row per document row, text and merged stretch:
    ``row``, ``item`` (position in ``texts``), ``begin`` and ``end`` (words, end exclusive)."""
    windows = index.sparkSession.sparkContext.broadcast(_rarest_first(_windows(texts, width), index))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches):
            which, starts = _occurrences(windows.value, segment, slop)
            items, ends = windows.value.items[which], starts + windows.value.lengths[which]
            doc = np.searchsorted(segment["first_words"], starts, side="right") - 1
            order = np.lexsort((starts, items, doc))
            items, doc, starts, ends = items[order], doc[order], starts[order], ends[order]
            new = np.ones(len(order), bool)
            new[1:] = (items[1:] != items[:-1]) | (doc[1:] != doc[:-1]) | (starts[1:] > ends[:-1])
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(order))[: len(heads)] - 1
            base = segment["first_words"][doc[heads]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment["rows"][doc[heads]]), pa.array(items[heads].astype(np.int32)),
                 pa.array((starts[heads] - base).astype(np.int32)), pa.array((ends[tails] - base).astype(np.int32))],
                names=["row", "item", "begin", "end"],
            )

    lists = index.select("rows", "first_words", "terms", "first_positions", "positions")
    with _one_at_a_time(index.sparkSession):
        return materialise(lists.mapInArrow(of_batches, MATCHES), "phrase-matches")


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Test items in blocks of at most about BLOCK_WORDS words. Items of the same words, like
    many short answers, are one row with all their ids."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.trim(F.regexp_replace(F.translate(F.col("text").cast("string"), upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("text")).where("length(text) > 0")
    block, size = [], 0
    for row in items.groupBy("text").agg(F.collect_set("item_id").alias("item_ids")).toLocalIterator():
        block.append(row)
        size += len(row.text) // 4
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Which documents contain passages of test items.

    A passage is ``width`` consecutive words of an item, or the whole item if it is shorter.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    passage), ``item_ids`` (distinct, sorted as strings) and ``contaminated`` (``n_hit`` > 0).
    Null and empty texts have no words; items without an id mark words but are not listed."""
    spark = docs.sparkSession
    index = build_index(docs)
    found = []
    for block in _item_blocks(benchmark):
        ids = spark.createDataFrame([(i, row.item_ids) for i, row in enumerate(block)], "item int, item_ids array<string>")
        found.append(find_phrases(index, [row.text for row in block], width).join(ids, "item"))
    documents = index.select(
        F.explode(F.arrays_zip("rows", "doc_ids", F.slice("first_words", 1, F.size("rows")).alias("begin"),
                               F.slice("first_words", 2, F.size("rows")).alias("end"))).alias("doc")
    ).select(F.col("doc.rows").alias("row"), F.col("doc.doc_ids").alias("doc_id"),
             (F.col("doc.end") - F.col("doc.begin")).cast("long").alias("n_words"))
    none = spark.createDataFrame([], f"{MATCHES}, item_ids array<string>")
    matches = reduce(DataFrame.unionByName, found, none)
    hits = matches.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")
    ).withColumn("n_hit", F.expr("""
        aggregate(spans, named_struct('words', 0L, 'upto', 0),
                  (seen, span) -> named_struct('words', seen.words + greatest(0, span.end - greatest(span.begin, seen.upto)),
                                               'upto', greatest(seen.upto, span.end)),
                  seen -> seen.words)"""))
    return documents.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
