"""Remove passages that already occur in an earlier document, by recompression.

Recompression shortens a sequence of words in rounds. In each round all symbols fall into
left and right ones by a bit of their name; a left symbol followed by a right one becomes one
new symbol, and runs of equal symbols that stayed alone become one. A new symbol is named by
a hash of what it stands for, so all tasks give equal passages equal names without talking to
each other. Only at its borders does a symbol depend on the words around it.

1. Every document is recompressed; for each symbol the words that determine it are known.
2. A window of words is represented by the longest symbol determined inside it, so
   equal windows have equal representatives; one without such a symbol represents itself. Spark
   finds the representatives that occur in several documents, which leaves few windows.
3. The windows left are compared by the hash of their words, and every word of a window that
   starts in an earlier document is removed.

Documents with the same words form a class of which only the first one takes part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.words import WHITE_SPACE, Words, mix, signed, split_words, text_bytes, window_hashes, word_rules
from seqledger.session import materialise

ROUNDS = 2
_WORDS = word_rules(WHITE_SPACE, lower_case=False)
_PAIR, _RUN = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_FAR = 1 << 40
_NONE = np.uint64(2**64 - 1)

PROFILES = "doc_id long, n_words long, words_sum long, words_mix long, kept_sha256 string, symbols array<long>"


class Symbols(NamedTuple):
    """Names, how many words each symbol stands for, and the first and last + 1 of the words
    that determine it."""

    names: np.ndarray
    sizes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def _shrink(symbols: Symbols, first: np.ndarray, round_: int) -> tuple[Symbols, np.ndarray]:
    """One round. ``first`` marks the first symbol of each document."""
    names, sizes, begins, ends = symbols
    right = mix(names + np.uint64(round_)) >> np.uint64(63) == 1
    last = np.append(first[1:], True)
    merged = ~right & ~last & np.append(right[1:], False)
    absorbed = np.append(False, merged[:-1])
    alone = ~merged & ~absorbed
    new = names.copy()
    at = np.flatnonzero(merged)
    new[at] = mix(names[at] * _PAIR + names[at + 1])
    sizes = sizes + np.where(merged, np.append(sizes[1:], 0), 0)
    from_, to = begins.copy(), ends.copy()
    from_[at], to[at] = np.minimum(begins[at], begins[at + 1]), np.maximum(ends[at], ends[at + 1])
    # A symbol that stays alone depends on its neighbours: they neither pair up with it nor equal it.
    joins = np.append(False, alone[1:] & alone[:-1] & (names[1:] == names[:-1])) & ~first
    heads = np.flatnonzero(alone & ~joins)
    inner = np.append(joins[1:], False)
    tails = np.flatnonzero(alone & ~inner)
    lengths = tails - heads + 1
    new[heads] = np.where(lengths > 1, mix(names[heads] * _RUN + lengths.astype(np.uint64)), names[heads])
    sizes[heads] *= lengths
    # An equal neighbour outside the run has paired up with the symbol beyond it.
    before = np.maximum(heads - 1 - (names[heads - 1] == names[heads]), 0)
    after = np.minimum(tails + 1, len(names) - 1)
    after = np.minimum(after + (names[after] == names[tails]), len(names) - 1)
    from_[heads] = np.where(first[heads], -_FAR, np.minimum(begins[heads], begins[before]))
    to[heads] = np.where(last[tails], _FAR, np.maximum(ends[tails], ends[after]))
    keep = ~absorbed & ~joins
    return Symbols(new[keep], sizes[keep], from_[keep], to[keep]), first[keep]


def _recompress(words: Words, width: int) -> Symbols:
    """Symbols of all rows that are determined by at most ``width`` words, by their begin."""
    places = np.arange(len(words.hashes))
    symbols = Symbols(words.hashes, np.ones(len(places), np.int64), places, places + 1)
    first = np.zeros(len(places), bool)
    first[words.splits[:-1][np.diff(words.splits) > 0]] = True
    for round_ in range(ROUNDS):
        if len(first):
            symbols, first = _shrink(symbols, first, round_)
    inside = symbols.ends - symbols.begins <= width
    order = np.flatnonzero(inside)[np.argsort(symbols.begins[inside], kind="stable")]
    return Symbols(*(values[order] for values in symbols))


def _windows(words: Words, width: int) -> np.ndarray:
    """Starts of all windows that lie in one row."""
    within = np.ones(max(0, len(words.hashes) - width + 1), bool)
    for end in words.splits[1:-1]:
        within[max(0, end - width + 1) : end] = False
    return np.flatnonzero(within)


def _representatives(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """The longest symbol determined inside each window, or else the hash of its words.

    Of equally long ones the least name counts. The length goes into the upper bits, so the
    representative is a plain minimum."""
    symbols = _recompress(words, width)
    least = np.full(len(starts), _NONE)
    at = np.searchsorted(symbols.begins, starts)
    length = np.minimum(symbols.sizes, 14).astype(np.uint64)
    names = np.append((np.uint64(14) - length) << np.uint64(60) | mix(symbols.names) >> np.uint64(4), _NONE)
    begins, ends = np.append(symbols.begins, _FAR), np.append(symbols.ends, _FAR)
    while (begins[at] < starts + width).any():
        np.minimum(least, np.where(ends[at] <= starts + width, names[at], _NONE), out=least)
        at = np.minimum(at + 1, len(names) - 1)
    return np.where(least == _NONE, window_hashes(words.hashes, width)[starts], least) if len(starts) else least


def _profiles(column: pa.Array, width: int) -> Iterator[tuple]:
    data, offsets = text_bytes(column)
    words = split_words(column, _WORDS)
    starts = _windows(words, width)
    symbols = _representatives(words, starts, width)
    cuts = np.searchsorted(starts, words.splits)
    nth = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.splits[:-1], np.diff(words.splits)).astype(np.uint64)
    sums = [np.diff(np.append(np.uint64(0), np.cumsum(mix(words.hashes * salt + nth)))[words.splits]) for salt in (_PAIR, _RUN)]
    for i in range(len(column)):
        kept = b" ".join(data[offsets[i] : offsets[i + 1]].tobytes().split())
        yield (words.splits[i + 1] - words.splits[i], sums[0][i], sums[1][i],
               hashlib.sha256(kept).hexdigest(), np.unique(symbols[cuts[i] : cuts[i + 1]]))


def _of_batches(width: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                sizes, sums, others, digests, keys = zip(*_profiles(part.column(1), width), strict=True)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)], dtype=np.int32)), signed(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), signed(np.array(sums, np.uint64)), signed(np.array(others, np.uint64)),
                     pa.array(digests), lists], names=["doc_id", "n_words", "words_sum", "words_mix", "kept_sha256", "symbols"])

    return of_batches


def _words_sum(hashes: np.ndarray) -> np.uint64:
    """``words_sum`` of the profile of one text."""
    return mix(hashes * _PAIR + np.arange(len(hashes), dtype=np.uint64)).sum(dtype=np.uint64)


def _version(words_sum: np.uint64) -> int:
    """A mark above the 32 bits of a start; never 0."""
    return (int(words_sum) >> 33 | 1) << 32


def _surviving(width: int):
    """Documents with windows whose representatives occur elsewhere too, and those windows.

    Where a document has several versions, starts carry the mark of theirs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                words = split_words(part.column(1), _WORDS)
                starts = _windows(words, width)
                of_row = np.searchsorted(words.splits, starts, side="right") - 1
                symbols = _representatives(words, starts, width)
                shared, sizes = part.column(2).flatten(), part.column(2).value_lengths().to_numpy()
                known = _in_row(_unsigned(shared), np.repeat(np.arange(len(part)), sizes))
                left = np.isin(_in_row(symbols, of_row), known)
                hashes = window_hashes(words.hashes, width)
                starts, of_row = starts[left], of_row[left]
                rows, counts = np.unique(of_row, return_counts=True)
                splits = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                marks = np.zeros(len(part), np.int64)
                for row in np.flatnonzero(part.column(3).to_numpy(zero_copy_only=False)):
                    marks[row] = _version(_words_sum(words.hashes[words.splits[row] : words.splits[row + 1]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)),
                     pa.ListArray.from_arrays(splits, signed(hashes[starts])),
                     pa.ListArray.from_arrays(splits, pa.array(starts - words.splits[of_row] + marks[of_row], pa.int64()))],
                    names=["doc_id", "windows", "starts"])

    return of_batches


def _in_row(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Symbols that differ by row."""
    return mix(symbols + rows.astype(np.uint64) * _PAIR)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _cut(width: int):
    """Number of removed words and digest of the kept ones, from the repeated windows.

    The starts of all versions of a document come together; a row takes those without a mark
    and those with its own."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, sums, digests = [], [], []
            for i in range(len(batch)):
                column = batch.column(1).slice(i, 1)
                words = split_words(column, _WORDS)
                sums.append(_words_sum(words.hashes))
                starts = np.unique(batch.column(2)[i].values.to_numpy())
                marks = starts >> 32 << 32
                starts = (starts - marks)[(marks == 0) | (marks == _version(sums[-1]))]
                change = np.zeros(len(words.hashes) + 1, np.int64)
                change[starts] += 1
                change[starts + width] -= 1
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                removed.append(len(words.hashes) - len(kept))
                text = text_bytes(column)[0].tobytes()
                digests.append(hashlib.sha256(b" ".join([text[words.starts[k] : words.ends[k]] for k in kept])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), signed(np.array(sums, np.uint64)), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["_doc", "_sum", "_removed", "_sha256"])

    return of_batches


def repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove each word that is part of ``width`` words also found in an earlier document.

    Words are runs of non-white-space; "earlier" means a smaller doc_id. Returns one row per
    row of ``docs`` with a doc_id: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``
    (SHA-256 in hex of the kept words, joined by one space, in UTF-8). Null and empty texts
    have no words. Rows that share a doc_id are versions of one document: each is judged by its
    own words, and none counts as earlier than another."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    profiles = materialise(docs.mapInArrow(_of_batches(width), PROFILES), "profiles")
    same_words = ["n_words", "words_sum", "words_mix"]
    classes = profiles.where(F.col("n_words") >= width).groupBy(*same_words).agg(F.min("doc_id").alias("first_doc"))
    firsts = profiles.join(classes.select(F.col("first_doc").alias("doc_id"), *same_words), ["doc_id", *same_words], "left_semi")
    symbols = firsts.select("doc_id", F.explode("symbols").alias("symbol"))
    shared = symbols.groupBy("symbol").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low < _high")
    several = profiles.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("several"))
    suspects = materialise(
        symbols.join(shared.select("symbol"), "symbol").groupBy("doc_id").agg(F.collect_list("symbol").alias("shared"))
        .join(several, "doc_id", "left").fillna(False, "several"), "shared-symbols")
    survivors = materialise(
        docs.join(suspects, "doc_id").select("doc_id", "text", "shared", "several").mapInArrow(
            _surviving(width), "doc_id long, windows array<long>, starts array<long>"), "survivors")
    windows = survivors.select("doc_id", F.explode(F.arrays_zip("windows", "starts")).alias("w")).select(
        "doc_id", F.col("w.windows").alias("window"), F.col("w.starts").alias("start"))
    origins = windows.groupBy("window").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low < _high")
    repeats = materialise(
        windows.join(origins, "window").where("_low < doc_id").groupBy("doc_id").agg(
            F.collect_list("start").alias("starts")), "repeats")
    cut = materialise(
        docs.join(repeats, "doc_id").select("doc_id", "text", "starts").mapInArrow(
            _cut(width), "_doc long, _sum long, _removed long, _sha256 string"), "cut").dropDuplicates(["_doc", "_sum"])
    copy = F.col("doc_id") != F.col("first_doc")
    return (
        profiles.drop("symbols").join(classes, same_words, "left")
        .join(cut, (F.col("doc_id") == F.col("_doc")) & (F.col("words_sum") == F.col("_sum")), "left")
        .select("doc_id", "n_words",
                F.when(copy, F.col("n_words")).otherwise(F.coalesce("_removed", F.lit(0))).alias("n_removed"),
                F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("_sha256", "kept_sha256")).alias("kept_sha256"))
    )
