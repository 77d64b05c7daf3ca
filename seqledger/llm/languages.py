"""Language identification with a small byte-level convolutional network.

A text is read as windows of ``WINDOW`` bytes. Each byte is embedded, filters of several
widths slide over the window, each filter keeps its greatest response, and a softmax layer
turns these into probabilities. A text's probabilities are the mean over all its windows,
weighted by their length. The network is trained in numpy on a bounded, documented sample of
labelled texts and then applied to every text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqledger.llm.words import text_bytes

UNKNOWN = "und"
WINDOW = 256
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 12, 6
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 4000
STEPS, BATCH = 300, 192
PREDICTED = "lang_pred string, score double"


class ByteNet(NamedTuple):
    """Weights: byte embedding, filters (narrow ones padded with zeros), their offsets, and
    the softmax layer; ``labels`` names its outputs."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    labels: tuple[str, ...]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unfolded inputs (window, position, bytes * depth) and filter responses."""
        count, length = windows.shape
        embedded = self.embedding[windows]
        widest = max(WIDTHS)
        step = embedded.strides[2]
        unfolded = np.ascontiguousarray(np.lib.stride_tricks.as_strided(
            embedded, (count, length - widest + 1, widest * DEPTH), (length * DEPTH * step, DEPTH * step, step)))
        return unfolded, (unfolded.reshape(-1, widest * DEPTH) @ self.filters).reshape(count, -1, self.filters.shape[1])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._responses(windows)[1].max(axis=1) + self.bias, 0)
        return _softmax(pooled @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _width_mask() -> np.ndarray:
    """Which weights exist: a filter of width w sees only the first w bytes."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.repeat(np.arange(max(WIDTHS)), DEPTH)[:, None] < widths).astype(np.float32)


def train(texts: Sequence[bytes], labels: Sequence[str], seed: int = 5) -> ByteNet:
    """Fit a network by Adam on random windows, drawing every label equally often."""
    names = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    of_label = [[text for text, label in zip(texts, labels, strict=True) if label == name] for name in names]
    mask = _width_mask()
    net = ByteNet(
        rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32), rng.normal(0, 0.3, mask.shape).astype(np.float32) * mask,
        np.zeros(mask.shape[1], np.float32), rng.normal(0, 0.2, (mask.shape[1], len(names))).astype(np.float32),
        np.zeros(len(names), np.float32), names)
    weights = list(net[:5])
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        truth = rng.integers(len(names), size=BATCH)
        windows = np.zeros((BATCH, WINDOW), np.uint8)
        for i, label in enumerate(truth):
            text = of_label[label][rng.integers(len(of_label[label]))]
            begin = rng.integers(max(1, len(text) - WINDOW // 2))
            part = text[begin : begin + WINDOW]
            windows[i, : len(part)] = np.frombuffer(part, np.uint8)
        unfolded, responses = net._responses(windows)
        where = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, where[:, None], 1)[:, 0] + net.bias
        active = np.maximum(pooled, 0)
        error = _softmax(active @ net.output + net.output_bias)
        error[np.arange(BATCH), truth] -= 1
        error /= BATCH
        back = (error @ net.output.T) * (pooled > 0)
        seen = unfolded[np.arange(BATCH)[:, None], where]
        into = back[:, :, None] * net.filters.T
        embedding = np.zeros_like(net.embedding)
        for k in range(max(WIDTHS)):
            np.add.at(embedding, windows[np.arange(BATCH)[:, None], where + k], into[:, :, k * DEPTH : (k + 1) * DEPTH])
        gradients = [embedding, np.einsum("bf,bfk->kf", back, seen) * mask, back.sum(0), active.T @ error, error.sum(0)]
        rate = 0.02 * (1 - step / (STEPS + 1))
        for weight, gradient, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def learn(labelled: DataFrame, seed: int = 5) -> ByteNet | None:
    """Train on a bounded sample of ``labelled`` (``text``, ``lang`` and a column such as
    ``doc_id`` that tells copies apart): about SAMPLE_TEXTS texts in equal parts per language,
    SAMPLE_CHARS characters each from a random place. None if there is no labelled text."""
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    quota = F.lit(SAMPLE_TEXTS) / F.greatest(F.lit(1), F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    share = counts.select(F.col("lang").alias("_lang"), (quota / F.col("_n")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    begin = (F.pmod(F.hash("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)) + 1).cast("int")
    sample = labelled.join(F.broadcast(share.limit(SAMPLE_TEXTS)), F.col("lang") == F.col("_lang")).where(draw < F.col("_share")).select(
        F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text"), "lang")
    rows = sorted((row.lang, row.text.encode()) for row in sample.toLocalIterator())
    return train([text for _, text in rows], [lang for lang, _ in rows], seed) if rows else None


def _predict(column: pa.Array, net: ByteNet | None) -> tuple[list[str], np.ndarray]:
    """Label and probability of each row of a string column."""
    data, offsets = text_bytes(column)
    has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if net is None or not has_letter.any():
        return [UNKNOWN] * len(column), np.zeros(len(column))
    sizes = np.diff(offsets) * has_letter
    per_row = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), per_row)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    starts, ends = offsets[rows] + nth * WINDOW, offsets[rows + 1]
    total = np.zeros((len(sizes), len(net.labels)))
    for begin in range(0, len(rows), 512):
        part = slice(begin, begin + 512)
        at = starts[part, None] + np.arange(WINDOW)
        windows = np.where(at < ends[part, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
        lengths = np.minimum(ends[part] - starts[part], WINDOW)
        np.add.at(total, rows[part], net.probabilities(windows) * lengths[:, None])
    best = total.argmax(axis=1)
    score = total[np.arange(len(best)), best] / np.maximum(sizes, 1)
    return [net.labels[i] if ok else UNKNOWN for i, ok in zip(best, has_letter, strict=True)], np.clip(score, 0, 1)


def identify(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from all of its
    ``text``. Null texts and texts without a letter are ``und`` with score 0, as is every
    text if there is no network."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    place = names.index("text")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*names).dtypes)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = _predict(batch.column(place), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(scores)],
                                             names=[*names, "lang_pred", "score"])

    return docs.select(*names).mapInArrow(of_batches, f"{schema}, {PREDICTED}")
