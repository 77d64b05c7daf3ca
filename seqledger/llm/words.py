"""Words of whole text columns as 64-bit hashes, computed a block of bytes at a time.

A word is a maximal run of characters that are not separators. Separators are ASCII
characters, so words can be cut on the UTF-8 bytes of an Arrow column without decoding
them. Each byte is replaced by a random 64-bit value and weighted by a power of an odd
number; the sum over a word, divided by the power at its start, depends on the word
alone. Memory is bounded by the block size, not by the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


class WordRules(NamedTuple):
    """Which bytes separate words, and the value of every byte in a word's hash."""

    separator: np.ndarray
    values: np.ndarray


def word_rules(separators: Iterable[int], lower_case: bool) -> WordRules:
    """Rules for words between ``separators`` (ASCII codes); ``lower_case`` makes A-Z
    count as a-z."""
    separator = np.zeros(256, dtype=bool)
    separator[list(separators)] = True
    values = _BYTE_VALUES.copy()
    if lower_case:
        values[65:91] = values[97:123]
        separator[65:91] = separator[97:123]
    values[separator] = 0
    return WordRules(separator, values)


WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: Everything in ASCII but digits and lower-case letters.
PUNCTUATION = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]


class Words(NamedTuple):
    """Words of all rows in order: hashes, byte ranges, and per row the index of its
    first word (one more entry than rows)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _MULTIPLIER)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, inverse)]), dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def _block_end(data: np.ndarray, offsets: np.ndarray, begin: int, rules: WordRules) -> int:
    """End of the block from ``begin``: a row's end or a separator, so no word is cut."""
    end = min(begin + BLOCK_BYTES, len(data))
    if end == len(data):
        return end
    row_end = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
    if row_end > begin:
        return row_end
    gaps = np.flatnonzero(rules.separator[data[begin:end]])
    if len(gaps):
        return begin + int(gaps[-1]) + 1
    row_end = int(offsets[np.searchsorted(offsets, begin, side="right")])
    gaps = np.flatnonzero(rules.separator[data[end:row_end]])
    return end + int(gaps[0]) if len(gaps) else row_end


def split_words(column: pa.Array, rules: WordRules) -> Words:
    """All words of a string column, each row on its own; nulls have none."""
    data, offsets = text_bytes(column)
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < len(data):
        end = _block_end(data, offsets, begin, rules)
        block = data[begin:end]
        inside = ~rules.separator[block]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        inner = edges[edges > 0] - 1
        last[inner] = inside[inner]
        at = np.flatnonzero(first)
        if len(at):
            up, down = _POWERS.upto(len(block))
            weighted = rules.values[block] * up[: len(block)]
            hashes.append(mix(np.add.reduceat(weighted, at) * down[at]))
            starts.append(at + begin)
            ends.append(np.flatnonzero(last) + begin + 1)
        begin = end
    none = np.zeros(0, dtype=np.int64)
    first_bytes = np.concatenate(starts) if starts else none
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        first_bytes,
        np.concatenate(ends) if ends else none,
        np.searchsorted(first_bytes, offsets),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words (over row borders too: callers
    leave those out)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + hashes[i : i + count]
    return mix(total + np.uint64(width))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed longs Spark knows, bit for bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
