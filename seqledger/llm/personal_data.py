"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns give the base spans, which always stay. A character-level tagger
(:mod:`seqledger.llm.tagger`) adds spans that the patterns miss, such as phone numbers
written without a country code. It reads every text in overlapping windows; where windows
overlap, each character takes its scores from the window in which it lies further from the
edge, and one decoding runs over the joined scores of the document. An added span must pass
the checks of its kind and may not touch another span.

The tagger learns from labelled spans in a bounded sample of the corpus: those the patterns
find, and invented values of each kind set into sampled text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm import tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP = 512, 32
SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 600
TRAIN_WINDOW, TRAIN_WINDOWS = 80, 4000
_BLOCK_CHARS = 1 << 19
_TASK_WINDOWS = 512

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match cannot start inside a run of digits: from there it would fail like from its start.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _at_most_255(digits: str) -> bool:
    """Python refuses to read thousands of digits as a number, so leading zeros go first."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _luhn(number: str) -> bool:
    doubled = [sum(divmod(2 * int(c), 10)) for c in number[-2::-2]]
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @: the longest name before it and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _LOCAL.fullmatch(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            yield begin, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind as in KINDS, then by start."""
    found = [Span(0, begin, end) for begin, end in _emails(text)]
    found += [Span(1, *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        number = _digits(match[0]) if match.end() - match.start() >= 16 else ""
        if 16 <= len(number) <= 19 and _luhn(number):
            found.append(Span(2, *match.span()))
    found += [Span(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a span proposed by the tagger is whole and fits its kind."""
    value = text[start:end]
    if (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        return False
    if kind == 3:
        return bool(re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", value))
    return any(span.kind == kind and (span.start, span.end) == (0, len(value)) for span in base_spans(value))


def _invented(rng: np.random.Generator) -> tuple[int, str]:
    """A made-up value of a random kind."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    kind = int(rng.integers(4))
    if kind == 0:
        word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 10)))
        return kind, f"{word()}{rng.choice(['', '.', '_'])}{digits(2)}@{word()}{digits(rng.integers(0, 2))}.{rng.choice(['com', 'org', 'example.net'])}"
    if kind == 1:
        return kind, ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == 2:
        number = digits(15)
        number += next(c for c in "0123456789" if _luhn(number + c))
        mark = rng.choice(["", "", " ", "-"])
        return kind, mark.join(number[i : i + 4] for i in range(0, 16, 4))
    start = rng.choice(["+1 ({}) ", "+44 {} ", "({}) ", "{}-"])
    return kind, start.format(digits(3)) + digits(3) + "-" + digits(4)


def learn(texts: list[str], seed: int = 7) -> tagger.Tagger | None:
    """Train a tagger on windows of ``texts``, half of them with an invented value set in."""
    texts = [text for text in texts if text]
    if not texts:
        return None
    rng = np.random.default_rng(seed)
    windows = np.full((TRAIN_WINDOWS, TRAIN_WINDOW), tagger.PADDING, np.uint8)
    tags = np.zeros(windows.shape, np.int64)
    for i in range(TRAIN_WINDOWS):
        text = texts[rng.integers(len(texts))]
        spans = base_spans(text)
        centre = int(rng.integers(len(text) + 1))
        if spans and i % 4 == 0:
            centre = spans[rng.integers(len(spans))].start
        elif i % 2:
            centre = text.find(" ", centre) + 1
            kind, value = _invented(rng)
            text = f"{text[:centre]}{value} {text[centre:]}"
            spans = [Span(kind, centre, centre + len(value))]
        begin = max(0, centre - int(rng.integers(TRAIN_WINDOW - 20)))
        part = text[begin : begin + TRAIN_WINDOW]
        windows[i, : len(part)] = tagger.character_classes(np.array([ord(c) for c in part]))
        for span in spans:
            tags[i, max(0, span.start - begin) : max(0, span.end - begin)] = span.kind + 1
    return tagger.train(windows, tags, len(KINDS) + 1, seed=seed)


def _tagged(texts: list[str], model: tagger.Tagger) -> Iterator[tuple[int, Span]]:
    """Spans that the tagger finds in each text, with the text's number."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in texts])
    first = np.concatenate([[0], np.cumsum(lengths)])
    characters = tagger.character_classes(codes)
    step = WINDOW - OVERLAP
    per_text = np.where(lengths > 0, np.maximum(1, -(-(lengths - OVERLAP) // step)), 0)
    text = np.repeat(np.arange(len(texts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts, ends = first[text] + nth * step, first[text + 1]
    own_from = np.where(nth > 0, OVERLAP // 2, 0).astype(np.int32)
    own_to = np.where(nth + 1 < per_text[text], WINDOW - OVERLAP // 2, WINDOW)
    # Where tag 0 leads by more than this, a character only weakens a stretch of other tags.
    lead = max(0.0, float(model.transitions[1:, 1:].max() - model.transitions[0, 0]))
    places, scores = [], []
    time = np.arange(WINDOW, dtype=np.int32)[:, None]
    for begin in range(0, len(starts), _TASK_WINDOWS):
        part = slice(begin, begin + _TASK_WINDOWS)
        windows = np.full((len(starts[part]), WINDOW), tagger.PADDING, np.uint8)
        for row, start, end in zip(windows, starts[part].tolist(), np.minimum(ends[part], starts[part] + WINDOW).tolist(), strict=True):
            row[: end - start] = characters[start:end]
        emissions = model.emissions(windows.T)
        owned = (time >= own_from[part]) & (time < np.minimum(own_to[part], ends[part] - starts[part]))
        hot = owned & (emissions[:, 1:].max(axis=1) - emissions[:, 0] > -lead)
        near = _widen(hot) & owned
        t, w = np.nonzero(near)
        places.append(starts[part][w] + t)
        scores.append(emissions[t, :, w])
    if not places:
        return
    places, scores = np.concatenate(places), np.concatenate(scores)
    order = np.argsort(places)
    places, scores = places[order], scores[order]
    of_text = np.searchsorted(first, places, side="right") - 1
    begins = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(of_text, prepend=-1) != 0))
    if not len(begins):
        return
    ends = np.append(begins[1:], len(places))
    for i in np.flatnonzero(tagger.worth_decoding(scores, model.transitions, begins)):
        run, values, number = places[begins[i] : ends[i]], scores[begins[i] : ends[i]], int(of_text[begins[i]])
        path = tagger.best_path(values, model.transitions)
        edges = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if path[begin]:
                yield number, Span(int(path[begin]) - 1, int(run[begin] - first[number]), int(run[end - 1] + 1 - first[number]))


def _widen(hot: np.ndarray, reach: int = 4) -> np.ndarray:
    """Also mark the characters next to marked ones along a window."""
    wide = hot.copy()
    for shift in range(1, reach + 1):
        wide[shift:] |= hot[:-shift]
        wide[:-shift] |= hot[shift:]
    return wide


def find_spans(texts: list[str], model: tagger.Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Base spans and all spans of each text."""
    base = [base_spans(text) for text in texts]
    every = [list(spans) for spans in base]
    for number, span in _tagged(texts, model) if model else ():
        value = texts[number][span.start : span.end]
        start = span.start + len(value) - len(value.lstrip(" .,;:"))
        span = Span(span.kind, start, span.start + len(value.rstrip(" .,;:")))
        if all(span.end < other.start or other.end < span.start for other in every[number]) and _plausible(span.kind, texts[number], span.start, span.end):
            every[number].append(span)
    return [(known, sorted(spans)) for known, spans in zip(base, every, strict=True)]


def sample_texts(docs: DataFrame, seed: int = 7) -> list[str]:
    """About SAMPLE_TEXTS pieces of SAMPLE_CHARS characters from rows drawn by hash."""
    rows = docs.select(*[c for c in ("doc_id", "text") if c in docs.columns]).where("length(text) > 0")
    share = SAMPLE_TEXTS / max(1, rows.count())
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30)) / float(1 << 30)
    begin = (F.pmod(F.hash("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)) + 1).cast("int")
    return sorted(row.text for row in rows.where(draw < share).select(
        F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text")).toLocalIterator())


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, model: tagger.Tagger | None = None) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to every row of ``docs``, from its whole ``text``.

    Both are arrays of (kind, start, end) in code points, end exclusive, ordered by kind as in
    KINDS and then by start; ``spans`` also holds what the tagger adds. Null texts have none.
    Without a ``model``, one is trained on a sample of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model or learn(sample_texts(docs)))
    docs = docs.drop("base_spans", "spans")
    place = docs.columns.index("text")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [{"kind": KINDS[span.kind], "start": span.start, "end": span.end} for span in spans]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, int(len(batch) * _BLOCK_CHARS / max(1, batch.column(place).nbytes)))
            for begin in range(0, len(batch), size):
                part = batch.slice(begin, size)
                found = find_spans([text or "" for text in part.column(place).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([rows(base) for base, _ in found], kind), pa.array([rows(every) for _, every in found], kind)],
                    names=[*part.schema.names, "base_spans", "spans"])

    return docs.mapInArrow(of_batches, f"{schema}, base_spans {SPANS}, spans {SPANS}")


def masked(docs: DataFrame, model: tagger.Tagger | None = None) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind, as in ``<email>``."""
    columns = docs.columns
    found = personal_data(docs, model)
    # Overlapping spans are cut where the previous one ended.
    text = F.expr("""
        aggregate(array_sort(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
                  named_struct('done', '', 'upto', 0),
                  (seen, s) -> if(s.start < seen.upto,
                      named_struct('done', seen.done, 'upto', greatest(seen.upto, s.end)),
                      named_struct('done', concat(seen.done, substring(text, seen.upto + 1, s.start - seen.upto), '<', s.kind, '>'),
                                   'upto', s.end)),
                  seen -> concat(seen.done, substring(text, seen.upto + 1)))""")
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).select(*columns)
