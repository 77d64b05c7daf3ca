"""Document operators against brute force on small invented rows, odd ones included."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqledger.llm import near_duplicates as near_duplicates_module
from seqledger.llm import phrase_index
from seqledger.llm.main_text import main_text
from seqledger.llm.mixing import fit_counts, mix_sources
from seqledger.llm.near_duplicates import near_duplicates
from seqledger.llm.phrase_index import BATCH_ROWS, SEGMENT_BYTES, SEGMENTS_PER_FILE, build_index, contamination
from seqledger.llm.repeated_passages import repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, long runs of one word, odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["é", "the", "Of", "x1"]) if rng.random() < 0.3 else "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = {i: " ".join(word() for _ in range(rng.randint(0, 120))) for i in range(60)}
    for i in range(60, 90):
        words = texts[i - 60].split()
        for _ in range(rng.randint(0, 3)):
            if words:
                words[rng.randrange(len(words))] = word()
        texts[i] = "\t ".join(words)
    texts |= {i: f"{word()} {passage} {word()} {passage}" for i in range(90, 100)}
    texts |= {100: None, 101: "", 102: " \n", 103: "one", 104: "ONE", 105: "a " * 40, 106: "b " + "a " * 25 + "c", 107: "x" * 2_000_000}
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 4}" if i % 5 else None, i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)


def _near_groups(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int, bool]]:
    """Number of shingles, smallest linked document and whether it is kept, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, before = {i: i for i in texts}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, width):
    found = near_duplicates(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _near_groups(texts, width)


def test_near_duplicates_in_one_large_bucket(docs, texts, monkeypatch):
    """With all documents in the same bucket, most pairs resemble no centre."""
    signatures = near_duplicates_module.signatures
    monkeypatch.setattr(near_duplicates_module, "signatures", lambda *given: signatures(*given).withColumn("buckets", F.array(F.lit(1).cast("long"))))
    found = near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _near_groups(texts, 2)


def test_repeated_passages_equal_brute_force(docs, texts):
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {k + d for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for d in range(13)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(docs).collect()} == expected


def test_repeated_passages_of_versions_of_a_document(spark):
    """Each version of a document is judged by its own words, against smaller doc_ids only."""
    passage, own = [f"p{i}" for i in range(20)], [f"o{i}" for i in range(40)]
    versions = [(1, passage), (2, own + passage + ["end"]), (2, passage[3:18]), (2, own), (3, own), (3, ["new"] * 5)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in versions], "doc_id long, text string")
    digest = lambda words: hashlib.sha256(" ".join(words).encode()).hexdigest()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(docs).collect()) == sorted([
        (1, 20, 0, digest(passage)), (2, 61, 20, digest([*own, "end"])), (2, 15, 15, digest([])), (2, 40, 0, digest(own)),
        (3, 40, 40, digest([])), (3, 5, 0, digest(["new"] * 5))])


def test_contamination_equals_brute_force(spark, docs, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = {1: texts[95], 2: texts[7], 3: "one", 4: None, 10: "never seen words"}
    hits, seen = defaultdict(set), defaultdict(set)
    for item, text in items.items():
        words = split(text)
        size = min(10, len(words))
        windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
        for i in texts:
            own = split(texts[i])
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hits[i].update(range(k, k + size))
                    seen[i].add(str(item))
    found = contamination(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {
        i: (len(split(texts[i])), len(hits[i]), sorted(seen[i])) for i in texts}


def test_mix_meets_targets_and_repeats(docs):
    rows = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for row in rows:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.size * row.copies
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(abs(taken[s] - target[s]) <= max(2, 0.01 * target[s]) for s in target)
    assert sorted(rows, key=str) == sorted(mix_sources(docs).collect(), key=str)


def test_mix_reaches_every_length():
    lengths = np.arange(20, 820, 2)
    counts = np.ones_like(lengths)
    picked = [fit_counts(lengths, counts, int(lengths.sum()) * 2 // 5, seed) for seed in range(40)]
    assert all((taken * lengths).sum() == lengths.sum() * 2 // 5 and (taken <= counts).all() and (taken >= 0).all() for taken in picked)
    often = np.mean(picked, axis=0)
    assert often.min() > 0 and all(0.25 < part.mean() < 0.55 for part in np.array_split(often, 8))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).isEmpty() and repeated_passages(none).isEmpty() and mix_sources(none).isEmpty()
    assert contamination(none, items).isEmpty()
    assert contamination(docs, items).where("contaminated").isEmpty()


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>No</title></head><body><header>Site</header><nav><a href="/">Home, sweet, home.</a></nav>
        <main><h1>Head&amp;line</h1><p>First  paragraph, with <b>bold</b> words. And more.<p>Second one; also long, also good.</main>
        <div class="comments"><p>Nice, really. I liked it, a lot.</p></div><script>var a = "<p>no</p>";</script><footer>(c)</footer>"""
    assert main_text(page) == "Head&line\nFirst paragraph, with bold words. And more.\nSecond one; also long, also good."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


PARAGRAPHS = [f"Paragraph {i} is long enough, has commas, and says something of its own." for i in range(10)]
RUNNING = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)


@pytest.mark.parametrize("page", [
    f'<body><div class="content has-sidebar"><h1>Head</h1>{RUNNING}<div class="sidebar"><p>Not this, no.</p></div></div></body>',
    f'<article><div class="elementor-widget-container"><h1>Head</h1>{RUNNING}</div></article>',
    "<article>" + "".join(f'<div class="page-widget">{part}</div>' for part in ["<h1>Head</h1>", *(f"<p>{text}</p>" for text in PARAGRAPHS)]) + "</article>",
    f'<body><div><h1>Head</h1>{RUNNING}</div><div class="comments-area">{"<p>I liked it, a lot.</p>" * 90}</div></body>',
])
def test_main_text_knows_layout_from_boilerplate(page):
    assert main_text(page) == "\n".join(["Head", *PARAGRAPHS])


@pytest.mark.parametrize("page", [
    f'<body><form id="aspnetForm"><nav>Menu</nav><div><h1>Head</h1>{RUNNING}</div></form></body>',
    f'<body><h1>Head</h1><svg class="icon"/><div>{RUNNING}</div></body>',
    f'<body><h1>Head</h1><section data-id="search" title="class=menu">{RUNNING}</section></body>',
    f'<body><div><h1>Head</h1>{RUNNING}<form>Write to us, please.<input></form></div></body>',
])
def test_main_text_reads_frames_drawings_and_attributes(page):
    assert main_text(page) == "\n".join(["Head", *PARAGRAPHS])


def test_main_text_of_deeply_nested_pages():
    tracemalloc.start()
    assert main_text("<div>Menu " * 8000 + f"<article>{RUNNING}</article>") == "\n".join(PARAGRAPHS)
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()


def test_main_text_keeps_headline_and_short_sections():
    page = f'<body><article><h1>Head</h1><section>{RUNNING}</section><section id="end"><h2>End</h2><p>Short.</p></section></article><p>Other.</p></body>'
    assert main_text(page) == "\n".join(["Head", *PARAGRAPHS, "End", "Short."])


def test_near_duplicates_join_versions_of_a_document(spark):
    """Document 7 has the words of 3 in one row and those of 5 in the other."""
    words = {3: "a b c d e f g h", 5: "p q r s t u v w"}
    rows = [(3, words[3]), (5, words[5]), (7, words[3]), (7, words[5]), (9, "other words")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (7, 3), (7, 3), (9, 9)]


def test_rarest_shingles_need_no_more_rows_in_larger_tables(spark):
    """Copies of a table under other ids and words add pairs in proportion, frequent words or not."""
    rng = random.Random(8)
    texts = [[rng.choice(["the", "of", "and"]) if rng.random() < 0.5 else f"w{rng.randrange(300)}" for _ in range(40)] for _ in range(120)]
    pairs = []
    for copies in (1, 4):
        rows = [(1000 * c + i, " ".join(w if len(w) < 4 and w[0] != "w" else f"{w}x{c}" for w in text)) for c in range(copies) for i, text in enumerate(texts)]
        sets = near_duplicates_module.shingle_sets(spark.createDataFrame(rows, "doc_id long, text string"), 2)
        members = sets.select(F.col("doc_id").alias("member"), F.col("doc_id").alias("component"))
        pairs.append(near_duplicates_module._remaining_pairs(members, sets, near_duplicates_module.Fraction("0.8")).count())
    assert pairs[1] <= 5 * pairs[0] + 20


def test_short_items_with_equal_words_are_searched_once(spark, docs, texts):
    items = [(i, text) for i, text in enumerate(["No", "no.", " NO "] * 300)]
    many = spark.createDataFrame([(1, "no, no and no"), (2, "yes")], "doc_id long, text string")
    found = {r.doc_id: r for r in contamination(many, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found[1].n_hit == 3 and found[1].item_ids == sorted(str(i) for i in range(900)) and not found[2].contaminated


def test_files_of_the_phrase_index_hold_few_segments(spark):
    """Each of these texts fills a segment; all come from one task."""
    texts = spark.range(0, 2 * SEGMENTS_PER_FILE + 1, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long word "), SEGMENT_BYTES // 10 + 1).alias("text"))
    index = build_index(texts)
    files = index.groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == 2 * SEGMENTS_PER_FILE + 1
    assert max(f["count"] for f in files) <= SEGMENTS_PER_FILE


def test_a_search_hands_segments_to_python_one_by_one(spark, monkeypatch):
    """A batch of many segments would take more memory the larger the corpus is."""
    write, before, rows = phrase_index.materialise, spark.conf.get(BATCH_ROWS), {}

    def recorded(df, name, *options):
        rows[name] = spark.conf.get(BATCH_ROWS)
        return write(df, name, *options)

    monkeypatch.setattr(phrase_index, "materialise", recorded)
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    assert contamination(docs, items).first().n_hit == 2
    assert rows == {"phrase-index": before, "phrase-matches": "1"} and spark.conf.get(BATCH_ROWS) == before
