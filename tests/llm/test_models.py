"""Trained operators, archives, embeddings and conversations on small invented rows."""

import base64
import gzip
import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from seqledger.llm import chat, languages, personal_data, warc
from seqledger.llm.embedding_duplicates import embedding_duplicates


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": ["the", "thing", "with", "of", "other"], "de": ["der", "über", "schön", "nicht", "und"], "fr": ["été", "le", "où", "ça", "une"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", "de")], "doc_id long, text string, lang string")
    net = languages.learn(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in languages.identify(docs, net).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i >= 60]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert languages.learn(docs.limit(0)) is None


def test_base_spans_of_personal_data():
    """All values are made up."""
    text = "é a.b@c.de, 10.0.0.256 10.0.0.25 or 4111 1111-1111 1111 or +1 (269) 555-3296 or 4111111111111112 a@b @c.d"
    found = [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "10.0.0.25"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (269) 555-3296")]


def test_masking_keeps_clean_text(spark):
    """All values are made up."""
    clean = "Plain words, with 12 numbers and a date 2024-01-01. " * 20
    rows = [(1, clean), (2, f"{clean}Mail x.y@example.org now."), (3, None), (4, "")]
    found = {r.doc_id: r.text for r in personal_data.masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: clean, 2: f"{clean}Mail <email> now.", 3: None, 4: ""}


def test_archive_round_trip(spark, scratch):
    payload = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "x" * 300_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", html) for i, html in payload.items()], "page_id long, url string, html string")
    manifest = warc.write_archive(pages, scratch, file_bytes=200)
    assert manifest.count() > 1
    found = {r.page_id: r for r in warc.read_archive(manifest, scratch).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None), 7: ("revisit", 1)}
    for i, html in payload.items():
        assert found[found[i].refers_to or i].payload.decode() == (html or "")
        assert found[i].payload_bytes == len((html or "").encode())


def test_archives_of_equal_pages_are_equal_files(spark, scratch):
    html = F.repeat(F.sha2((F.col("page_id") % 4000).cast("string"), 256), 20)
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url")).withColumn("html", html)
    written = {}
    for name, rows in (("once", pages), ("again", pages.repartition(13, F.rand()))):
        files = warc.write_archive(rows, f"{scratch}/{name}", shard_bytes=1 << 20).orderBy("file").collect()
        assert len(files) == 7 and sum(f.records for f in files) == 5000
        written[name] = [(f.file, Path(scratch, name, f.file).read_bytes()) for f in files]
    assert written["once"] == written["again"]


def test_archived_page_is_an_http_response():
    record = gzip.decompress(warc._record(1, "http://a.example/", "<p>é</p>".encode(), None))
    head, http, payload = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = http + b"\r\n\r\n" + payload
    assert payload.decode() == "<p>é</p>" and http.startswith(b"HTTP/1.1 200") and int(headers["Content-Length"]) == len(block)
    assert headers["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 6))
    vectors = [(base[i % 12] + rng.normal(scale=0.15, size=6)).tolist() for i in range(150)]
    vectors[20] = vectors[30] = vectors[40]
    odd = [None, [0.0] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5, []]
    labels = [i % 3 for i in range(149)] + [None] + [0] * len(odd)
    rows = list(zip(range(len(labels)), vectors + odd, labels, strict=True))
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array([[a == b and a is not None for b in labels[:150]] for a in labels[:150]]))
    np.fill_diagonal(near, False)
    group = np.arange(150)
    for _ in range(150):
        group = np.array([min([group[i], *group[near[i]]]) for i in range(150)])
    assert [(found[i].n_links, found[i].component_id) for i in range(150)] == list(zip(near.sum(1).tolist(), group.tolist(), strict=True))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(150, len(rows)))


def _cheapest(roles):
    """Least cost over all ways through the automaton, tried one by one."""
    best = None
    for ends in itertools.product(range(1, chat.STATES), repeat=len(roles)):
        steps = [chat._TABLES[role].get(way) for role, way in zip(roles, zip((0, *ends), ends), strict=True)]
        if all(steps) and (best is None or sum(s[0] for s in steps) < best):
            best = sum(s[0] for s in steps)
    return best


def test_role_repair_is_cheapest_and_independent_of_blocks(spark, monkeypatch):
    """The conversations are made up."""
    rng = random.Random(4)
    roles = {c: [rng.choice(["system", "user", "assistant", None, "bot"]) for _ in range(rng.randint(1, 6))] for c in range(25)}
    turns = spark.createDataFrame([(c, t, role, f"<|x {t}") for c, own in roles.items() for t, role in enumerate(own)],
                                  "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(chat, "BLOCK_TURNS", 2)
    cost = {r.conv_id: r.cost for r in chat.repair_conversations(turns).groupBy("conv_id").sum("cost").toDF("conv_id", "cost").collect()}
    number = {name: i for i, name in enumerate(chat.ROLES)}
    assert cost == {c: _cheapest([number.get(role) for role in own]) for c, own in roles.items()}


def test_long_runs_of_digits():
    """The addresses are made up."""
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert [(s.kind, s.start, s.end) for s in personal_data.base_spans(text)] == [(1, 0, 5006)]
