"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_short_benchmark_items_drop_no_document(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, "Yes, it is."), (3, passage), (4, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat says yes it is", "en"), (2, f"so {passage} so", "en"), (3, None, "en")], DOCS)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()
    assert sorted(row.doc_id for row in kept) == [1, 3]


def test_documents_without_any_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert [(row.doc_id, row.lang) for row in kept] == [(1, None)]


def test_found_language_replaces_a_wrong_one(spark):
    texts = {"en": "the cat and the dog went with them ", "de": "über die straße ging der große hund "}
    rows = [(i, texts[lang] * 5, lang) for i, lang in enumerate(["en", "de"] * 30)]
    docs = spark.createDataFrame([*rows, (100, texts["de"] * 5, "en"), (101, texts["en"] * 5, None)], DOCS)
    found = {row.doc_id: row.lang for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {100: "de", 101: "en"}


def test_stages_keep_columns_that_share_their_names(spark, scratch):
    """The documents are made up; two rows repeat a doc_id."""
    text = "Plain words of number {} that say what they mean, {} times over, and then some more."
    rows = [(i, text.format(i, i * i), "en", "web", 1, 7, "mine", 0.5, "own") for i in [*range(30), 4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies int, lang_pred string, score double, spans string")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        assert set(docs.columns) <= set(out.columns)
        assert {(r.copies, r.lang_pred, r.score, r.spans) for r in out.collect()} == {(7, "mine", 0.5, "own")}
        if name == "near duplicates":
            assert out.count() == 30
    assert "mix_copies" in out.columns
