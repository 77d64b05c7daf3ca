"""A training corpus from raw documents: five stages, each over all its predecessor kept.

Every stage takes (spark, docs, tables_folder) and returns documents; all but the last keep the
columns they were given. ``run`` applies them in order and writes each result to the shared
folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.llm import languages
from seqledger.llm.mixing import mix_sources
from seqledger.llm.near_duplicates import near_duplicates
from seqledger.llm.personal_data import masked
from seqledger.llm.phrase_index import contamination, word_count
from seqledger.session import materialise
from seqledger.sources.raw import RawTables


def _with_text_apart(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one, where names that a stage adds cannot clash with them."""
    return docs.select("text", F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("document"))


def _whole_again(docs: DataFrame, columns: list[str], **new: str) -> DataFrame:
    """The ``columns`` of documents set apart, those in ``new`` from the named column."""
    own = lambda name: F.col("text") if name == "text" else F.col(f"document.`{name}`")
    return docs.select([(F.col(new[name]) if name in new else own(name)).alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop null texts and texts without a letter, and set ``lang`` to the language found in
    the text. If no document has a language to learn from, ``lang`` stays as it is."""
    net = languages.learn(docs.select("doc_id", "text", "lang"))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(_with_text_apart(docs), net).where(F.col("lang_pred") != languages.UNKNOWN)
    return _whole_again(found, docs.columns, lang="lang_pred")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with 80 % of their five-word shingles in common, keep the first. Of rows
    that repeat a doc_id, the one with the smallest text stays."""
    found = near_duplicates(docs, width=5, similarity="0.8").where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    once, again = (docs.join(found.where(rows).select("doc_id"), "doc_id", "left_semi").select(docs.columns) for rows in ("n = 1", "n > 1"))
    first = F.min_by(F.struct("*"), F.struct(F.coalesce("text", F.lit("")), F.xxhash64("*")))
    return once.unionByName(again.groupBy(F.col("doc_id").alias("_id")).agg(first.alias("first")).select("first.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Shorter items,
    such as one-word answers, stand in many clean documents and drop none."""
    items = RawTables(spark, tables).benchmark.where(word_count(F.col("text")) >= 10)
    found = contamination(docs, items, width=10).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind, as in <email>."""
    found = masked(_with_text_apart(docs)).withColumn("length", F.length("text").cast("long"))
    return _whole_again(found, docs.columns, n_chars="length")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of the mix, with the number of times each enters it as ``copies``, or as
    ``mix_copies`` if documents have such a column."""
    name = "copies"
    while name in map(str.lower, docs.columns):
        name = f"mix_{name}"
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias(name))
    return docs.join(taken, "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = RawTables(spark, tables).documents
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
