"""Corpus jobs over a folder of tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.llm import languages
from seqledger.llm.chat import repair_conversations
from seqledger.llm.embedding_duplicates import embedding_duplicates
from seqledger.llm.main_text import extract_main_text
from seqledger.llm.mixing import mix_sources
from seqledger.llm.near_duplicates import near_duplicates
from seqledger.llm.personal_data import KINDS, personal_data
from seqledger.llm.phrase_index import contamination
from seqledger.llm.repeated_passages import repeated_passages
from seqledger.llm.url_filter import judge_urls
from seqledger.llm.warc import read_archive, write_archive
from seqledger.llm.whitening import whiten
from seqledger.session import fresh_dir
from seqledger.sources.raw import RawTables

#: Sites that are let in or kept out whatever their addresses say; the longest rule wins.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates(RawTables(spark, tables).documents, width=2, similarity="0.8")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 5, 2, 1, repeating."""
    return mix_sources(RawTables(spark, tables).documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item, and which items."""
    raw = RawTables(spark, tables)
    found = contamination(raw.documents, raw.benchmark, width=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from
    training so that accuracy can be measured on it."""
    docs = RawTables(spark, tables).documents.select(
        "doc_id", "text", "lang", F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").alias("held_out"))
    net = languages.learn(docs.where("not held_out"))
    return languages.identify(docs.select("doc_id", "held_out", "text"), net).drop("text")


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' spans, and
    all spans including those the tagger adds."""
    found = personal_data(RawTables(spark, tables).documents.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed("base_spans").cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    return repeated_passages(RawTables(spark, tables).documents, width=13)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and read back what the records say."""
    folder = fresh_dir(spark, "warc")
    manifest = write_archive(RawTables(spark, tables).pages, folder)
    return read_archive(manifest, folder, payloads=False).drop("url", "payload")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return embedding_duplicates(RawTables(spark, tables).embeddings, threshold=0.93)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(RawTables(spark, tables).pages).select("page_id", "url", "text", "n_chars")


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Turns of every conversation with legal roles, rendered for training."""
    return repair_conversations(RawTables(spark, tables).conversations)


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of every page lets it into a corpus."""
    return judge_urls(RawTables(spark, tables).pages, SITE_RULES)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Uncorrelated coordinates of every embedding along the 16 main axes, in steps of 1/64."""
    return whiten(RawTables(spark, tables).embeddings, steps=64, components=16)
