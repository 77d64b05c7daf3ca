"""Allow or block web pages by their URL.

Two judges, the first of which has the last word:

1. Site rules: a host with all its subdomains, and the start of a path. The longest that fits wins.
2. A vocabulary. An Aho-Corasick automaton finds all terms in one pass over the URL. A term
   counts only between characters that are neither letters nor digits, so ``sex`` is not found
   in ``essex``. One strict term blocks a page; soft terms, which clean pages use too, block it
   only if several different ones occur.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: English terms that hardly any harmless address contains.
STRICT_TERMS = (
    "bestiality", "blowjob", "camgirl", "camgirls", "creampie", "cumshot", "escorts", "gangbang", "hentai",
    "milf", "pornhub", "porn", "porno", "pornstar", "sexcam", "sexcams", "upskirt", "xvideos", "xxx",
)
#: English terms that are suspect only in company.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "casino", "crack", "dating", "erotic", "escort", "gambling", "hot",
    "jackpot", "keygen", "naked", "nude", "nudes", "poker", "serial", "sex", "sexy", "slots", "teen", "torrent",
    "viagra", "warez", "webcam",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HITS = "n_strict long, n_soft long"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for a null or a text without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("://([^/?#]*)"), UPPER, LOWER), part("://[^/?#]*([^?#]*)")


def longest_rule(rules: Collection[str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def count_terms(url: Column, strict: Collection[str], soft: Collection[str]) -> Column:
    """How many different ``strict`` and ``soft`` terms stand alone in a URL."""
    weights = {term: (0, 1) for term in soft} | {term: (1, 0) for term in strict}

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        terms.make_automaton()
        for urls in batches:
            yield pd.DataFrame([_weigh(url, terms, weights) for url in urls], columns=["n_strict", "n_soft"], dtype="int64")

    return hits(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER))


def _weigh(url: str, terms: ahocorasick.Automaton, weights: Mapping[str, tuple[int, int]]) -> tuple[int, int]:
    if not len(terms):
        return 0, 0
    padded = f" {url} "
    alone = {term for end, term in terms.iter(padded) if not (padded[end + 1].isalnum() or padded[end - len(term)].isalnum())}
    return sum(weights[term][0] for term in alone), sum(weights[term][1] for term in alone)


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    strict: Collection[str] = STRICT_TERMS,
    soft: Collection[str] = SOFT_TERMS,
    several: int = 2,
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; it is a list kept by hand and becomes
    part of the plan. Terms are in lower case. Returns ``page_id``, ``host``, ``path``, ``rule``
    (the one that decided, else null), ``verdict``, and the numbers of different terms found,
    ``n_strict`` and ``n_soft``. A null or empty URL, or one without ``://``, has an empty host
    and path, so no rule fits it; its terms still count. Repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), count_terms(F.col("url"), strict, soft).alias("hits"))
    judged = judged.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_terms = F.when((F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= several), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"), "hits.n_strict", "hits.n_soft")
