"""Column expressions for sample identifiers, missing values and load identifiers.

All functions return Spark ``Column`` expressions built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqledger.schema import MISSING_TOKENS


def q(name: str) -> Column:
    """Reference a column whose name may hold spaces, dots or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_sample_id(raw: Column) -> Column:
    """Map a raw sample name to its sample ID.

    Removes everything up to and including the first ``_``; then, if another ``_``
    remains, removes the last ``_`` and everything after it:
    ``S1_AB_C_L1 -> AB_C``, ``S1_AB -> AB``. A name without ``_`` (or null) maps
    to null, which callers treat as a reject.
    """
    rest = F.regexp_replace(raw, r"^[^_]*_", "")
    trimmed = F.regexp_replace(rest, r"_[^_]*$", "")
    return F.when(raw.contains("_"), trimmed)


def sanitize_sample_id(raw: Column) -> Column:
    """Delete every character outside ``A-Za-z0-9_`` (sheet IDs); null stays null."""
    return F.regexp_replace(raw, r"[^A-Za-z0-9_]+", "")


def missing_to_null(value: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null for null or for an exact missing-value token; the text unchanged otherwise."""
    return F.when(~value.isin(*tokens), value)


def is_decimal(value: Column) -> Column:
    """True where the text is a plain decimal number such as ``12``, ``-0.5`` or ``.75``."""
    return value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def is_number(value: Column) -> Column:
    """True for a plain decimal number, also with an exponent as in ``1.5e-3``."""
    return value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def decimal_value(value: Column) -> Column:
    """The number a decimal text holds, as double; null for anything else."""
    return F.when(is_decimal(value), value.try_cast("double"))


def integer_value(value: Column) -> Column:
    """The integer an integer text holds, as int; null for anything else."""
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("int"))


def render_mean(value: Column, scale: int = 4) -> Column:
    """Render an averaged metric as text with a fixed number of decimals."""
    return value.cast(f"decimal(18,{scale})").cast("string")


def format_store_time(load_time: datetime) -> str:
    """Load time as the store writes it in TIMESTAMP cells: ``yyyyMMdd, HH:mm:ss``."""
    return load_time.strftime("%Y%m%d, %H:%M:%S")


def load_id(run: Column, load_time: datetime) -> Column:
    """Deterministic load ID of a run loaded at ``load_time``.

    The first 15 hex digits of ``md5(run || ':' || 'yyyy-MM-dd HH:mm:ss')`` read as
    a base-16 integer: positive, below 2**60, equal for equal inputs, so retrying a
    load overwrites its own partition instead of adding a copy.
    """
    stamp = load_time.strftime("%Y-%m-%d %H:%M:%S")
    digest = F.md5(F.concat(run, F.lit(":" + stamp)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def report_file_name(run: str, report_date: datetime) -> str:
    """Name of a preliminary report CSV: ``PRELIMINARY_REPORT_<yyyymmdd>_<run>.csv``."""
    return f"PRELIMINARY_REPORT_{report_date.strftime('%Y%m%d')}_{run}.csv"


def split_tokens(text: Column, sep: str = ",") -> Column:
    """Array of the non-empty tokens of a separated list; empty array for null."""
    parts = F.split(F.coalesce(text, F.lit("")), sep)
    return F.filter(parts, lambda t: t != F.lit(""))


def sorted_join(values: Column, sep: str = ",") -> Column:
    """Sort an array of texts by code point and join it; null when it is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))
