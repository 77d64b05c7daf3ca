"""Column expressions that read scope (run, grouping, folder) out of file paths.

Analysis paths look like ``<root>/<run>/analyzed_data/<grouping>/<folder>/<rest>``;
genome paths use ``Analyzed_data`` with a capital A. Both are matched exactly and
case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_DIR = "analyzed_data"
GENOME_DIR = "Analyzed_data"


def _shape(marker: str) -> str:
    """Pattern of ``<root>/<run>/<marker>/<grouping>/<folder>/<rest>`` with a group for each of the
    five parts; only the first ``/<marker>/`` of a path counts. One match per row is far cheaper
    than splitting the path for every part and condition."""
    return rf"(?s)^([^/]*+(?:/(?!{marker}/)[^/]*+)*)/(?!{marker}/)([^/]++)/{marker}/([^/]++)/([^/]++)/(.++)"


def _part(path: Column, marker: str, idx: int) -> Column:
    # Null without a match, and unlike a condition on regexp_extract() matched only once.
    return F.get(F.regexp_extract_all(path, F.lit(_shape(marker)), F.lit(idx)), 0)


def is_data_path(path: Column) -> Column:
    return F.coalesce(path.rlike(_shape(DATA_DIR)), F.lit(False))


def data_root(path: Column) -> Column:
    return _part(path, DATA_DIR, 1)


def data_run(path: Column) -> Column:
    return _part(path, DATA_DIR, 2)


def data_grouping(path: Column) -> Column:
    return _part(path, DATA_DIR, 3)


def data_folder(path: Column) -> Column:
    return _part(path, DATA_DIR, 4)


def data_rest(path: Column) -> Column:
    """Part of a data path below its folder, e.g. ``_metrics/01_Cleaning.met``."""
    return _part(path, DATA_DIR, 5)


def genome_run(path: Column) -> Column:
    return _part(path, GENOME_DIR, 2)


def genome_grouping(path: Column) -> Column:
    return _part(path, GENOME_DIR, 3)


def genome_folder(path: Column) -> Column:
    return _part(path, GENOME_DIR, 4)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Base name without its last extension (from the last ``.``)."""
    return F.regexp_replace(base_name(path), r"\.[^.]*$", "")


def folder_path(path: Column) -> Column:
    """``<root>/<run>/analyzed_data/<grouping>/<folder>`` of a data path."""
    return F.concat_ws(
        "/", data_root(path), data_run(path), F.lit(DATA_DIR), data_grouping(path), data_folder(path)
    )


def with_data_scope(df, path_col: str = "path"):
    """Add ``run``, ``grouping`` and ``folder`` read from a data path column."""
    p = F.col(path_col)
    return df.withColumns({"run": data_run(p), "grouping": data_grouping(p), "folder": data_folder(p)})


def grouping_date(grouping: Column) -> Column:
    """Date in a grouping name ``<n>k_<yyyymmdd>``: the 8 digits after its last ``_``.

    Null when they are absent or do not name a real calendar date.
    """
    digits = F.regexp_extract(grouping, r"_([0-9]{8})$", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
