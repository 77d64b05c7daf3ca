"""Scope parts of file paths."""

from pyspark.sql import functions as F

from seqledger.functions import paths

PARTS = (paths.data_root, paths.data_run, paths.data_grouping, paths.data_folder, paths.data_rest)


def test_only_the_first_data_folder_of_a_whole_path_counts(spark):
    found = {
        "/mnt/a/RUN1/analyzed_data/100k/lib/_snps/x.snp": ("/mnt/a", "RUN1", "100k", "lib", "_snps/x.snp"),
        "/RUN1/analyzed_data/g/f/r": ("", "RUN1", "g", "f", "r"),
        "/a/R/analyzed_data/analyzed_data/f/r/analyzed_data/s": ("/a", "R", "analyzed_data", "f", "r/analyzed_data/s"),
        "RUN1/analyzed_data/g/f/r": (None,) * 5,
        "/a//analyzed_data/g/f/r": (None,) * 5,
        "/a/R/analyzed_data/g//r": (None,) * 5,
        "/a/R/Analyzed_data/g/f/r": (None,) * 5,
    }
    rows = spark.createDataFrame([(path,) for path in found], "path string").select("path", *[part(F.col("path")) for part in PARTS])
    assert {row[0]: tuple(row[1:]) for row in rows.collect()} == found


def test_a_part_takes_one_match_of_the_path(spark):
    """Scans read the scope of every row; each further look at the path slows all of them."""
    parts = [part(F.col("path")).alias(f"part{i}") for i, part in enumerate(PARTS)]
    plan = spark.createDataFrame([("/a",)], "path string").select(*parts)._jdf.queryExecution().analyzed().toString()
    assert sum(plan.count(call) for call in ("split(", "regexp_extract_all(", "substring_index(")) == len(PARTS)
