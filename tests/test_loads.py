"""Row numbers on wide inputs, and loads of single runs."""

import os

from pyspark.sql import functions as F
from seqledger.operators.numbering import number_rows
from seqledger.plans import store


def test_numbers_are_complete_when_partitions_are_coalesced(spark):
    wide = [F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias(f"wide{i}") for i in range(2)]
    rows = spark.range(1_500_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), *wide)
    numbered = number_rows(rows, ["g"], ["o"]).drop("wide0")
    found = numbered.groupBy("g").agg(F.count(F.lit(1)), F.min("ROW_ID"), F.max("ROW_ID"), F.count_distinct("ROW_ID")).collect()
    assert sorted(tuple(r) for r in found) == [(g, 500_000, 1, 500_000, 500_000) for g in range(3)]


def test_reload_without_cells_removes_earlier_ones(spark, scratch):
    target = store.Store(spark, f"{scratch}/store")
    loads = spark.createDataFrame([(1,), (2,)], "FILE_ID long")
    cells = spark.createDataFrame([(1, 1, "A", "x"), (2, 1, "A", "y")], store.EAV_SCHEMA)
    target.write(store.ANALYSIS_TABLE, cells, loads)
    target.write(store.ANALYSIS_TABLE, cells.limit(0), loads.where("FILE_ID = 1"))
    plain = spark.read.parquet(target.path(store.ANALYSIS_TABLE))
    assert [(r.FILE_ID, r.ATTR_VAL) for r in plain.collect()] == [(2, "y")]
    target.write(store.ANALYSIS_TABLE, cells, loads)
    assert sorted((r.FILE_ID, r.ATTR_VAL) for r in plain.sparkSession.read.parquet(target.path(store.ANALYSIS_TABLE)).collect()) == [(1, "x"), (2, "y")]


def test_each_load_gets_a_sheet_copy_that_is_never_shuffled(spark, scratch):
    target = store.Store(spark, f"{scratch}/store")
    loads = spark.createDataFrame([(1,), (2,), (3,)], "FILE_ID long")
    copy = spark.range(50).select(F.col("id").alias("ROW_ID"), F.lit("A").alias("ATTR_ID"), F.when(F.col("id") > 9, F.col("id").cast("string")).alias("ATTR_VAL"))
    target.write_copies(store.SHEETS_TABLE, copy, loads)
    target.write_copies(store.SHEETS_TABLE, copy.where("ROW_ID < 20"), loads.where("FILE_ID = 2"))
    expected = loads.crossJoin(copy).where("FILE_ID != 2 or ROW_ID < 20")
    found = target.read(store.SHEETS_TABLE).select(expected.columns)
    assert found.count() == expected.count() == 120 and found.exceptAll(expected).isEmpty()
    plan = store.repeated(copy, loads)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan.split("CartesianProduct")[0]


def test_rejects_of_many_runs_are_written_by_several_tasks(spark, scratch):
    target = store.Store(spark, f"{scratch}/store")
    loads = spark.range(60).select(F.format_string("CGS_%06d", "id").alias("run"))
    target.write_side("rejects", loads.where("run < 'CGS_000050'").withColumn("raw_name", F.lit("x")), loads)
    written = spark.read.parquet(f"{target.root}/_rejects")
    assert written.count() == 60 and written.where("raw_name is null").count() == 10
    assert written.select(F.substring("_metadata.file_name", 1, 10)).distinct().count() > 1


def test_sheet_files_are_made_once_for_all_loads(spark, scratch):
    target = store.Store(spark, f"{scratch}/store with space")
    copy = spark.range(50).select(F.col("id").alias("ROW_ID"), F.lit("A").alias("ATTR_ID"), F.col("id").cast("string").alias("ATTR_VAL"))
    loads = spark.createDataFrame([(1,), (2,), (3,)], "FILE_ID long")
    for rows in (copy, copy.where("ROW_ID >= 20"), copy.limit(0), copy):
        target.write_copies(store.SHEETS_TABLE, rows, loads)
        found = target.read(store.SHEETS_TABLE).select("FILE_ID", *copy.columns)
        assert found.exceptAll(loads.crossJoin(rows)).isEmpty() and found.count() == 3 * rows.count()
    names = target.read(store.SHEETS_TABLE).where("ROW_ID > 0").groupBy(F.col("_metadata.file_name")).agg(F.count_distinct("FILE_ID").alias("loads"))
    assert {row.loads for row in names.collect()} == {3}
