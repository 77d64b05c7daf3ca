"""A store clustered by entity, on made-up cells."""

import pytest
from pyspark.sql import functions as F

from seqledger.operators import eav
from seqledger.plans.clustering import ClusteredStore
from seqledger.plans.store import SCHEMAS, Store
from seqledger.schema import ANALYSIS_TABLE, SHEETS_TABLE, VARIANTS_TABLE

SPEC = [("sample", "SAMPLE_ID"), ("lineage", "LINEAGE")]


def _cells(spark, loads, mark="s"):
    rows = [(load, row, name, f"{mark}{row}") for load in loads for row in range(40) for name in ("SAMPLE_ID", "LINEAGE")]
    return spark.createDataFrame(rows, SCHEMAS[ANALYSIS_TABLE])


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


@pytest.fixture()
def clustered(spark, scratch):
    clustered = ClusteredStore(spark, f"{scratch}/it's clustered", buckets=4)
    clustered.write(ANALYSIS_TABLE, _cells(spark, [1, 2, 3]))
    return clustered


def test_rows_are_built_without_a_shuffle(spark, clustered, scratch):
    plain = Store(spark, f"{scratch}/plain")
    plain.write(ANALYSIS_TABLE, _cells(spark, [1, 2, 3]))
    built = {store: eav.pivot(store.read(ANALYSIS_TABLE), ["FILE_ID", "ROW_ID"], SPEC) for store in (plain, clustered)}
    assert _rows(built[clustered]) == _rows(built[plain]) and built[clustered].count() == 120
    plan = {store: df._jdf.queryExecution().executedPlan().toString() for store, df in built.items()}
    assert "Exchange" in plan[plain] and "Exchange" not in plan[clustered]


def test_loads_are_replaced_one_by_one(spark, clustered):
    loads = spark.createDataFrame([(2,), (3,)], "FILE_ID long")
    clustered.write(ANALYSIS_TABLE, _cells(spark, [2], mark="new"), loads)
    expected = _rows(_cells(spark, [1]).unionByName(_cells(spark, [2], mark="new")))
    assert _rows(clustered.read(ANALYSIS_TABLE)) == expected
    clustered.write(ANALYSIS_TABLE, _cells(spark, [7]), replace_table=True)
    assert _rows(clustered.read(ANALYSIS_TABLE)) == _rows(_cells(spark, [7]))
    assert clustered.read(VARIANTS_TABLE).isEmpty()


def test_another_session_finds_the_table_with_its_own_buckets(spark, clustered):
    other = ClusteredStore(spark.newSession(), clustered.root, buckets=7)
    before = _rows(clustered.read(ANALYSIS_TABLE))
    spark.sql(f"DROP TABLE {clustered.registered(ANALYSIS_TABLE)}")
    assert _rows(other.read(ANALYSIS_TABLE)) == before
    other.write(ANALYSIS_TABLE, _cells(spark, [9]))
    assert {row[0] for row in _rows(other.read(ANALYSIS_TABLE))} == {1, 2, 3, 9}
    assert other.path(ANALYSIS_TABLE) == clustered.path(ANALYSIS_TABLE)


def test_a_load_is_one_file(clustered):
    files = clustered.read(ANALYSIS_TABLE).select("FILE_ID", "_metadata.file_path").distinct().collect()
    assert sorted(file.FILE_ID for file in files) == [1, 2, 3]


def test_each_load_of_a_clustered_store_gets_a_sheet_copy(spark, scratch):
    target = ClusteredStore(spark, f"{scratch}/clustered", buckets=4)
    loads = spark.createDataFrame([(1,), (2,)], "FILE_ID long")
    copy = spark.range(5).select(F.col("id").alias("ROW_ID"), F.lit("A").alias("ATTR_ID"), F.lit("x").alias("ATTR_VAL"))
    target.write_copies(SHEETS_TABLE, copy, loads)
    found = target.read(SHEETS_TABLE).select("FILE_ID", *copy.columns)
    assert found.count() == 10 and found.exceptAll(loads.crossJoin(copy)).isEmpty()
