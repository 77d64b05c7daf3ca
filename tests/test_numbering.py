"""Distributed row numbering agrees with a single-task window on skewed, tied data."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seqledger.operators.numbering import dense_number, number_rows


def _data(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}"
        rows.append((g, rng.randint(0, 50), i))
    rows.append((None, 1, n))
    return spark.createDataFrame(rows, "g string, o int, id int").repartition(7)


def test_number_rows_matches_window(spark):
    df = _data(spark)
    got = number_rows(df, ["g"], ["o", "id"], start=1)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
    joined = got.join(want, "id").where(F.col("ROW_ID") != F.col("want"))
    assert joined.count() == 0
    assert got.count() == df.count()


def test_number_rows_with_ties_is_a_bijection(spark):
    df = _data(spark).withColumn("o", F.lit(1))
    got = number_rows(df, ["g"], ["o"], start=0)
    stats = got.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("ROW_ID").alias("d"),
                                 F.min("ROW_ID").alias("lo"), F.max("ROW_ID").alias("hi")).collect()
    for r in stats:
        assert r.n == r.d and r.lo == 0 and r.hi == r.n - 1


def test_global_numbering(spark):
    df = _data(spark)
    got = number_rows(df, [], ["id"], start=0).select("id", "ROW_ID").collect()
    assert all(r.id == r.ROW_ID for r in got)


def test_dense_number(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "z"), ("a", "w")], "g string, k string")
    got = sorted((r.g, r.k, r.ROW_ID) for r in dense_number(df, ["g"], ["k"]).collect())
    assert got == [("a", "w", 1), ("a", "x", 2), ("a", "x", 2), ("a", "y", 3), ("b", "z", 1)]
