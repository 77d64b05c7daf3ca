"""Sample-ID rules, path parsing and load IDs on hand-built rows, odd ones included."""

from datetime import datetime

from pyspark.sql import functions as F

from seqledger.functions import keys, paths


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_sample_id(spark):
    got = _one(spark, keys.normalize_sample_id, ["S1_AB_C_L1", "S1_AB", "AB", None, "S1_A-1_L1", "_x_", "S9__L1"])
    assert got == ["AB_C", "AB", None, None, "A-1", "x", ""]


def test_sanitize_sample_id(spark):
    got = _one(spark, keys.sanitize_sample_id, ["MX-0001 ", " mx_2", "Müller", None, "---"])
    assert got == ["MX0001", "mx_2", "Mller", None, ""]


def test_missing_tokens_become_null(spark):
    got = _one(spark, keys.missing_to_null, ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "0", " NA"])
    assert got[:10] == [None] * 10 and got[10:] == ["0", " NA"]


def test_decimal_and_integer_values(spark):
    assert _one(spark, keys.decimal_value, ["0.5", "-1", ".25", "1e3", "NaN", "x", None]) == [0.5, -1.0, 0.25, None, None, None, None]
    assert _one(spark, keys.integer_value, ["241", "+7", "2.0", "C241T", None]) == [241, 7, None, None, None]


def test_load_id_is_deterministic_and_bounded(spark):
    t = datetime(2021, 11, 18, 9, 5, 1)
    got = _one(spark, lambda c: keys.load_id(c, t), ["CGS_000300", "CGS_000300", "CGS_000301"])
    assert got[0] == got[1] != got[2]
    assert all(0 < v < 2**60 for v in got)
    assert keys.format_store_time(t) == "20211118, 09:05:01"
    assert keys.report_file_name("CGS_000302", t) == "PRELIMINARY_REPORT_20211118_CGS_000302.csv"


def test_data_path_scope(spark):
    p = "/mnt/x/DATA/CGS_000300/analyzed_data/100k_20220723/lib01/_metrics/01_Cleaning.met"
    row = spark.createDataFrame([(p,)], "path string").select(
        paths.data_run(F.col("path")), paths.data_grouping(F.col("path")), paths.data_folder(F.col("path")),
        paths.data_rest(F.col("path")), paths.file_stem(F.col("path")), paths.genome_run(F.col("path")),
    ).first()
    assert tuple(row) == ("CGS_000300", "100k_20220723", "lib01", "_metrics/01_Cleaning.met", "01_Cleaning", None)


def test_grouping_date(spark):
    got = _one(spark, paths.grouping_date, ["100k_20220723", "100k_20220230", "junk", "5k_2022072", None])
    assert [str(v) if v else None for v in got] == ["2022-07-23", None, None, None, None]
