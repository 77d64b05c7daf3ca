"""Loading and reporting on the in-memory golden run tree."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import compare
from golden import golden
from seqledger.operators import eav, reports, samples
from seqledger.plans import store
from seqledger.schema import ANALYSIS_TABLE, SHEETS_TABLE, VARIANTS_TABLE
from seqledger.sources import manifest, scans

T = datetime(2021, 11, 18, 9, 5, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return golden(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_analysis_rows(raw):
    rows = samples.analysis_rows(raw)
    got = {(r["grouping"], r["SAMPLE"]): r for r in rows.collect()}
    g1 = got[("100k_20211118", "S1_AB_C_L1")]
    assert g1["SAMPLE_ID"] == "AB_C" and g1["COVERAGE"] == "98.5000" and g1["AVG DEPTH"] == "10.5000"
    assert g1["VERSION_x"] == "1.0" and g1["VERSION_y"] == "2.0" and g1["Lineage"] == "B.1.617.2"
    assert g1["GENBANK_REFERENCE_FILE"] == "a.gbb.gb" and g1["CGS_Number"] == "CGS_000302"
    ef = got[("100k_20211118", "S2_EF_L001")]
    assert ef["COVERAGE"] == "98.0000" and ef["AVG DEPTH"] == "4.0000" and ef["INPUT"] is None
    g2 = got[("200k_20211201", "S1_AB_C_L1")]
    assert g2["RAW READS"] is None and g2["Lineage"] == "B.1.617" and g2["GENBANK_REFERENCE_FILE"] == ""
    lineage_only = got[("100k_20211118", "S9_LIN_L1")]
    assert lineage_only["CGS_Number"] is None and lineage_only["SAMPLE_ID"] == "LIN"
    assert set(k[1] for k in got) == {"S1_AB_C_L1", "S2_EF_L001", "S9_LIN_L1"}


def test_rejects(raw):
    got = _rows(samples.sample_id_rejects(raw), "grouping", "raw_name", "reason", "rows")
    assert got == [("100k_20211118", "AB", "no_underscore", 1), ("200k_20211201", None, "null", 1)]


def test_fasta_join_drops_and_doubles(raw):
    rows = samples.analysis_rows_with_fasta(samples.analysis_rows(raw), manifest.fasta_manifest(raw.run_files))
    got = _rows(rows, "grouping", "SAMPLE_ID", "FASTA_PATH")
    assert [g[:2] for g in got] == [
        ("100k_20211118", "AB_C"), ("100k_20211118", "AB_C"), ("100k_20211118", "LIN"),
        ("200k_20211201", "AB_C"), ("200k_20211201", "AB_C"),
    ]


def test_manifests(raw):
    choice = _rows(manifest.lineage_file_choice(raw.run_files), "folder", "kind", "candidates", "path")
    assert choice[1] == ("f0", "pangolin", 2, f"{'/data/CGS_000302/analyzed_data'}/100k_20211118/f0/results.csv")
    assert [v[3] for v in _rows(manifest.variant_manifest(raw.run_files), "run", "grouping", "folder", "SAMPLE_ID")] == [
        "S1_AB_C_L1", "S2_EF_L001", "S1_AB_C_L1", "S3_GH_L001"]
    missing = _rows(manifest.missing_input_files(raw.run_files), "folder", "missing_item")
    assert missing == [("f1", "03_SNP_Table.met")]
    empty = _rows(manifest.empty_input_files(raw.run_files), "path")
    assert empty == []


def test_variant_row_ids(raw):
    cells = eav.variant_cells(scans.scan_variants(raw.variant_calls), T)
    ids = _rows(cells.where(F.col("ATTR_ID") == "SAMPLE_ID").select("ROW_ID", "ATTR_VAL").distinct(), "ROW_ID", "ATTR_VAL")
    assert ids == [(2, "S1_AB_C_L1"), (3, "S2_EF_L001"), (5, "S1_AB_C_L1"), (6, "S3_GH_L001")]
    per_entity = cells.groupBy("ROW_ID").agg(F.count("*").alias("n"), F.countDistinct("SEQ").alias("s")).collect()
    assert sorted((r.ROW_ID, r.n, r.s) for r in per_entity) == [(2, 36, 3), (3, 12, 1), (5, 12, 1), (6, 12, 1)]


def test_pivot_undoes_melt(raw):
    rows = samples.analysis_rows(raw)
    cells = eav.analysis_cells(rows, T)
    spec = [(a, a) for a in samples.ANALYSIS_ATTRS]
    back = eav.pivot(cells, ["FILE_ID", "ROW_ID"], spec).drop("FILE_ID", "ROW_ID")
    attrs = [F.col("`" + a + "`") for a in samples.ANALYSIS_ATTRS]
    assert compare.normalized(back.collect()) == compare.normalized(rows.select(*attrs).collect())
    assert cells.groupBy("FILE_ID", "ROW_ID").count().where("count != 34").count() == 0


def test_sheet_cells_numbering(raw):
    cells = eav.sheet_cells(raw.metadata_sheet, raw.assigned_sheet, T, 7)
    per = _rows(cells.groupBy("ROW_ID").agg(F.count("*").alias("n")), "ROW_ID", "n")
    assert per == [(0, 14), (1, 14), (2, 14), (3, 13), (4, 13)]
    ids = _rows(cells.where(F.col("ATTR_ID") == "SAMPLE_ID"), "ROW_ID", "ATTR_VAL")
    assert ids == [(0, "AB_C"), (1, "ABC"), (2, None), (3, "AB_C"), (4, "AB_C")]
    stamp = cells.where(F.col("ATTR_ID") == "TIMESTAMP").select("ATTR_VAL").distinct().collect()
    assert [r[0] for r in stamp] == ["20211118, 09:05:01"]


def test_surveillance_report(raw):
    cells = store.report_cells(raw, T)
    rep = reports.build_report(cells.analysis, cells.sheets, reports.SURVEILLANCE, "CGS_000302")
    assert rep.columns == list(reports.SURVEILLANCE_ORDER)
    rows = {r["SAMPLE_ID"]: r for r in rep.collect()}
    assert set(rows) == {"AB_C"}
    r = rows["AB_C"]
    # 4 analysis entities (2 groupings x 2 genome files) each joined to the one metadata row with Sex F.
    assert r["NOTES"] == "a,a,b" and r["SEX"] == "F,F,F,F" and r["SAMPLE_ID2"] == "AB_C"
    assert r["LINEAGE"] == "B.1.617,B.1.617.2" and r["COVERAGE"] == "50.0000,98.5000"
    assert r["FASTA_PATH"].count(".fasta") == 2 and r["CT_VALUE"] == "20"
    empty = reports.build_report(cells.analysis, cells.sheets, reports.SURVEILLANCE, "NO_SUCH_RUN")
    assert empty.count() == 0 and empty.columns == list(reports.SURVEILLANCE_ORDER)


def test_report_all_runs_equals_single(raw):
    cells = store.report_cells(raw, T)
    one = reports.build_report(cells.analysis, cells.sheets, reports.SURVEILLANCE, "CGS_000302")
    every = reports.build_report(cells.analysis, cells.sheets, reports.SURVEILLANCE, None)
    assert compare.normalized(every.drop("run").collect()) == compare.normalized(one.collect())


def test_archive_store_retry_and_append(spark, raw, scratch):
    target = store.Store(spark, scratch)
    first = _rows(store.load_archive_store(raw, target, T), "store_table", "entities", "cells")
    assert first == [(ANALYSIS_TABLE, 4, 4 * 34), (SHEETS_TABLE, 5, 3 * 14 + 2 * 13), (VARIANTS_TABLE, 4, 72)]
    before = compare.normalized(target.read(ANALYSIS_TABLE).collect())
    store.load_archive_store(raw, target, T)
    assert compare.normalized(target.read(ANALYSIS_TABLE).collect()) == before
    store.load_archive_store(raw, target, datetime(2022, 1, 1))
    assert target.read(ANALYSIS_TABLE).select("FILE_ID").distinct().count() == 2
    assert target.read(SHEETS_TABLE).count() == 2 * (3 * 14 + 2 * 13)


def test_report_store_replaces_sheets(spark, raw, scratch):
    target = store.Store(spark, scratch)
    store.load_report_store(raw, target, T)
    store.load_report_store(raw, target, datetime(2022, 1, 1))
    assert target.read(SHEETS_TABLE).select("FILE_ID").distinct().count() == 1
    assert target.read(ANALYSIS_TABLE).select("FILE_ID").distinct().count() == 2
