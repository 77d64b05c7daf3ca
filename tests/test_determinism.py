"""Store cells, ROW_IDs included, do not depend on how the input is partitioned."""

import os
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

import compare
from seqledger.plans import store
from seqledger.sources.raw import RawTables

T = datetime(2021, 11, 18, 9, 5, 1)
NAMES = ("run_files", "cleaning_metrics", "alignment_metrics", "snp_metrics", "pangolin_calls",
         "nextclade_calls", "variant_calls", "metadata_sheet", "assigned_sheet")


def _shuffled(raw, parts, seed):
    return SimpleNamespace(**{n: raw.table(n).repartition(parts).sortWithinPartitions(F.rand(seed)) for n in NAMES})


def test_cells_repeat_under_other_partitionings(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    first = store.report_cells(_shuffled(raw, 3, 1), T)
    second = store.report_cells(_shuffled(raw, 11, 2), T)
    for a, b in ((first.analysis, second.analysis), (first.variants, second.variants), (first.sheets, second.sheets)):
        assert compare.normalized(a.collect()) == compare.normalized(b.collect())
