"""The attribute profile of loads that hold copies of the same cells, on made-up cells."""

from seqledger.plans.audits import eav_attribute_profile
from seqledger.plans.store import SCHEMAS, STORE_TABLES
from seqledger.schema import SHEETS_TABLE


def test_copies_are_profiled_once_for_all_loads(spark):
    cells = [(0, "SAMPLE_ID", "a"), (0, "Notes", None), (1, "SAMPLE_ID", "a"), (1, "SAMPLE_ID", "b"), (2, "Notes", "x")]
    tables = {table: spark.createDataFrame([(1, 1, "SAMPLE_ID", "s")], "FILE_ID long, ROW_ID long, ATTR_ID string, ATTR_VAL string") for table in STORE_TABLES}
    one = spark.createDataFrame([(None, *cell) for cell in cells], SCHEMAS[SHEETS_TABLE])
    every = spark.createDataFrame([(load, *cell) for load in (7, 8, 9) for cell in cells], SCHEMAS[SHEETS_TABLE])
    loads = spark.createDataFrame([(7,), (8,), (9,)], "FILE_ID long")
    rows = lambda df: sorted(tuple(row) for row in df.collect())
    found = rows(eav_attribute_profile({**tables, SHEETS_TABLE: one}, copied={SHEETS_TABLE: loads}))
    assert found == rows(eav_attribute_profile({**tables, SHEETS_TABLE: every}))
    assert (SHEETS_TABLE, "SAMPLE_ID", 3, 6, 9, 9, 2) in found
    none = eav_attribute_profile({**tables, SHEETS_TABLE: one}, copied={SHEETS_TABLE: loads.limit(0)})
    assert none.where(f"store_table = '{SHEETS_TABLE}'").isEmpty()
