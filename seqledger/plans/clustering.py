"""A store whose cells are clustered by entity.

Reports turn cells back into rows, which groups them by ``(FILE_ID, ROW_ID)``. In a plain store
that shuffles every cell each time. Here a load shuffles its cells once, so that it lies in one
file, in one of a fixed number of buckets; Spark then groups its entities where it reads them.
Loads stay partitions, so they are replaced as in a plain store. Buckets by entity would cut
every load into as many files as there are buckets.

A partition column cannot be a bucket column too, so the files repeat ``FILE_ID`` as ``LOAD``.

Spark knows buckets only from its catalog. The tables are therefore registered there, by names
made from the store's folder, and registered anew in sessions whose catalog lacks them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.plans.store import SCHEMAS, Store, _exists

BUCKETS = 64
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class ClusteredStore(Store):
    """A store whose loads are dealt over ``buckets`` buckets, each read by one task.

    Choose as many as make a bucket of the whole table fit a task. A table keeps the number
    it was first written with, whatever a later session asks for."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root)
        self.buckets = buckets

    def path(self, table: str) -> str:
        """The folder of the table, whose name tells its number of buckets."""
        folder = super().path(table)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "buckets=*")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return os.path.join(folder, found[0].getPath().getName() if found else f"buckets={self.buckets}")

    def registered(self, table: str) -> str:
        """The table's name in the catalog, where it is entered if it is missing."""
        path = self.path(table)
        name = f"{table.lower()}_{hashlib.md5(path.encode()).hexdigest()[:12]}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table])
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, LOAD bigint) USING parquet PARTITIONED BY (FILE_ID) "
                f"CLUSTERED BY (LOAD) SORTED BY (ROW_ID) INTO {path.rpartition('=')[2]} BUCKETS LOCATION '{location}'")
            if _exists(self.spark, path):
                self.spark.catalog.recoverPartitions(name)
        return name

    def read(self, table: str) -> DataFrame:
        cells = self.spark.table(self.registered(table))
        return cells.select(F.col("LOAD").alias("FILE_ID"), *[name for name in SCHEMAS[table].fieldNames() if name != "FILE_ID"])

    def write_copies(self, table: str, copy: DataFrame, loads: DataFrame) -> None:
        """As in a plain store, but cell by cell: files must be named after their bucket."""
        ids = loads.select("FILE_ID").distinct()
        self.write(table, copy.drop("FILE_ID").crossJoin(ids), ids)

    def _save(self, table: str, cells: DataFrame, overwrite: str, rebalance: bool = True) -> None:
        name = self.registered(table)
        buckets = int(self.path(table).rpartition("=")[2])
        before = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, overwrite)
        try:
            # Partitioned like the buckets, one task writes all of a load.
            cells = cells.withColumn("LOAD", F.col("FILE_ID")).select(*self.spark.table(name).columns)
            cells.repartition(buckets, "LOAD").write.insertInto(name, overwrite=True)
        finally:
            self.spark.conf.set(OVERWRITE_MODE, before)

    def empty(self, table: str, file_ids: Iterable[int]) -> None:
        name = self.registered(table)
        columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()})" for field in self.spark.table(name).schema if field.name != "FILE_ID")
        for file_id in file_ids:
            self.spark.sql(f"INSERT OVERWRITE {name} PARTITION (FILE_ID = {int(file_id)}) SELECT {columns} WHERE false")
