"""Lasting trip tables: Parquet folders that grow load by load.

Each load has a folder of its own, written whole and in overwrite mode, so a
load that is repeated after a failure replaces its own rows.  Inside a load,
rows are split by the month they start in and by whether they end in a later
month, so that a reader who knows a batch's months opens only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The partition columns: number of the load, first day of the start's month,
#: and whether the trip ends in a later month.
LOAD, MONTH, OVER = "load", "start_month", "ends_later"
PARTITIONS = f"{LOAD} int, {MONTH} date, {OVER} boolean"


class TripTable:
    """The trip table in the folder ``path``.

    ``schema`` names the columns of its trips; ``start_ts`` and ``end_ts`` are
    among them.  A table begins with ``create``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    @classmethod
    def create(cls, trips: DataFrame, path: str) -> TripTable:
        """A new table whose load 0 is ``trips``."""
        table = cls(trips.sparkSession, path, trips.schema)
        table.write(trips, 0)
        return table

    def write(self, trips: DataFrame, load: int) -> None:
        """Write a load, in place of what an earlier try of it left."""
        month = F.trunc(F.col("start_ts").cast("date"), "month")
        parted = trips.select(*self.schema.names).withColumns({MONTH: month, OVER: F.trunc(F.col("end_ts").cast("date"), "month") > month})
        # Small months share a task and large ones are split.
        parted.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH, OVER).parquet(f"{self.path}/{LOAD}={load}")

    def read(self, before: int | None = None) -> DataFrame:
        """All trips with the partition columns; ``before`` leaves out that
        load and later ones."""
        schema = StructType([*self.schema.fields, *StructType.fromDDL(PARTITIONS).fields])
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows if before is None else rows.where(F.col(LOAD) < before)
