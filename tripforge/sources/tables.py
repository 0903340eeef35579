"""Reading the trip tables.

Each table is one Parquet dataset under a data folder.  Reads pass no schema
inference beyond Parquet's own footer, and column pruning and filter
pushdown reach the scan because all later work is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))

