"""Repeated keys and the choice of one row per key.

The cleaning rule for a repeated (user, start) key is to keep the *second*
row in a fixed order, not the first.  ``nth_per_key`` and
``resolve_duplicates`` express this with ``row_number`` filtered to the
first two ranks, which Spark plans as a ``WindowGroupLimit``: each map task
keeps at most two rows per key before the shuffle, so a key repeated
millions of times (for instance many exact copies of one row) still sends
only a handful of rows to the task that owns it.  Key counts use ordinary
grouped counts, which are combined map-side too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return key_counts(df, keys, count_col).where(F.col(count_col) > 1)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once.

    One grouped aggregate: the count decides, and ``first`` is exact because
    only single-row keys are kept.  No join back is needed.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_row"))
    return agg.where(F.col("_n") == 1).select(*[F.col(k) if k in keys else F.col(f"_row.{k}") for k in df.columns])


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of a key that occurs more than once, copies included.

    A semi join against the repeated keys; adaptive execution splits a hot
    key's partition on the row side."""
    return df.join(duplicate_keys(df, keys).select(*keys), list(keys), "left_semi").select(*df.columns)


def _sort_key(c: Column | str) -> Column:
    """Column names sort ascending with nulls last."""
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int) -> DataFrame:
    w = W.partitionBy(*keys).orderBy(*[_sort_key(c) for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit)


def nth_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 2) -> DataFrame:
    """The ``n``-th row of each key in ``order``; keys with fewer rows give
    nothing."""
    return _ranked(df, keys, order, n).where(F.col("_rank") == n).drop("_rank")


def resolve_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 2) -> DataFrame:
    """One row per key: the only row of a single-row key, otherwise the
    ``n``-th row in ``order`` (or the last, for keys with fewer than ``n``)."""
    top = _ranked(df, keys, order, n)
    last = F.max("_rank").over(W.partitionBy(*keys))
    return top.withColumn("_last", last).where(F.col("_rank") == F.col("_last")).drop("_rank", "_last")


def exact_duplicates(df: DataFrame, cols: Sequence[str] | None = None, count_col: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (two nulls are equal), with their
    size, for groups of two or more.

    Rows are counted by a hash first, and only those whose hash repeats are
    grouped by their columns.  So no task holds all its distinct rows: few
    repeated hashes are broadcast, and with many the rows are dealt by hash.
    """
    cols = list(cols or df.columns)
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_hash"))
    may_repeat = duplicate_keys(hashed, ["_hash"], "_n").select("_hash")
    return duplicate_keys(hashed.join(may_repeat, "_hash", "left_semi"), cols, count_col)
