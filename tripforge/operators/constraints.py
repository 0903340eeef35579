"""The final trip table's rules, as queries.

Parquet enforces no NOT NULL, CHECK or PRIMARY KEY, so each rule is a query
that returns the rows breaking it; writers run them before (or after) a
write and refuse the write when any rule has violations.  Rules:

* ``null``: a required column is null (``period`` may be null);
* ``end_before_start``: ``end_ts < start_ts``;
* ``key``: (user_id, start_ts) repeats;
* ``overlap``: a trip starts inside another trip of the same user, the test
  a start-only insert guard makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.operators.intervals import DAY_SECONDS, with_covered

REQUIRED = ("user_id", "start_ts", "origin_id", "dest_id", "end_ts")
KEY = ("user_id", "start_ts")
RULES = ("null", "end_before_start", "key", "overlap")


def any_null(cols: Sequence[str] = REQUIRED) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def ends_before_start(start: str = "start_ts", end: str = "end_ts") -> Column:
    return F.coalesce(F.col(end) < F.col(start), F.lit(False))


def null_violations(df: DataFrame, id_col: str = "arrival", required: Sequence[str] = REQUIRED) -> DataFrame:
    """One row per (row, missing required column): ``id_col`` and
    ``column_name``.  A narrow transform (no shuffle)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.select(
        F.col(id_col), F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name")
    )


def order_violations(df: DataFrame, id_col: str = "arrival") -> DataFrame:
    """Rows whose end is before their start (both present)."""
    return df.where(ends_before_start()).select(id_col, "start_ts", "end_ts")


def key_violations(
    incoming: DataFrame,
    stored: DataFrame | None = None,
    id_col: str = "arrival",
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Incoming rows with non-null keys whose key repeats within the batch
    (``in_batch``) or exists among stored rows (``in_stored``).

    Keys of both sides are unioned and counted per key in one aggregate
    (partial counts map-side), then joined back to the incoming rows."""
    keyed = incoming.where(~any_null(keys))
    tags = keyed.select(*keys, F.lit(1).alias("_in"), F.lit(0).alias("_st"))
    if stored is not None:
        tags = tags.unionByName(
            stored.where(~any_null(keys)).select(*keys, F.lit(0).alias("_in"), F.lit(1).alias("_st"))
        )
    per_key = tags.groupBy(*keys).agg(F.sum("_in").alias("_n_in"), F.sum("_st").alias("_n_st"))
    flagged = per_key.where((F.col("_n_in") >= 1) & ((F.col("_n_in") > 1) | (F.col("_n_st") > 0)))
    return keyed.join(flagged, list(keys)).select(
        id_col, *keys, (F.col("_n_in") > 1).alias("in_batch"), (F.col("_n_st") > 0).alias("in_stored")
    )


def start_overlaps(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Rows that start inside another row of the same key:
    ``other.start < start <= other.end``."""
    covered = with_covered(df, df, keys, start, end, lower_inclusive=False, bucket_seconds=bucket_seconds)
    return covered.where("_covered").drop("_covered")


def with_broken_rule(df: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``broken_rule``: the first of ``RULES`` that the row breaks within
    this table, or null."""
    repeated = df.where(~any_null(KEY)).groupBy(*KEY).agg(F.count("*").alias("_rows")).where("_rows > 1")
    marked = with_covered(df, df, lower_inclusive=False, bucket_seconds=bucket_seconds).join(repeated, list(KEY), "left")
    rule = F.when(any_null(), "null").when(ends_before_start(), "end_before_start").when(F.col("_rows") > 1, "key").when(F.col("_covered"), "overlap")
    return marked.select(*df.columns, rule.alias("broken_rule"))


def audit(df: DataFrame, bucket_seconds: int = DAY_SECONDS, with_overlap: bool = True) -> DataFrame:
    """One row per rule with its number of violating rows (zero allowed).
    ``with_overlap=False`` checks only the table constraints."""
    row_rules = df.agg(
        F.count_if(any_null()).alias("null"),
        F.count_if(ends_before_start()).alias("end_before_start"),
    ).selectExpr("stack(2, 'null', `null`, 'end_before_start', `end_before_start`) AS (rule, violations)")
    key = (
        df.where(~any_null(KEY))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .agg(F.lit("key").alias("rule"), F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    )
    out = row_rules.unionByName(key)
    if with_overlap:
        overlap = start_overlaps(df.where(~any_null(KEY)), bucket_seconds=bucket_seconds).agg(
            F.lit("overlap").alias("rule"), F.count(F.lit(1)).alias("violations")
        )
        out = out.unionByName(overlap)
    return out.select("rule", F.col("violations").cast("long").alias("violations"))
