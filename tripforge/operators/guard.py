"""Guarded ingestion: admitting incoming trips into the final trip table.

The final table's insert guard is start-only: an incoming trip is refused
when its start lies inside ``[start, end]`` of a trip of the same user
already in the table.  Three ways to apply it:

* ``admit_rows``: rows one at a time in arrival order, each accepted row
  joining the table before the next is judged (a per-row insert guard).
* ``judge_batch`` / ``guarded_append``: one multi-row insert, written whole
  or not at all.
* ``daily_batches``: one such insert per day of arrival, in date order.

Reasons are reported in this order: ``overlap``, ``null``,
``end_before_start``, ``key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.operators.admission import judge_rows, stored_near
from tripforge.operators.constraints import KEY, any_null, ends_before_start, key_violations
from tripforge.operators.intervals import DAY_SECONDS, point_in_interval_join, with_covered

REASONS = ("overlap", "null", "end_before_start", "key")
TRIP_COLUMNS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "end_ts")


def start_conflicts(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Incoming rows whose start lies in ``[start, end]`` of a stored row of
    the same key (boundaries included).  Rows with a null key or start never
    conflict."""
    if (*keys, start, end) == (*KEY, "end_ts"):
        stored = stored_near(stored, incoming)
    covered = with_covered(incoming, stored, keys, start, end, bucket_seconds=bucket_seconds)
    return covered.where("_covered").drop("_covered")


def batch_self_conflicts(
    incoming: DataFrame,
    order: str = "arrival",
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Incoming rows starting inside an earlier-arriving incoming row of the
    same key: ``arrival``, key, start, ``first_conflict`` (smallest such
    earlier arrival) and ``conflicts`` (how many)."""
    a = incoming.where(~any_null([*keys, start])).select(order, *keys, start)
    b = incoming.select(order, *keys, start, end)
    pairs = point_in_interval_join(
        a, b, keys, start, start, end, "inner", lower_inclusive=True,
        extra=F.col(f"i.{order}") < F.col(f"p.{order}"), bucket_seconds=bucket_seconds,
    )
    return pairs.groupBy(
        F.col(f"p.{order}").alias(order), *[F.col(f"p.{k}").alias(k) for k in keys], F.col(f"p.{start}").alias(start)
    ).agg(F.min(F.col(f"i.{order}")).alias("first_conflict"), F.count(F.lit(1)).alias("conflicts"))


def _flags(incoming: DataFrame, order: str, sets: dict[str, DataFrame]) -> DataFrame:
    """Incoming rows with one boolean column per named set of ``order``
    values.  The sets are unioned and reduced to one row per ``order`` value
    before a single join back."""
    tagged = None
    for name, ids in sets.items():
        part = ids.select(F.col(order), F.lit(name).alias("_flag"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_row = tagged.groupBy(order).agg(
        *[F.max((F.col("_flag") == name).cast("int")).alias(name) for name in sets]
    )
    joined = incoming.join(per_row, order, "left")
    return joined.select(
        *incoming.columns, *[F.coalesce(F.col(n) == 1, F.lit(False)).alias(n) for n in sets]
    )


def first_reason(overlap: Column, key: Column) -> Column:
    """The first violated rule, or null, given the overlap and key tests."""
    return (
        F.when(overlap, F.lit("overlap"))
        .when(any_null(), F.lit("null"))
        .when(ends_before_start(), F.lit("end_before_start"))
        .when(key, F.lit("key"))
    )


def judge_batch(
    incoming: DataFrame,
    stored: DataFrame,
    order: str = "arrival",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Each incoming row of one multi-row insert with ``reason``, its first
    violation (null when clean): ``overlap`` if its start lies inside a
    stored trip or an earlier-arriving incoming row of the same user."""
    stored = stored_near(stored, incoming)
    stored_hit = with_covered(incoming.select(order, *KEY), stored, bucket_seconds=bucket_seconds).where("_covered")
    # Whether there is a conflict is enough here, so a row's first match ends its search.
    self_hit = point_in_interval_join(
        incoming.where(~any_null(KEY)).select(order, *KEY), incoming.select(order, *KEY, "end_ts"), how="left_semi",
        extra=F.col(f"i.{order}") < F.col(f"p.{order}"), bucket_seconds=bucket_seconds,
    )
    key_hit = key_violations(incoming, stored, order)
    flagged = _flags(incoming, order, {"_stored_hit": stored_hit, "_self_hit": self_hit, "_key_hit": key_hit})
    keyed = ~any_null(KEY)
    overlap = keyed & (F.col("_stored_hit") | F.col("_self_hit"))
    return flagged.withColumn("reason", first_reason(overlap, F.col("_key_hit"))).drop(
        "_stored_hit", "_self_hit", "_key_hit"
    )


def reason_counts(judged: DataFrame) -> DataFrame:
    """One row: per reason, the number of rows whose first violation it is."""
    return judged.agg(
        *[F.count_if(F.col("reason") == r).alias(f"{r}_rows") for r in REASONS],
        F.count(F.lit(1)).alias("_rows"),
    )


def admit_rows(
    incoming: DataFrame,
    stored: DataFrame,
    order: str = "arrival",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Judge incoming rows one at a time in ``order``, against the stored
    rows and the rows accepted before them: ``order``, ``accepted`` and
    ``reason`` (null when accepted)."""
    judged = judge_rows(incoming, stored, order, bucket_seconds)
    return judged.select(order, F.col("reason").isNull().alias("accepted"), "reason")


def refused_by(
    incoming: DataFrame,
    stored: DataFrame,
    order: str = "arrival",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """The trip that blocks each incoming row which ``admit_rows`` refuses for
    an overlap, and whether the row is a mere copy of it."""
    judged = judge_rows(incoming, stored, order, bucket_seconds).where("reason = 'overlap'").drop("reason")
    return incoming.select(order, *KEY).join(judged, order)
