"""Trip pipelines: raw export rows to clean trips.

``clean_trips`` is the flagship: validate, type, keep the second row of each
repeated (user, start) key, and merge each user's overlapping trips.  The
variants swap one step: ``clean_trips_literal`` and ``stage_trips`` keep the
export's textual key and do not merge; ``merge='anchored'`` or
``'pairwise'`` picks another merge.

Every step is a lazy DataFrame transform, so the whole pipeline is one plan
that Catalyst prunes and pipelines; the shuffles are the per-key pick and
the island scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions import columns as C
from tripforge.operators import dedup, intervals, merge
from tripforge.operators.validate import any_missing, valid_export_trips
from tripforge.sources import sinks

TRIP_KEY = ("user_id", "start_ts")
FINAL_COLUMNS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "end_ts")

# Parameter of the pairwise merge in the published comparisons.
DEFAULT_AS_OF = datetime(2025, 10, 1)


# Order among the rows of one repeated key (ascending, nulls last): parsed
# duration, then stations and period.
DURATION_ORDER = ("duration_seconds", "origin_id", "dest_id", "period")

# The same order with the duration compared as text, by code point.
TEXT_ORDER = ("duration_text", "origin_id", "dest_id", "period")


def export_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid export rows, typed; repeats kept."""
    return valid_export_trips(raw, keep)


def resolve_trip_duplicates(trips: DataFrame, order: Sequence[str] = DURATION_ORDER) -> DataFrame:
    """One trip per (user, start): the only row, or the second in ``order``."""
    return dedup.resolve_duplicates(trips, TRIP_KEY, order)


def merge_trips(trips: DataFrame, method: str = "transitive", as_of: datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Merge overlapping trips of each user with the named method."""
    if method == "transitive":
        # The longest valid duration is 99 hours, 99 minutes and 99 seconds.
        return merge.merge_transitive(trips, last_cols=("dest_id", "dest_name"), short=True)
    if method == "anchored":
        return merge.merge_anchored(trips)
    if method == "pairwise":
        return merge.merge_pairwise(trips, carry=("dest_id", "dest_name"), as_of=as_of)
    raise ValueError(f"unknown merge method {method!r}")


def to_final(trips: DataFrame) -> DataFrame:
    """Project to the final trip table's six columns."""
    return trips.select(*FINAL_COLUMNS)


def clean_trips(raw: DataFrame, method: str = "transitive", as_of: datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Raw export rows to each user's clean trips, one row per merged trip."""
    return clean_typed_trips(export_trips(raw), method, as_of)


def clean_typed_trips(rows: DataFrame, method: str = "transitive", as_of: datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Valid, typed export rows to each user's clean trips.

    The transitive merge reads the resolved trips once.  The others read them in
    more than one branch (the rows, and a per-bucket summary joined back to
    them), so there they are checkpointed first (in the shared checkpoint
    folder): without the cut each branch would scan and parse the export and
    shuffle the duplicate resolution again.
    """
    trips = to_final(resolve_trip_duplicates(rows))
    return merge_trips(trips if method == "transitive" else sinks.materialize(trips), method, as_of)


def trace_trips(raw: DataFrame) -> DataFrame:
    """What became of each valid export row in ``clean_trips``.

    ``fate`` is ``duplicate`` if another row of its (user, start) was kept,
    ``first`` if the row opens a clean trip and ``merged`` if it joins one that
    an earlier start opened.  ``trip_start_ts`` is the start of the clean trip
    that the key ended in, for duplicates too.

    Rows are numbered and checkpointed first, so that of rows equal in every
    column exactly one is the kept one.  A key with many rows meets a single
    kept row, which leaves its join to skew splitting.
    """
    columns = (*TRIP_KEY, "period", "origin_id", "dest_id", "duration_seconds", "end_ts")
    rows = sinks.materialize(export_trips(raw).select(*columns, F.monotonically_increasing_id().alias("_row")))
    kept = sinks.materialize(resolve_trip_duplicates(rows, (*DURATION_ORDER, "_row")))
    ends = intervals.with_islands(kept, island="trip_start_ts").select(*TRIP_KEY, F.col("_row").alias("_kept"), "trip_start_ts")
    fate = (
        F.when(F.col("_row") != F.col("_kept"), F.lit("duplicate"))
        .when(F.col("start_ts") == F.col("trip_start_ts"), F.lit("first"))
        .otherwise(F.lit("merged"))
    )
    return rows.join(ends, list(TRIP_KEY)).select(
        "period", *TRIP_KEY, "origin_id", "dest_id", "duration_seconds", fate.alias("fate"), "trip_start_ts"
    )


def literal_valid_rows(raw: DataFrame) -> DataFrame:
    """Rows passing the export's own checks: required fields present, ids
    integers, duration of the literal shape."""
    typed_ok = (
        C.parse_integer("user_id").isNotNull()
        & C.parse_int("origin_id").isNotNull()
        & C.parse_int("dest_id").isNotNull()
    )
    return raw.where(~any_missing() & typed_ok & C.duration_has_literal_shape("duration_text"))


def clean_trips_literal(raw: DataFrame) -> DataFrame:
    """The migration as the export's scripts wrote it: per textual key
    (user, start text), the second row by duration text; nothing merged."""
    rows = literal_valid_rows(raw).select(
        "period",
        C.parse_integer("user_id").alias("user_id"),
        "start_text",
        C.parse_int("origin_id").alias("origin_id"),
        "origin_name",
        C.parse_int("dest_id").alias("dest_id"),
        "dest_name",
        "duration_text",
        "created_at",
    )
    order = ("duration_text", "origin_id", "dest_id", "period", "origin_name", "dest_name", "created_at")
    return dedup.resolve_duplicates(rows, ("user_id", "start_text"), order)


class StagingError(ValueError):
    """Raised when strict staging finds rows whose fields do not type."""


def stage_trips(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The alternative migration: drop incomplete rows, type ids, creation
    date and duration (one to three signed ``H``/``MIN``/``SEG`` parts), then
    keep the second row of each textual (user, start) key; no shape filter
    and no merge.

    In strict mode a complete row with an untypable field raises
    ``StagingError`` (checked with one bounded job); in lenient mode such
    rows are dropped.
    """
    # Each text is matched once per row: a filter on generated columns stays
    # above the generator (see ``validate.with_export_fields``).
    fields = F.struct(
        C.parse_integer("user_id").alias("_user_id"),
        C.parse_int("origin_id").alias("_origin_id"),
        C.parse_int("dest_id").alias("_dest_id"),
        C.parse_duration_seconds("duration_text").alias("_seconds"),
        C.parse_day_month_year("created_at").alias("_created"),
    )
    typed = raw.where(~any_missing()).select("*", F.inline(F.array(fields))).select(
        "period",
        F.col("_user_id").alias("user_id"),
        "start_text",
        F.col("_origin_id").alias("origin_id"),
        "origin_name",
        F.col("_dest_id").alias("dest_id"),
        "dest_name",
        "_seconds",
        F.col("_created").alias("created_at"),
        C.fails_to_type("created_at", F.col("_created")).alias("_bad_date"),
    )
    bad = (
        F.col("user_id").isNull()
        | F.col("origin_id").isNull()
        | F.col("dest_id").isNull()
        | C.seconds_to_interval("_seconds").isNull()
        | F.col("_bad_date")
    )
    if strict:
        offenders = typed.where(bad).limit(5).collect()
        if offenders:
            raise StagingError(f"rows with untypable fields, for example: {offenders}")
    good = typed.where(~bad).select(
        "period",
        "user_id",
        "start_text",
        "origin_id",
        "origin_name",
        "dest_id",
        "dest_name",
        C.seconds_to_interval("_seconds").alias("duration"),
        "created_at",
    )
    order = ("duration", "origin_id", "dest_id", "period", "origin_name", "dest_name", "created_at")
    return dedup.resolve_duplicates(good, ("user_id", "start_text"), order)
