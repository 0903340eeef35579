"""Jobs that guard appends of incoming trips (``trip_arrivals``) to the
stored final table (``stored_trips``).

The stored table is read from its folder and never rewritten: appended rows
go to an append folder beside it (one sub-folder per load), and the table
is the union of both.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from tripforge.operators import constraints, guard, intervals
from tripforge.operators.admission import stored_near
from tripforge.operators.constraints import KEY, any_null
from tripforge.plans import export_jobs, load_jobs, trips
from tripforge.session import run_dir
from tripforge.sources import sinks
from tripforge.sources.tables import read_table
from tripforge.sources.trip_table import TripTable

ARRIVALS = "trip_arrivals"
STORED = "stored_trips"
TRIP_COLUMNS = guard.TRIP_COLUMNS


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARRIVALS)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED).select(*TRIP_COLUMNS)


def start_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard.start_conflicts(_arrivals(spark, data_dir), _stored(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.null_violations(_arrivals(spark, data_dir))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.order_violations(_arrivals(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = _arrivals(spark, data_dir)
    return constraints.key_violations(arrivals, stored_near(_stored(spark, data_dir), arrivals))


def batch_self_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard.batch_self_conflicts(_arrivals(spark, data_dir))


def admit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard.admit_rows(_arrivals(spark, data_dir), _stored(spark, data_dir))


def explain_refused_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival that the guard refuses for an overlap, with the trip that
    blocks it."""
    return guard.refused_by(_arrivals(spark, data_dir), _stored(spark, data_dir))


def guarded_append_batch(incoming: DataFrame, stored: DataFrame, append_path: str) -> DataFrame:
    """Append ``incoming`` to the table at ``append_path`` only if no row
    violates the guard or the table rules.  The batch is materialised first,
    so the rows judged are exactly the rows written.  Returns one summary
    row: written, rows_written and the count per first violation."""
    batch = sinks.materialize(incoming)
    judged = guard.judge_batch(batch, stored)
    counts = guard.reason_counts(judged).first()
    clean = all(counts[f"{r}_rows"] == 0 for r in guard.REASONS)
    if clean:
        sinks.write_table(batch.select(*TRIP_COLUMNS), append_path, mode="append")
    schema = "written boolean, rows_written bigint, overlap_rows bigint, null_rows bigint, end_before_start_rows bigint, key_rows bigint"
    row = (clean, counts["_rows"] if clean else 0, *[counts[f"{r}_rows"] for r in guard.REASONS])
    return incoming.sparkSession.createDataFrame([row], schema)


def load_into_table(incoming: DataFrame, table_path: str) -> DataFrame:
    """Append ``incoming`` to the final table at ``table_path``, judged against
    all that earlier loads left there; a refused batch leaves it unchanged."""
    return guarded_append_batch(incoming, incoming.sparkSession.read.parquet(table_path), table_path)


def guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all arrivals as one batch into a table started from the stored trips."""
    table = f"{run_dir(spark, 'guarded_append')}/final"
    sinks.write_table(_stored(spark, data_dir), table)
    return load_into_table(_arrivals(spark, data_dir), table)


# Daily loads ------------------------------------------------------------------

DAY_FOLD_SCHEMA = StructType([StructField("load_date", DateType()), StructField("written", BooleanType())])


def _fold_days(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the days in order: a day is written when it has no violation of
    its own and does not conflict with any day written before it."""
    pdf = pdf.sort_values("load_date")
    written: set = set()
    out = []
    for day, candidate, earlier in zip(pdf["load_date"], pdf["candidate"], pdf["conflicts_with"]):
        ok = bool(candidate) and not any(d in written for d in (earlier if earlier is not None else []))
        if ok:
            written.add(day)
        out.append((day, ok))
    return pd.DataFrame(out, columns=["load_date", "written"])


def daily_batches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Judge incoming rows as one guarded batch per day of ``received_at``,
    applied in date order, each against the stored rows plus the batches
    written before it.  Returns every incoming row with ``load_date``,
    ``written`` (its day's fate) and ``reason`` (its first violation in the
    state its day met).

    A day's own violations (against the stored rows and within the day) do
    not depend on other days; a day without them is refused only if one of
    its rows conflicts with a row of an earlier *written* day.  So the
    row-level work is three set-based passes, and only a per-day summary (one
    row per calendar day with the earlier days it conflicts with) is folded
    in date order, in one small task.
    """
    rows = incoming.withColumn("load_date", F.to_date("received_at"))
    rows = sinks.materialize(rows)
    # Violations within a day and against the stored rows.
    stored_hit = guard.start_conflicts(rows.select("arrival", *KEY), stored)
    same_day = intervals.point_in_interval_join(
        rows.where(~any_null(KEY)).select("arrival", "load_date", *KEY),
        rows.select("arrival", "load_date", "user_id", "start_ts", "end_ts"),
        how="inner",
        extra=(F.col("i.arrival") < F.col("p.arrival")) & (F.col("i.load_date") == F.col("p.load_date")),
    ).select(F.col("p.arrival").alias("arrival"))
    day_keys = rows.where(~any_null(KEY)).groupBy("load_date", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    key_in_day = rows.join(day_keys.where("_n > 1"), ["load_date", *KEY], "left_semi")
    key_stored = rows.join(stored.where(~any_null(KEY)).select(*KEY).distinct(), list(KEY), "left_semi")
    # Conflicts with rows of earlier days (which matter only if those days
    # are written): containment of the start, or the same key.
    earlier_overlap = intervals.point_in_interval_join(
        rows.where(~any_null(KEY)).select("arrival", "load_date", *KEY),
        rows.select(F.col("load_date").alias("b_day"), "user_id", "start_ts", "end_ts"),
        how="inner",
        extra=F.col("i.b_day") < F.col("p.load_date"),
    ).select(F.col("p.arrival").alias("arrival"), F.col("p.load_date").alias("load_date"), F.col("i.b_day").alias("b_day"), F.lit("overlap").alias("kind"))
    # Keys are first reduced to their distinct days, so copies of one row
    # collapse before the day pairs of a key are formed.
    key_days = rows.where(~any_null(KEY)).select(*KEY, "load_date").distinct()
    earlier_key_days = (
        key_days.join(key_days.select(*KEY, F.col("load_date").alias("b_day")), list(KEY))
        .where(F.col("b_day") < F.col("load_date"))
        .select("load_date", "b_day")
    )
    day_edges_all = earlier_overlap.select("load_date", "b_day").unionByName(earlier_key_days).distinct()
    edges = earlier_overlap.select("arrival", "b_day").distinct()

    own = guard._flags(
        rows,
        "arrival",
        {"_stored_hit": stored_hit, "_same_day": same_day, "_key_day": key_in_day, "_key_stored": key_stored},
    )
    keyed = ~any_null(KEY)
    own_reason = guard.first_reason(keyed & (F.col("_stored_hit") | F.col("_same_day")), F.col("_key_day") | F.col("_key_stored"))
    own = own.withColumn("_own_reason", own_reason)
    days = own.groupBy("load_date").agg(F.count_if(F.col("_own_reason").isNotNull()).alias("_own_bad"))
    # One row per calendar day: bounded by the calendar, not by the data.
    day_edges = day_edges_all.groupBy("load_date").agg(F.collect_set("b_day").alias("conflicts_with"))
    summary = days.join(day_edges, "load_date", "left").select(
        "load_date", (F.col("_own_bad") == 0).alias("candidate"), "conflicts_with"
    )
    decided = summary.groupBy(F.lit(0).alias("_all")).applyInPandas(_fold_days, DAY_FOLD_SCHEMA)
    decided = sinks.materialize(decided)
    written_days = decided.where("written").select(F.col("load_date").alias("b_day"))
    overlap_hits = edges.join(written_days, "b_day", "left_semi").select("arrival")
    first_written = (
        key_days.join(written_days.select(F.col("b_day").alias("load_date")), "load_date", "left_semi")
        .groupBy(*KEY)
        .agg(F.min("load_date").alias("_first_written"))
    )
    key_hits = (
        rows.where(~any_null(KEY))
        .join(first_written, list(KEY))
        .where(F.col("_first_written") < F.col("load_date"))
        .select("arrival")
    )
    later = guard._flags(own, "arrival", {"_overlap_written": overlap_hits, "_key_written": key_hits})
    reason = guard.first_reason(
        keyed & (F.col("_stored_hit") | F.col("_same_day") | F.col("_overlap_written")),
        F.col("_key_day") | F.col("_key_stored") | F.col("_key_written"),
    )
    return later.join(decided, "load_date").select(*incoming.columns, "load_date", "written", reason.alias("reason"))


def daily_guarded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrival day: batch size, whether it was written, and the
    count of rows per first violation.  Written days are appended to the
    table's append folder, partitioned by load date."""
    judged = sinks.materialize(daily_batches(_arrivals(spark, data_dir), _stored(spark, data_dir)))
    out = run_dir(spark, "daily_guarded_loads")
    sinks.write_table(judged.where("written").select(*TRIP_COLUMNS, "load_date"), f"{out}/appended", "append", "load_date")
    return judged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.first("written").alias("written"),
        *[F.count_if(F.col("reason") == r).alias(f"{r}_rows") for r in guard.REASONS],
    )


# Monthly import -----------------------------------------------------------------


def import_month_into_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, then insert the clean trips into the stored table
    through the overlap guard.  Clean trips of one user never overlap or
    touch, so a clean trip is refused exactly when its start lies inside a
    stored trip of its user, and all others are appended."""
    out = run_dir(spark, "import_month_into_final")
    table = TripTable.create(_stored(spark, data_dir), f"{out}/final")
    clean = export_jobs.import_clean_trips(export_jobs._raw(spark, data_dir), f"{out}/clean")
    judged = load_jobs.append_month(clean, table, 1, f"{out}/refused")
    return judged.select(*trips.FINAL_COLUMNS, (~F.col("_covered")).alias("accepted"), F.when(F.col("_covered"), F.lit("overlap")).alias("reason"))
