"""Structured Streaming jobs over arriving export rows and incoming trips.

Each ``start_*`` function takes a streaming DataFrame, an output folder and
a checkpoint folder, and returns the running ``StreamingQuery``.  Progress
(which input files were processed) lives in the checkpoint, so a stopped job
resumes where it left off.  Sinks written from ``foreachBatch`` write one
sub-folder per batch id in overwrite mode: a batch replayed after a failure
replaces its own earlier output instead of adding to it, so nothing is lost
or counted twice.  Readers of the results are the ``*_result`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripforge.operators import constraints, guard, validate
from tripforge.operators.constraints import KEY
from tripforge.operators.intervals import point_in_interval_join
from tripforge.plans import trips
from tripforge.sources import sinks
from tripforge.sources.trip_table import LOAD, TripTable

BATCH = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Export validation -----------------------------------------------------------


def start_export_validation(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Label arriving export rows with their first failing rule: rejected
    rows go to ``quarantine/``, valid rows to ``staging/``, and per-rule
    counts of each batch to ``counts/``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ruled = sinks.materialize(validate.with_export_rule(batch))
        ruled.where(F.col("rule") != validate.VALID).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/quarantine", batch_id)
        )
        ruled.where(F.col("rule") == validate.VALID).drop("rule").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/staging", batch_id)
        )
        validate.rule_counts(ruled).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/counts", batch_id))

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


def export_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running per-rule counts over every processed batch (all seven rules)."""
    counts = _read_or_empty(spark, f"{out_dir}/counts", "rule string, row_count bigint, batch_id int")
    rules = spark.createDataFrame([(r,) for r in (*validate.EXPORT_RULES, validate.VALID)], "rule string")
    totals = counts.groupBy("rule").agg(F.sum("row_count").alias("row_count"))
    return rules.join(totals, "rule", "left").select("rule", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


# Repeated keys -------------------------------------------------------------------


def start_duplicate_keys(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count valid export rows per (user, start) key with a stateful
    streaming aggregation; each batch's updated counts are written to
    ``updates/``.  No watermark: no row is dropped for lateness, and the
    state holds one count per key seen."""
    valid = trips.export_trips(stream)
    counts = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/updates", batch_id))

    return counts.writeStream.outputMode("update").foreachBatch(process).option(
        "checkpointLocation", checkpoint
    ).trigger(**(trigger or {"availableNow": True})).start()


def duplicate_keys_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Keys counted twice or more; counts only grow, so a key's latest count
    is its largest."""
    updates = _read_or_empty(
        spark, f"{out_dir}/updates", "user_id bigint, start_ts timestamp_ntz, row_count bigint, batch_id int"
    )
    latest = updates.groupBy(*KEY).agg(F.max("row_count").alias("row_count"))
    return latest.where(F.col("row_count") >= 2)


# Start conflicts --------------------------------------------------------------------


def start_start_conflicts(
    stream: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append arriving trips that start inside a stored trip of their user
    to the alert table ``alerts/``: a stream-static range semi join, written
    by the exactly-once file sink."""
    flagged = point_in_interval_join(stream, stored.select("user_id", "start_ts", "end_ts"), how="left_semi")
    return (
        flagged.writeStream.format("parquet")
        .option("path", f"{out_dir}/alerts")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_conflicts_result(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Every alert written so far; ``schema`` is the arriving rows' schema."""
    return _read_or_empty(spark, f"{out_dir}/alerts", schema)


# Standing insert guard -------------------------------------------------------------


def guarded_table(stored: DataFrame, path: str) -> TripTable:
    """The table that the guard keeps: it starts as ``stored`` and knows the
    arrival number of every trip accepted later."""
    start = stored.select(F.lit(None).cast("long").alias("arrival"), *guard.TRIP_COLUMNS)
    return TripTable.create(start, path)


def start_guard(stream: DataFrame, table: TripTable, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Admit arriving trips into the final table, one by one in arrival order.

    What earlier batches accepted is in the table itself, and of it a batch
    reads only its users' trips of its own months.  Accepted rows are appended
    as the load after the batch's number, rejected ones are recorded with
    their reason in ``rejected/``.  A replayed batch reads only earlier loads
    and replaces its own, so its earlier write cannot reject it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = sinks.materialize(batch)
        judged = guard.admit_rows(rows, table.read(before=batch_id + 1))
        judged = sinks.materialize(rows.select("arrival", *guard.TRIP_COLUMNS).join(judged, "arrival"))
        table.write(judged.where("accepted"), batch_id + 1)
        judged.where("not accepted").select("arrival", "reason").write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejected", batch_id))

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


def accepted_trips(table: TripTable) -> DataFrame:
    """The incoming trips that the guard let in so far."""
    return table.read().where(F.col(LOAD) > 0).select("arrival", *guard.TRIP_COLUMNS)


def audited_table(table: TripTable) -> DataFrame:
    """The whole table as it stands, each row with the first rule it breaks."""
    return constraints.with_broken_rule(table.read().select(*guard.TRIP_COLUMNS, "arrival"))


# Clean trip table ----------------------------------------------------------------------

# Number of user groups the clean trip table is partitioned into; a batch
# recomputes only the groups of the users it brings.
USER_GROUPS = 64

STAGED_COLUMNS = "period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, duration_seconds bigint, end_ts timestamp_ntz"


def _user_group(col: str = "user_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(USER_GROUPS)).cast("int")


def start_clean_trips(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the clean trip table current as export rows arrive.

    Valid rows of each batch are typed and staged (partitioned by user group),
    so that a row's text is parsed once however many batches follow; then the
    clean trips of every user group the batch touches are recomputed
    from all staged rows of those groups and replace those groups'
    partitions of ``trips/`` (dynamic partition overwrite).  A late row can
    change a key's second-row choice or join or split islands, and the
    recomputation reflects it; the table after the last batch equals the
    batch job over all rows, however the rows were split.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch's staging folder is its durable copy: it is written once
        # (replaced whole on a replay) and everything after reads it back.
        batch_dir = _batch_path(f"{out_dir}/staging", batch_id)
        valid = trips.export_trips(batch).withColumn("user_group", _user_group())
        valid.write.mode("overwrite").partitionBy("user_group").parquet(batch_dir)
        clean = trips.clean_typed_trips(_affected_rows(spark, out_dir, batch_id)).withColumn("user_group", _user_group())
        clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("user_group").parquet(
            f"{out_dir}/trips"
        )

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


def _affected_rows(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """All rows staged up to a batch in the user groups that the batch touches."""
    touched = _read_or_empty(spark, _batch_path(f"{out_dir}/staging", batch_id), "user_group int").select("user_group").distinct()
    all_staged = _read_or_empty(spark, f"{out_dir}/staging", f"{STAGED_COLUMNS}, {BATCH} int, user_group int").where(F.col(BATCH) <= batch_id)
    # At most one row per group, which Spark cannot tell from the size of the
    # batch's files: without the hint a large batch has all staged rows shuffled.
    return all_staged.join(F.broadcast(touched), "user_group", "left_semi").drop(BATCH, "user_group")


def clean_trips_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz, user_group int"
    return _read_or_empty(spark, f"{out_dir}/trips", schema).select(*trips.FINAL_COLUMNS)
