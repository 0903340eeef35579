"""Jobs over typed trips awaiting merge (``trip_log``) and the stored final
table (``stored_trips``): overlap analysis, merges and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripforge.functions.columns import epoch_seconds
from tripforge.operators import constraints, intervals, merge
from tripforge.plans.trips import DEFAULT_AS_OF
from tripforge.session import run_dir
from tripforge.sources import sinks
from tripforge.sources.tables import read_table

LOG = "trip_log"
STORED = "stored_trips"
FINAL_COLUMNS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "end_ts")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED)


# Overlaps -------------------------------------------------------------------


def overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.overlap_pairs(_log(spark, data_dir))


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.start_counts(_log(spark, data_dir))


def extended_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.with_extended_end(_log(spark, data_dir).select("user_id", "start_ts", "end_ts"))


def first_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _log(spark, data_dir).select("user_id", "start_ts", "end_ts", "dest_id")
    return intervals.first_member(trips, carry=("dest_id",)).select(
        "user_id", "start_ts", "end_ts", "next_start", "next_end", "next_dest_id"
    )


def drop_covered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_log rows not starting in ``(start, end]`` of a stored trip."""
    covered = intervals.with_covered(_log(spark, data_dir), _stored(spark, data_dir), lower_inclusive=False)
    return covered.where("not _covered").drop("_covered")


def stored_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.overlap_pairs(_stored(spark, data_dir))


def final_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.audit(_stored(spark, data_dir))


# Islands --------------------------------------------------------------------


def _islands(trips: DataFrame) -> DataFrame:
    """One row per island: user, earliest start, latest end, trip count and
    span in whole seconds."""
    isl = intervals.with_islands(trips.select("user_id", "start_ts", "end_ts"), island="_island")
    agg = isl.groupBy("user_id", "_island").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("trips")
    )
    return agg.select(
        "user_id",
        "start_ts",
        "end_ts",
        "trips",
        (epoch_seconds("end_ts") - epoch_seconds("start_ts")).alias("span_seconds"),
    )


def overlap_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _islands(_log(spark, data_dir))


# Number of islands reported by ``largest_islands``.
TOP_ISLANDS = 100


def largest_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The islands with the most trips.  A top-k: each task keeps its best
    ``TOP_ISLANDS`` islands before the final ranking."""
    isl = _islands(_log(spark, data_dir))
    top = isl.orderBy(F.desc("trips"), F.asc("user_id"), F.asc("start_ts")).limit(TOP_ISLANDS)
    rank = F.row_number().over(W.orderBy(F.desc("trips"), F.asc("user_id"), F.asc("start_ts")))
    return top.select(rank.cast("int").alias("island_rank"), "user_id", "start_ts", "end_ts", "trips")


def island_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _islands(_log(spark, data_dir)).groupBy("trips").agg(F.count(F.lit(1)).alias("islands"))


def busy_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _islands(_log(spark, data_dir))
        .groupBy("user_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("span_seconds").alias("busy_seconds"),
            F.count(F.lit(1)).alias("islands"),
        )
        .select("user_id", F.col("trips").cast("long"), F.col("busy_seconds").cast("long"), "islands")
    )


# Merges ---------------------------------------------------------------------


def merge_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_transitive(_log(spark, data_dir))


def merge_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_anchored(_log(spark, data_dir))


def anchored_merge_large_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchored merge of a table whose overlaps chain over many days, with
    the number of trips that each trip absorbed."""
    return merge.merge_anchored(read_table(spark, data_dir, "dense_trips"), count_col="absorbed")


def merge_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_pairwise(_log(spark, data_dir), as_of=DEFAULT_AS_OF)


def _merged(log: DataFrame) -> dict[str, DataFrame]:
    trips = log.select("user_id", "start_ts", "end_ts", "period", "origin_id", "dest_id")
    return {
        "anchored": merge.merge_anchored(trips),
        "pairwise": merge.merge_pairwise(trips, as_of=DEFAULT_AS_OF),
        "transitive": merge.merge_transitive(trips, last_cols=("dest_id",)),
    }


def merge_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, rows before and after each merge.  The four per-user counts
    are stacked and pivoted in one aggregate (no joins)."""
    log = _log(spark, data_dir)
    stacked = log.select("user_id", F.lit("trips").alias("method"))
    for name, df in _merged(log).items():
        stacked = stacked.unionByName(df.select("user_id", F.lit(name).alias("method")))
    methods = ["trips", "anchored", "pairwise", "transitive"]
    return (
        stacked.groupBy("user_id")
        .pivot("method", methods)
        .agg(F.count(F.lit(1)))
        .select("user_id", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in methods])
    )


def merge_guard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merge, how many of its output trips start inside another of
    its output trips of the same user."""
    parts = []
    for name, df in _merged(_log(spark, data_dir)).items():
        refused = constraints.start_overlaps(df)
        totals = df.agg(F.count(F.lit(1)).alias("trips"))
        counts = refused.agg(F.count(F.lit(1)).alias("refused"))
        parts.append(
            totals.unionByName(counts, allowMissingColumns=True)
            .agg(F.max("trips").alias("trips"), F.max("refused").alias("refused"))
            .select(F.lit(name).alias("method"), F.col("trips").cast("long"), F.col("refused").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_stored_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored table's overlapping trips and write the repaired
    table as one new version (one write job, readable only once complete)."""
    repaired = merge.merge_transitive(_stored(spark, data_dir), last_cols=("dest_id",), count_col="merged")
    path = f"{run_dir(spark, 'repair_stored_overlaps')}/final"
    sinks.write_table(repaired, path)
    return spark.read.parquet(path)


def publish_final_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check trip_log against the final table's rules, then write it as a new
    final table; nothing is written when a rule is broken."""
    rows = _log(spark, data_dir).select(*FINAL_COLUMNS)
    return sinks.publish(rows, f"{run_dir(spark, 'publish_final_trips')}/final")


# Reports ----------------------------------------------------------------------


def peak_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user the most trips under way at once: shared accounts have many,
    and a person's account with many has faulty records."""
    return intervals.peak_open(_log(spark, data_dir))


def station_flows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per pair of stations and month of their start, to plan
    where bikes are needed.  Counted before the shuffle, so a busy station
    costs no more than a quiet one."""
    month = F.date_format("start_ts", "yyyyMM").alias("month")
    return _stored(spark, data_dir).groupBy(month, "origin_id", "dest_id").agg(F.count("*").alias("trips"))
