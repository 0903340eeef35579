"""Jobs over the raw trip export (``trip_export``) and its files
(``export_lines``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that must leave tables behind (quarantine, staging, the
final trip table, monitoring reports) write them under a fresh run folder
in the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import columns as C
from tripforge.operators import dedup, profile, validate
from tripforge.plans import trips
from tripforge.session import run_dir
from tripforge.sources import sinks
from tripforge.sources.export_csv import export_file_report as file_report
from tripforge.sources.export_csv import parse_export_lines
from tripforge.sources.tables import read_table

EXPORT = "trip_export"
LINES = "export_lines"
KEY = trips.TRIP_KEY


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.export_trips(_raw(spark, data_dir))


# Row filters and typing -----------------------------------------------------


def type_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids as integers, creation date as a timestamp, ``bad`` when a present
    field does not type."""
    return validate.type_export_rows(_raw(spark, data_dir))


def type_export_rows_strict(raw: DataFrame) -> DataFrame:
    """Strict typing: raise if any row is bad, else the typed rows."""
    typed = validate.type_export_rows(raw)
    bad = typed.where("bad").limit(5).collect()
    if bad:
        raise trips.StagingError(f"rows whose fields do not type, for example: {bad}")
    return typed


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.drop_incomplete(_raw(spark, data_dir))


def duration_shape_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.filter_duration_shape(_raw(spark, data_dir), digits_only=False)


def duration_shape_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.filter_duration_shape(_raw(spark, data_dir), digits_only=True)


def normalize_duration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.withColumn("duration_text", C.normalize_duration_units("duration_text"))


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(
        "duration_text", C.parse_duration_seconds("duration_text").alias("duration_seconds")
    )


def parse_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("start_text", C.parse_day_first("start_text").alias("start_ts"))


def trip_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir).select("user_id", "start_ts", "duration_seconds", "end_ts")


def export_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.to_final(_valid(spark, data_dir))


# Validation ---------------------------------------------------------------


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validation_report(_raw(spark, data_dir))


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.rejected_rows(_raw(spark, data_dir))


def period_start_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _valid(spark, data_dir).withColumn("start_period", C.year_month("start_ts"))
    return v.where(~F.col("period").eqNullSafe(F.col("start_period"))).select(
        "period", "user_id", "start_ts", "start_period"
    )


# Keys and duplicates --------------------------------------------------------

_TRIP_COLS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "duration_seconds")


def unique_key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.unique_key_rows(_valid(spark, data_dir).select(*_TRIP_COLS), KEY)


def duplicate_key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_key_rows(_valid(spark, data_dir).select(*_TRIP_COLS), KEY)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_keys(_valid(spark, data_dir), KEY)


def distinct_trip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.key_counts(_valid(spark, data_dir), ["user_id"], "valid_rows")


def second_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.nth_per_key(_valid(spark, data_dir).select(*_TRIP_COLS), KEY, trips.DURATION_ORDER, 2)


def resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.resolve_trip_duplicates(_valid(spark, data_dir)).select(*_TRIP_COLS, "end_ts")


def _text_order_resolution(raw: DataFrame) -> DataFrame:
    rows = trips.export_trips(raw, keep=("duration_text",))
    return trips.resolve_trip_duplicates(rows, trips.TEXT_ORDER)


def resolve_duplicates_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_order_resolution(_raw(spark, data_dir)).select(
        "period", "user_id", "start_ts", "origin_id", "dest_id", "duration_text", "duration_seconds", "end_ts"
    )


def order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys whose second row by parsed duration and by duration
    text differ in length.  The two resolutions and the key counts are each
    one row per key and partitioned by key, so they join without another
    shuffle."""
    raw = _raw(spark, data_dir)
    valid = trips.export_trips(raw)
    counts = dedup.duplicate_keys(valid, KEY)
    by_duration = trips.resolve_trip_duplicates(valid).select(*KEY, F.col("duration_seconds").alias("by_duration"))
    by_text = _text_order_resolution(raw).select(*KEY, F.col("duration_seconds").alias("by_text"))
    joined = counts.join(by_duration, list(KEY)).join(by_text, list(KEY))
    return joined.where(F.col("by_duration") != F.col("by_text")).select(
        *KEY, "by_duration", "by_text", "row_count"
    )


def start_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spellings per (user, parsed start).  The distinct count is
    planned as a two-level aggregate (spellings first), so a key with many
    rows is pre-aggregated."""
    valid = trips.export_trips(_raw(spark, data_dir), keep=("start_text",))
    agg = valid.groupBy(*KEY).agg(
        F.count_distinct("start_text").alias("spellings"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.where(F.col("spellings") >= 2)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.exact_duplicates(_raw(spark, data_dir).select(*validate.EXPORT_COLUMNS))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.station_name_variants(_raw(spark, data_dir))


# Sketches -------------------------------------------------------------------


def approx_distinct_users_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _valid(spark, data_dir).withColumn("start_period", C.year_month("start_ts"))
    return profile.approx_distinct_per_group(v, "start_period", "user_id", "users")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = trips.resolve_trip_duplicates(_valid(spark, data_dir)).withColumn(
        "start_period", C.year_month("start_ts")
    )
    return profile.approx_quantiles_per_group(
        resolved, "start_period", "duration_seconds", {"p50": 0.5, "p90": 0.9}, count_col="trips"
    )


# Share above which a user is reported as hot; between the must-report share
# (1%) and the must-not-report share (0.9%).
HOT_USER_SHARE = 0.0095


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.heavy_keys(_valid(spark, data_dir), "user_id", HOT_USER_SHARE)


# Pipelines ------------------------------------------------------------------


def import_clean_trips(raw: DataFrame, out_dir: str, provenance: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw export rows into a final trip table under ``out_dir``:
    ``rejected/`` holds invalid rows with their first failing rule (and
    ``provenance`` columns), ``final/`` the clean trips, checked after the
    write.  Returns the written final table."""
    spark = raw.sparkSession
    valid, rejected = validate.split_parsed(sinks.stage(validate.parsed_export(raw, provenance)))
    sinks.write_table(rejected, f"{out_dir}/rejected")
    sinks.write_table(trips.clean_typed_trips(valid), f"{out_dir}/final")
    return sinks.verify_written(spark, f"{out_dir}/final")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the export's clean, non-overlapping trips, written as the
    final trip table (invalid rows quarantined with their rule)."""
    return import_clean_trips(_raw(spark, data_dir), run_dir(spark, "clean_trips"))


def trace_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid export row with its fate and the clean trip it ended in."""
    return trips.trace_trips(_raw(spark, data_dir))


def clean_trips_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips_literal(_raw(spark, data_dir))


def clean_trips_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(_raw(spark, data_dir), "anchored")


def clean_trips_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(_raw(spark, data_dir), "pairwise", trips.DEFAULT_AS_OF)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows in lenient mode (rows that do not type are dropped),
    written as the staging table."""
    staged = trips.stage_trips(_raw(spark, data_dir), strict=False)
    path = f"{run_dir(spark, 'stage_trips')}/staged"
    sinks.write_table(staged, path)
    return spark.read.parquet(path)


# Export files ---------------------------------------------------------------


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_lines(read_table(spark, data_dir, LINES))


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file ingestion summary, appended to the monitoring folder of this
    load."""
    report = file_report(read_table(spark, data_dir, LINES))
    path = f"{run_dir(spark, 'export_file_report')}/report"
    sinks.write_table(report.withColumn("loaded_at", F.current_timestamp()), path, mode="append")
    return spark.read.parquet(path).drop("loaded_at")


def import_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole import from the export files: malformed lines are reported with
    file and line, well-formed rows are cleaned into the final table."""
    out = run_dir(spark, "import_export_files")
    parsed = parse_export_lines(read_table(spark, data_dir, LINES))
    sinks.write_table(
        parsed.where("malformed").select("file_name", "line_no", "n_fields"), f"{out}/malformed"
    )
    rows = parsed.where(~F.col("malformed")).drop("n_fields", "malformed")
    return import_clean_trips(rows, out, provenance=("file_name", "line_no"))
