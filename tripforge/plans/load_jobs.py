"""Loading export files, one after another, into lasting tables."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import validate
from tripforge.operators.admission import instant_literal, start_bounds, stored_near
from tripforge.operators.intervals import with_covered
from tripforge.plans import trips
from tripforge.session import run_dir
from tripforge.sources import sinks
from tripforge.sources.export_csv import parse_export_lines, read_trips_csv
from tripforge.sources.tables import read_table
from tripforge.sources.trip_table import LOAD, TripTable

#: Files that are cleaned at the same time.
AHEAD = 6


def clean_month_file(spark: SparkSession, path: str, report_path: str) -> DataFrame:
    """The clean trips of one month's file.  Its invalid rows are written to
    ``report_path`` with the first rule they fail, or ``fields`` where a row
    does not have nine fields."""
    rows = read_trips_csv(spark, path, multi_line=True)
    parsed = sinks.stage(validate.parsed_export(rows, malformed=F.col("_corrupt_record").isNotNull()))
    valid, invalid = validate.split_parsed(parsed)
    sinks.write_table(invalid, report_path, "overwrite")
    return sinks.materialize(trips.clean_typed_trips(valid))


def append_month(clean: DataFrame, table: TripTable, load: int, report_path: str) -> DataFrame:
    """Append a month's clean trips to the table; returns all of them with
    ``_covered``, whether one was refused.

    Clean trips of one user neither overlap nor touch, so a trip is refused
    exactly when it starts inside a trip that earlier loads left in the table;
    refused trips are written to ``report_path``.  Each clean trip has a user and
    a start, so once their bounds are known the test reads them only once more.
    """
    bounds = start_bounds(clean)
    last_start = None if bounds.high is None else instant_literal(bounds.high)
    judged = sinks.materialize(with_covered(clean, stored_near(table.read(before=load), clean, bounds), last_start=last_start))
    table.write(judged.where("not _covered"), load)
    sinks.write_table(judged.where("_covered").drop("_covered"), report_path, "overwrite")
    return judged


def load_month_files(paths: Sequence[str], table: TripTable, report_dir: str, first_load: int = 1) -> None:
    """Load export files in the given order, each judged against all that
    earlier ones left in the table.

    Cleaning needs only the file itself, so the next files are cleaned while
    earlier ones are appended.  Under ``report_dir`` each load leaves its
    ``invalid/`` rows and ``refused/`` trips.  A load that is repeated under its
    own number replaces what it wrote; loaded again under a later one, a file
    adds nothing, for its trips then start inside themselves.
    """
    loads = range(first_load, first_load + len(paths))

    def clean(path: str, load: int) -> DataFrame:
        return clean_month_file(table.spark, path, f"{report_dir}/invalid/{LOAD}={load}")

    with ThreadPoolExecutor(AHEAD) as pool:
        for load, trips_of_month in zip(loads, pool.map(clean, paths, loads), strict=True):
            append_month(trips_of_month, table, load, f"{report_dir}/refused/{LOAD}={load}")


def loaded_trips(table: TripTable) -> DataFrame:
    """The whole table with the load that each trip came with."""
    return table.read().select(*trips.FINAL_COLUMNS, F.col(LOAD).alias("load_no"))


def load_files_strict(lines: DataFrame, table_path: str) -> DataFrame:
    """Load export files, given as their lines, into the raw import table at
    ``table_path``, each whole or not at all.

    A file with one row that does not type adds nothing and stops no other
    file.  Returns one row per file: ``loaded``, ``rows_loaded``, ``bad_rows``,
    and for a refused file the first bad line and its ``problem``.  Exactly the
    rows that were judged are written.
    """
    parsed = parse_export_lines(lines).withColumn("problem", validate.typing_problem(F.col("malformed")))
    rows = sinks.materialize(parsed.select("file_name", "line_no", *validate.EXPORT_COLUMNS, "problem"))
    bad = F.col("problem").isNotNull()
    judged = rows.groupBy("file_name").agg(F.count("*").alias("n"), F.count_if(bad).alias("bad"), F.min(F.when(bad, F.struct("line_no", "problem"))).alias("first"))
    # A file that holds only its header has no rows and is loaded.
    files = lines.select("file_name").distinct().join(judged, "file_name", "left").na.fill(0, ["n", "bad"])
    report = sinks.materialize(
        files.select(
            "file_name",
            (F.col("bad") == 0).alias("loaded"),
            F.when(F.col("bad") == 0, F.col("n")).otherwise(0).alias("rows_loaded"),
            F.col("bad").alias("bad_rows"),
            F.col("first.line_no").alias("first_bad_line"),
            F.col("first.problem").alias("problem"),
        )
    )
    good = rows.join(report.where("loaded").select("file_name"), "file_name", "left_semi")
    sinks.write_table(validate.type_export_rows(good).drop("bad"), table_path, "append")
    return report


def load_export_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which export files load into a new import table, and what is wrong with
    the others."""
    return load_files_strict(read_table(spark, data_dir, "export_lines"), f"{run_dir(spark, 'load_export_files_strict')}/import")
