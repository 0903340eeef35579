"""Sketches against exact answers, and the all-or-nothing guarded append.

The sketch jobs are checked on the sf0.01 tables against exact Spark
aggregates: distinct users within the sketch's error, quantiles within the
summary's rank error, and hot users exactly (the threshold lies between the
shares that must and must not be reported).  The guarded append runs on
small rows built here.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripforge.functions import columns as C
from tripforge.plans import export_jobs, guard_jobs, trips
from tripforge.sources.tables import read_table


def _dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_users(spark, data_root):
    d = _dir(data_root)
    got = {r.start_period: r.users for r in export_jobs.approx_distinct_users_per_period(spark, d).collect()}
    valid = trips.export_trips(read_table(spark, d, "trip_export"))
    exact = {
        r.p: r.n
        for r in valid.groupBy(C.year_month("start_ts").alias("p")).agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= max(2, 0.05 * n), (p, got[p], n)


def test_approx_duration_quantiles(spark, data_root):
    d = _dir(data_root)
    got = export_jobs.approx_duration_quantiles(spark, d)
    resolved = trips.resolve_trip_duplicates(trips.export_trips(read_table(spark, d, "trip_export")))
    per_row = resolved.select(C.year_month("start_ts").alias("start_period"), "duration_seconds").join(got, "start_period")
    ranks = per_row.groupBy("start_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("trips").alias("trips"),
        *[F.count_if(F.col("duration_seconds") < F.col(q)).alias(f"{q}_below") for q in ("p50", "p90")],
        *[F.count_if(F.col("duration_seconds") <= F.col(q)).alias(f"{q}_upto") for q in ("p50", "p90")],
    ).collect()
    assert len(ranks) == got.count()
    for r in ranks:
        assert r.trips == r.n
        # The rank of each reported value lies within 1% of its target.
        for q, target in (("p50", 0.5), ("p90", 0.9)):
            assert r[f"{q}_below"] / r.n <= target + 0.01 and r[f"{q}_upto"] / r.n >= target - 0.01, (r.start_period, q)


def test_approx_hot_users(spark, data_root):
    d = _dir(data_root)
    got = {r.user_id for r in export_jobs.approx_hot_users(spark, d).collect()}
    valid = trips.export_trips(read_table(spark, d, "trip_export"))
    total = valid.count()
    shares = {r.user_id: r.n / total for r in valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= got
    assert got <= {u for u, s in shares.items() if s > 0.009}
    assert 7 in got


BASE = datetime(2024, 5, 1, 9, 0, 0)
ARRIVAL_SCHEMA = "arrival bigint, period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"
STORED_SCHEMA = "period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"


def _stored(spark):
    rows = [("202405", u, BASE + timedelta(hours=h), 1, 2, BASE + timedelta(hours=h, minutes=30)) for u in (1, 2) for h in (0, 2, 4)]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_guarded_append_writes_a_clean_batch(spark, tmp_path):
    clean = [
        (1, "202405", 1, BASE + timedelta(hours=1), 3, 4, BASE + timedelta(hours=1, minutes=10)),
        # Starts before a stored trip and runs over it: the guard tests starts only.
        (2, "202405", 2, BASE + timedelta(hours=1, minutes=50), 3, 4, BASE + timedelta(hours=2, minutes=10)),
        (3, None, 3, BASE, 3, 4, BASE),
    ]
    path = str(tmp_path / "appended")
    summary = guard_jobs.guarded_append_batch(spark.createDataFrame(clean, ARRIVAL_SCHEMA), _stored(spark), path).first()
    assert summary.written and summary.rows_written == 3
    assert spark.read.parquet(path).count() == 3


def test_a_second_load_of_the_same_batch_is_refused(spark, tmp_path):
    table = str(tmp_path / "final")
    _stored(spark).select(*guard_jobs.TRIP_COLUMNS).write.parquet(table)
    batch = spark.createDataFrame([(1, "202405", 77, BASE, 1, 2, BASE + timedelta(minutes=5))], ARRIVAL_SCHEMA)
    before = spark.read.parquet(table).count()
    assert guard_jobs.load_into_table(batch, table).first()["written"]
    again = guard_jobs.load_into_table(batch, table).first()
    assert (again["written"], again["overlap_rows"]) == (False, 1)
    assert spark.read.parquet(table).count() == before + 1


def test_guarded_append_refuses_a_dirty_batch_whole(spark, tmp_path):
    dirty = [
        (1, "202405", 1, BASE + timedelta(hours=1), 3, 4, BASE + timedelta(hours=1, minutes=10)),
        # Starts inside a stored trip of its user (boundary included).
        (2, "202405", 2, BASE + timedelta(hours=2, minutes=30), 3, 4, BASE + timedelta(hours=3)),
        # Starts inside an earlier incoming row.
        (3, "202405", 1, BASE + timedelta(hours=1, minutes=5), 3, 4, BASE + timedelta(hours=1, minutes=6)),
        (4, "202405", 5, BASE, None, 4, BASE),
        (5, "202405", 6, BASE, 3, 4, BASE - timedelta(minutes=1)),
    ]
    path = str(tmp_path / "appended")
    summary = guard_jobs.guarded_append_batch(spark.createDataFrame(dirty, ARRIVAL_SCHEMA), _stored(spark), path).first()
    assert not summary.written and summary.rows_written == 0
    assert (summary.overlap_rows, summary.null_rows, summary.end_before_start_rows, summary.key_rows) == (2, 1, 1, 0)
    assert not os.path.exists(path)
