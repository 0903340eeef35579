"""Reports over the trip tables, and rows at the limits of the parsers.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tripforge.functions import columns
from tripforge.operators import intervals, validate
from tripforge.plans import interval_jobs
from tripforge.sources import export_csv
from tripforge.streaming import jobs


def test_station_flows(spark, data_root):
    path = f"{data_root}/sf0.001"
    want = Counter((r["start_ts"].strftime("%Y%m"), r["origin_id"], r["dest_id"]) for r in spark.read.parquet(f"{path}/stored_trips.parquet").collect())
    assert {tuple(r)[:3]: r["trips"] for r in interval_jobs.station_flows_per_month(spark, path).collect()} == want


def test_peak_open_trips(spark):
    rng, day = random.Random(1), dt.datetime(2024, 1, 1)
    trips = [(u, day + dt.timedelta(minutes=(a := rng.randint(0, 6000))), day + dt.timedelta(minutes=a + rng.choice([0, 5, 60, 3000]))) for u in range(6) for _ in range(60)]
    by_user = defaultdict(list)
    for u, a, b in trips:
        by_user[u].append((a, b))
    want = {}
    for u, own in by_user.items():
        count = {t: sum(a <= t <= b for a, b in own) for t, _ in own}
        peak = max(count.values())
        want[u] = (len(own), peak, min(t for t, n in count.items() if n == peak))
    table = spark.createDataFrame(trips, "user_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert {r[0]: tuple(r)[1:] for r in intervals.peak_open(table).collect()} == want


def test_equal_starts_share_an_island(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(7, day + dt.timedelta(minutes=15 * (i % 90)), day + dt.timedelta(minutes=15 * (i % 90) + i % 14), i) for i in range(600)]
    table = spark.createDataFrame(rows, "user_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, arrival long")
    labelled = intervals.with_islands(table.repartition(5), island="island")
    assert labelled.where("island != start_ts").count() == 0


def test_only_a_quote_that_opens_a_field_quotes_it(spark):
    lines = ['1;BAR 5" NORTE;2', 'a;"b; c";d', ";;", "", '"x";"y"', 'a;"open;b', '"a "b"; c";d']
    want = [["1", 'BAR 5" NORTE', "2"], ["a", "b; c", "d"], [None, None, None], [None], ["x", "y"], ["a", '"open', "b"], ['a "b"; c', "d"]]
    want[-1] = ['a "b', ' c"', "d"]
    table = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    assert [r[0] for r in table.orderBy("i").select(export_csv.split_fields(F.col("line"))).collect()] == want


def test_interval_of_a_very_long_duration(spark):
    texts = ["999999999H", "-5H", "0H 1MIN 1SEG", "9999999999999H"]
    seconds = columns.parse_duration_seconds("t")
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(columns.seconds_to_interval(seconds).cast("string")).collect()
    assert "41666666 15" in got[0][0]
    assert got[1][0] is not None and "00:01:01" in got[2][0] and got[3][0] is None


def test_stream_may_begin_with_a_batch_without_valid_rows(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in validate.EXPORT_COLUMNS)
    good = ("202401", "12", "03/01/2024 07:05", "5", "A", "7", "B", "0H 8MIN 34SEG", "01/02/2024")
    source = str(tmp_path / "in")
    for row in ((None,) * 9, good):
        spark.createDataFrame([row], schema).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        jobs.start_clean_trips(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert jobs.clean_trips_result(spark, str(tmp_path / "out")).count() == 1
