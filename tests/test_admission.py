"""The per-row guard on long chains and the trips that block others, against
a plain loop in arrival order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tripforge.operators import admission, guard, intervals
from tripforge.sources.trip_table import TripTable

BASE = datetime(2024, 3, 1)
STORED = "user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"
ARRIVALS = f"arrival bigint, period string, {STORED}"
HOUR = 3600


def judged(arrivals, stored):
    """Per arrival: reason, and start, end, arrival of the blocker and whether
    the row repeats it."""
    table = [(None, *t) for t in stored]
    out = {}
    for arrival, _, user, start, origin, dest, end in sorted(arrivals):
        blockers = [t for t in table if None not in (user, start, t[5]) and t[1] == user and t[2] <= start <= t[5]]
        if blockers:
            b = max(blockers, key=lambda t: t[2])
            out[arrival] = ("overlap", b[0], b[2], b[5], None not in (origin, dest, end) and b[2:] == (start, origin, dest, end))
            continue
        if None in (user, start, origin, dest, end):
            reason = "null"
        else:
            reason = "end_before_start" if end < start else "key" if any(t[1:3] == (user, start) for t in table) else None
        out[arrival] = (reason, None, None, None, None)
        if reason is None:
            table.append((arrival, user, start, origin, dest, end))
    return out


def found(spark, arrivals, stored, bucket_seconds=HOUR):
    rows = admission.judge_rows(spark.createDataFrame(arrivals, ARRIVALS), spark.createDataFrame(stored, STORED), bucket_seconds=bucket_seconds).collect()
    assert len(rows) == len(arrivals)
    return {r["arrival"]: (r["reason"], r["blocker_arrival"], r["blocker_start_ts"], r["blocker_end_ts"], r["copy"]) for r in rows}


@pytest.mark.parametrize("by", ["start", "latest", "chance"])
def test_chain_over_many_days(spark, by):
    # Each trip overlaps the next, so whether one is accepted can depend on
    # the very first; every 50th lasts so long that it jumps over hours.
    n = 600
    starts = [BASE + timedelta(minutes=20 * i) for i in range(n)]
    order = {"start": list(range(n)), "latest": list(range(n))[::-1], "chance": random.Random(1).sample(range(n), n)}[by]
    arrivals = [(order[i], None, 7, s, 1, 2, s + timedelta(minutes=30 if i % 50 else 400)) for i, s in enumerate(starts)]
    stored = [(7, BASE - timedelta(hours=5), 1, 2, BASE + timedelta(minutes=5)), (8, BASE, 1, 2, BASE + timedelta(days=900))]
    want = judged(arrivals, stored)
    assert found(spark, arrivals, stored) == want
    assert sum(w[0] is None for w in want.values()) > 100


def test_blockers_nulls_and_copies(spark):
    rng = random.Random(3)
    trips = []
    for _ in range(500):
        start = BASE + timedelta(minutes=rng.randint(0, 3000), microseconds=rng.choice([0, 1]))
        trips.append([rng.choice([7, 7, 7, 8, None]), start, rng.choice([1, 2, None, -1]), 2, start + timedelta(minutes=rng.choice([-5, 0, 1, 10, 600]))])
    stored = [(t[0] or 9, t[1], t[2] or 1, t[3], max(t[4], t[1])) for t in trips[:60]]
    stored = list({t[:2]: t for t in stored}.values()) + [(7, BASE, 1, 1, None), (7, BASE + timedelta(hours=1), 1, 1, BASE)]
    rows = trips[60:] + trips[200:260] + [list(t) for t in stored[:30]] + [[7, None, 1, 1, BASE], [7, BASE + timedelta(hours=1), 1, 1, BASE + timedelta(hours=1)], [7, BASE, 1, 1, None]]
    arrivals = [(i, "p", *t) for i, t in enumerate(rows)]
    want = judged(arrivals, stored)
    assert found(spark, arrivals, stored) == want
    assert {w[0] for w in want.values()} >= {None, "overlap", "null", "end_before_start"} and any(w[4] for w in want.values())
    blocked = guard.refused_by(spark.createDataFrame(arrivals, ARRIVALS), spark.createDataFrame(stored, STORED)).collect()
    assert {r["arrival"]: r["blocker_arrival"] for r in blocked} == {a: w[1] for a, w in want.items() if w[0] == "overlap"}


def test_nothing_arrives(spark):
    assert found(spark, [], [(7, BASE, 1, 1, BASE)]) == {}
    assert found(spark, [(1, None, None, BASE, 1, 1, BASE)], []) == {1: ("null", None, None, None, None)}


def test_small_batch_reads_few_partitions(spark, tmp_path):
    rows = [(u, BASE + timedelta(days=d, hours=u), 1, 2, BASE + timedelta(days=d, hours=u + 1)) for d in range(0, 360, 5) for u in range(20)]
    rows.append((3, BASE - timedelta(days=20), 1, 2, BASE + timedelta(days=100)))
    table = TripTable.create(spark.createDataFrame(rows, STORED), f"{tmp_path}/trips")
    batch = spark.createDataFrame([(1, "p", 3, BASE + timedelta(days=61, hours=3), 1, 2, BASE + timedelta(days=61, hours=4)), (2, "p", 5, BASE + timedelta(days=60, hours=5), 1, 2, None)], ARRIVALS)
    near = admission.stored_near(table.read(), batch)
    # April is read, and trips that run over the end of a month.
    assert {(r["user_id"], r["start_ts"]) for r in near.collect()} == {(3, BASE - timedelta(days=20)), (5, BASE + timedelta(days=60, hours=5))}
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(start_month" in scan and "GreaterThanOrEqual(end_ts" in scan
    assert {r["arrival"]: r["reason"] for r in guard.judge_batch(batch, table.read()).collect()} == {1: "overlap", 2: "overlap"}


def test_repeated_load_replaces_itself(spark, tmp_path):
    def trip(day):
        return spark.createDataFrame([(1, BASE + timedelta(days=day), 1, 2, BASE + timedelta(days=day))], STORED)

    table = TripTable.create(trip(0), f"{tmp_path}/trips")
    table.write(trip(1), 1)
    table.write(trip(40), 1)
    table.write(trip(2).limit(0), 2)
    assert sorted(r["start_ts"] for r in table.read().collect()) == [BASE, BASE + timedelta(days=40)]
    assert table.read(before=1).count() == 1


def test_counts_and_ends_over_many_days(spark):
    rng, rows = random.Random(6), {}
    for _ in range(700):
        start = BASE + timedelta(minutes=rng.randint(0, 9000))
        rows[rng.choice([7, 7, 8]), start] = start + timedelta(minutes=rng.choice([0, 5, 40, 200, 2000]), microseconds=rng.choice([0, 3]))
    want = {}
    for (user, start), end in rows.items():
        inside = [e for (u, s), e in rows.items() if u == user and start < s <= end]
        want[user, start] = (end, len(inside), max([end, *inside]))
    df = spark.createDataFrame([(*k, e) for k, e in rows.items()], "user_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz")
    counts = {(r[0], r[1]): (r["end_ts"], r["overlaps"]) for r in intervals.start_counts(df, bucket_seconds=HOUR).collect()}
    assert counts == {k: w[:2] for k, w in want.items()}
    ends = {(r[0], r[1]): (r["end_ts"], r["extended_end"]) for r in intervals.with_extended_end(df, bucket_seconds=HOUR).collect()}
    assert ends == {k: w[::2] for k, w in want.items()}
