"""Operators against plain-Python versions of the same rules, on small
generated inputs.

The inputs are made up for these tests: a few users, one of them holding
most rows with heavily chained overlaps, nested and touching trips,
zero-length trips and trips spanning many buckets.  The operators run with a
one-hour bucket so that neighbours, runs and islands cross bucket edges
often.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripforge.operators import dedup, guard, intervals, merge

BASE = datetime(2024, 3, 1, 8, 0, 0)
HOUR = 3600
TRIP_SCHEMA = "period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"


def _trips(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        user = 7 if rng.random() < 0.6 else rng.randint(1, 6)
        start = BASE + timedelta(minutes=rng.randint(0, 60 * 24 * 3))
        if (user, start) in seen:
            continue
        seen.add((user, start))
        kind = rng.random()
        if kind < 0.1:
            length = timedelta(0)
        elif kind < 0.2:
            length = timedelta(hours=rng.randint(3, 30))
        else:
            length = timedelta(minutes=rng.randint(1, 240))
        period = None if rng.random() < 0.05 else start.strftime("%Y%m")
        rows.append((period, user, start, rng.randint(1, 9), rng.randint(1, 9), start + length))
    # A trip that ends exactly where the next one starts (touching).
    u, s = 3, BASE + timedelta(days=5)
    rows += [("202403", u, s, 1, 2, s + timedelta(minutes=10)), ("202403", u, s + timedelta(minutes=10), 2, 3, s + timedelta(minutes=20))]
    return rows


def _by_user(rows):
    out: dict[int, list[tuple]] = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r[2])
    return out


def brute_transitive(rows):
    out = []
    for trips in _by_user(rows).values():
        island: list[tuple] = []
        top = None
        for t in trips:
            if island and t[2] <= top:
                island.append(t)
                top = max(top, t[5])
                continue
            if island:
                out.append(_coalesce(island))
            island, top = [t], t[5]
        out.append(_coalesce(island))
    return sorted(out, key=lambda r: (r[1], r[2]))


def _coalesce(island):
    first = island[0]
    last = max(island, key=lambda r: (r[5], r[2]))
    return (first[0], first[1], first[2], first[3], last[4], max(r[5] for r in island))


def brute_anchored(rows):
    out = []
    for trips in _by_user(rows).values():
        remaining = list(trips)
        while remaining:
            anchor = remaining[0]
            members = [t for t in remaining[1:] if anchor[2] < t[2] <= anchor[5]]
            end = max([anchor[5], *[m[5] for m in members]])
            out.append((*anchor[:5], end))
            gone = {id(m) for m in members} | {id(anchor)}
            remaining = [t for t in remaining if id(t) not in gone]
    return sorted(out, key=lambda r: (r[1], r[2]))


def brute_pairwise(rows, as_of):
    out = []
    for trips in _by_user(rows).values():
        runs, current = [], []
        for i, t in enumerate(trips):
            if current and t[2] <= trips[i - 1][5]:
                current.append(t)
            else:
                if current:
                    runs.append(current)
                current = [t]
        runs.append(current)
        for run in runs:
            for j in range(0, len(run), 2):
                a = run[j]
                if j + 1 < len(run):
                    b = run[j + 1]
                    if a[5] <= b[5] <= as_of:
                        out.append((a[0], a[1], a[2], a[3], b[4], b[5]))
                        continue
                out.append(a)
    return sorted(out, key=lambda r: (r[1], r[2]))


def brute_first_member(rows):
    out = []
    for trips in _by_user(rows).values():
        for i, t in enumerate(trips):
            nxt = trips[i + 1] if i + 1 < len(trips) and trips[i + 1][2] <= t[5] else None
            out.append((t[1], t[2], t[5], nxt[2] if nxt else None, nxt[5] if nxt else None, nxt[4] if nxt else None))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: (r[1], r[2]) if len(r) > 2 and isinstance(r[1], int) else (r[0], r[1]))


FINAL = ["period", "user_id", "start_ts", "origin_id", "dest_id", "end_ts"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_transitive_merge(spark, seed):
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = merge.merge_transitive(df, last_cols=("dest_id",), bucket_seconds=HOUR)
    assert _collect(got, FINAL) == brute_transitive(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_anchored_merge(spark, seed):
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = merge.merge_anchored(df, bucket_seconds=HOUR)
    assert _collect(got, FINAL) == brute_anchored(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pairwise_merge(spark, seed):
    rows = _trips(seed)
    as_of = BASE + timedelta(days=2)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = merge.merge_pairwise(df, carry=("dest_id",), as_of=as_of, bucket_seconds=HOUR)
    assert _collect(got, FINAL) == brute_pairwise(rows, as_of)


@pytest.mark.parametrize("seed", [1, 2])
def test_first_member(spark, seed):
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = intervals.first_member(df, carry=("dest_id",), bucket_seconds=HOUR)
    cols = ["user_id", "start_ts", "end_ts", "next_start", "next_end", "next_dest_id"]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == brute_first_member(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_neighbours_and_position(spark, seed):
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    from pyspark.sql import functions as F

    nb = intervals.with_neighbours(df, ["user_id"], "start_ts", F.col("end_ts"), F.col("start_ts"), bucket_seconds=HOUR)
    pos = intervals.with_position(nb, ["user_id"], "start_ts", "pos", bucket_seconds=HOUR)
    got = {(r.user_id, r.start_ts): (r._prev, r._next, r.pos) for r in pos.collect()}
    want = {}
    for trips in _by_user(rows).values():
        for i, t in enumerate(trips):
            prev = trips[i - 1][5] if i else None
            nxt = trips[i + 1][2] if i + 1 < len(trips) else None
            want[(t[1], t[2])] = (prev, nxt, i + 1)
    assert got == want


def _arrivals(seed: int, n: int = 250):
    rng = random.Random(seed)
    rows = []
    for a in range(1, n + 1):
        user = 7 if rng.random() < 0.5 else rng.randint(1, 5)
        start = BASE + timedelta(minutes=rng.randint(0, 60 * 24 * 2))
        end = start + timedelta(minutes=rng.randint(-20, 300))
        origin, dest = rng.randint(1, 9), rng.randint(1, 9)
        r = rng.random()
        if r < 0.04:
            user = None
        elif r < 0.08:
            start = None
        elif r < 0.12:
            end = None
        elif r < 0.15:
            dest = None
        if a > 1 and rng.random() < 0.05:
            # re-send an earlier row under a new arrival number
            prev = rows[rng.randint(0, len(rows) - 1)]
            rows.append((a, *prev[1:]))
            continue
        rows.append((a, "202403", user, start, origin, dest, end))
    return rows


def brute_admit(arrivals, stored):
    stored_by = {}
    for s in stored:
        stored_by.setdefault(s[1], []).append((s[2], s[5]))
    accepted: dict = {}
    out = {}
    for a, _period, user, start, origin, dest, end in sorted(arrivals):
        keyed = user is not None and start is not None
        inside = keyed and any(s <= start <= e for s, e in stored_by.get(user, []) + accepted.get(user, []))
        if inside:
            out[a] = (False, "overlap")
        elif not keyed or origin is None or dest is None or end is None:
            out[a] = (False, "null")
        elif end < start:
            out[a] = (False, "end_before_start")
        elif any(s == start for s, _ in stored_by.get(user, []) + accepted.get(user, [])):
            out[a] = (False, "key")
        else:
            out[a] = (True, None)
            accepted.setdefault(user, []).append((start, end))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_admit_rows(spark, seed):
    stored = _trips(seed + 10, n=80)
    arrivals = _arrivals(seed)
    schema = "arrival bigint, period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"
    got = guard.admit_rows(spark.createDataFrame(arrivals, schema), spark.createDataFrame(stored, TRIP_SCHEMA), bucket_seconds=HOUR)
    assert {r.arrival: (r.accepted, r.reason) for r in got.collect()} == brute_admit(arrivals, stored)


@pytest.mark.parametrize("inclusive", [True, False])
def test_covered_starts(spark, inclusive):
    trips, spans = _trips(8, 400), _trips(9, 60)
    trips += [(None, r[1], r[2], 1, 1, r[5]) for r in spans] + [(None, r[1], r[5], 1, 1, r[5]) for r in spans]
    trips += [trips[0], ("202403", None, BASE, 1, 1, BASE), ("202403", 7, None, 1, 1, BASE)]
    spans += [("202403", 7, BASE, 1, 1, None), ("202403", None, BASE, 1, 1, BASE), ("202403", 7, BASE, 1, 1, BASE - timedelta(days=1))]

    def holds(span, trip):
        if None in (span[1], span[5], trip[1], trip[2]) or span[1] != trip[1]:
            return False
        return span[2] <= trip[2] <= span[5] and (inclusive or span[2] < trip[2])

    want = sorted((*t, any(holds(s, t) for s in spans)) for t in trips if None not in t[:3])
    done = intervals.with_covered(
        spark.createDataFrame(trips, TRIP_SCHEMA), spark.createDataFrame(spans, TRIP_SCHEMA), lower_inclusive=inclusive, bucket_seconds=HOUR
    )
    got = [tuple(r) for r in done.collect()]
    assert len(got) == len(trips)
    assert sorted(r for r in got if None not in r[:3]) == want
    assert not any(r[-1] for r in got if r[1] is None or r[2] is None)
    plain = {(r[1], r[2]): r[-1] for r in got}
    assert all(plain[t[1], t[2]] == any(holds(s, t) for s in spans) for t in trips)


@pytest.mark.parametrize("inclusive", [True, False])
def test_covered_starts_are_read_once_if_the_last_is_known(spark, inclusive):
    trips, spans = _trips(8, 400), _trips(9, 60)
    high = max(t[2] for t in trips)
    # One ends far in the future and one starts after all trips.
    spans += [("202403", 1, high - timedelta(hours=1), 1, 1, datetime(9999, 1, 1)), ("202403", 2, high + timedelta(days=1), 1, 1, high + timedelta(days=2))]
    points, stored = spark.createDataFrame(trips, TRIP_SCHEMA), spark.createDataFrame(spans, TRIP_SCHEMA)
    plain = intervals.with_covered(points, stored, lower_inclusive=inclusive, bucket_seconds=HOUR)
    known = intervals.with_covered(points, stored, lower_inclusive=inclusive, bucket_seconds=HOUR, last_start=F.lit(high.isoformat(sep=" ")).cast("timestamp_ntz"))
    assert sorted(map(tuple, known.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert known._jdf.queryExecution().sparkPlan().toString().count("Scan") == 2


def _full_shuffles(df) -> int:
    """Shuffles by key and time bucket in the plan, each of which moves all rows."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(user_id")


def test_covered_starts_shuffle_each_row_once(spark):
    trips = spark.createDataFrame(_trips(8, 40), TRIP_SCHEMA)
    assert _full_shuffles(intervals.with_covered(trips, trips)) == 1


def test_transitive_merge_shuffles_only_pieces_once_stored(spark):
    trips = spark.createDataFrame(_trips(8, 40), TRIP_SCHEMA)
    assert _full_shuffles(merge.merge_transitive(trips, last_cols=("dest_id",))) == 1


def test_short_trips_are_read_once_to_merge_them(spark, monkeypatch):
    rows, stage, stored = _trips(8), merge.sinks.stage, []
    monkeypatch.setattr(merge.sinks, "stage", lambda df: stored.append(df) or stage(df))
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = merge.merge_transitive(trips, last_cols=("dest_id",), bucket_seconds=HOUR, short=True)
    assert _collect(got, FINAL) == brute_transitive(rows)
    assert stored[0]._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1


@pytest.mark.parametrize("short", [True, False])
def test_merge_keeps_trips_with_odd_times_or_no_user(spark, short):
    rows = [("202403", 2, BASE, 1, 1, BASE - timedelta(days=9)), ("202403", None, BASE, 1, 1, BASE)]
    got = merge.merge_transitive(spark.createDataFrame(rows, TRIP_SCHEMA), last_cols=("dest_id",), short=short)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_resolve_duplicates_keeps_second(spark):
    # Keys with one, two, three and many rows, exact copies and null order values.
    rows = [
        ("a", 1, 5), ("b", 1, 3), ("b", 2, 1), ("c", 1, 9), ("c", 2, 4), ("c", 3, None),
        ("d", 1, 2), ("d", 2, 2), ("d", 3, 2), ("d", 4, 1),
    ] + [("e", i, 7) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, id int, v int")
    got = dedup.resolve_duplicates(df, ["k"], ["v", "id"])
    want = {}
    for k in sorted({r[0] for r in rows}):
        group = sorted([r for r in rows if r[0] == k], key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[1]))
        want[k] = group[min(1, len(group) - 1)]
    assert {r.k: (r.k, r.id, r.v) for r in got.collect()} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_anchored_merge_across_small_batches(spark, seed):
    # Seven-row Arrow batches: islands and open anchors straddle batch edges.
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = _collect(merge.merge_anchored(df, bucket_seconds=HOUR), FINAL)
    finally:
        spark.conf.set(key, before)
    assert got == brute_anchored(rows)


def test_admit_rows_across_small_batches(spark):
    # Five-row Arrow batches: accepted spans are carried across batch edges.
    stored = _trips(11, n=80)
    arrivals = _arrivals(1)
    schema = "arrival bigint, period string, user_id bigint, start_ts timestamp_ntz, origin_id int, dest_id int, end_ts timestamp_ntz"
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        got = guard.admit_rows(spark.createDataFrame(arrivals, schema), spark.createDataFrame(stored, TRIP_SCHEMA), bucket_seconds=HOUR)
        result = {r.arrival: (r.accepted, r.reason) for r in got.collect()}
    finally:
        spark.conf.set(key, before)
    assert result == brute_admit(arrivals, stored)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_anchored_merge_by_doubling(spark, seed):
    # A scan limit of zero sends every island through pointer doubling.
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = merge.merge_anchored(df, bucket_seconds=HOUR, scan_limit=0)
    assert _collect(got, FINAL) == brute_anchored(rows)


@pytest.mark.parametrize("scan_limit", [0, merge.ANCHORED_SCAN_LIMIT])
def test_anchored_merge_counts_absorbed_trips(spark, scan_limit):
    rows = _trips(1)
    want = {}
    for user, trips in _by_user(rows).items():
        for t in trips:
            if (user, "end") not in want or t[2] > want[user, "end"]:
                want[user, "end"], anchor = t[5], t[2]
                want[user, anchor] = 0
            else:
                want[user, anchor] += 1
    want = {k: n for k, n in want.items() if k[1] != "end"}
    # Seven-row Arrow batches: open anchors are carried across batch edges.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = merge.merge_anchored(spark.createDataFrame(rows, TRIP_SCHEMA), bucket_seconds=HOUR, scan_limit=scan_limit, count_col="absorbed")
        counts = {(r.user_id, r.start_ts): r.absorbed for r in got.collect()}
    finally:
        spark.conf.set(key, before)
    assert counts == want
    assert len(counts) + sum(counts.values()) == len(rows)


def test_anchored_merge_of_a_long_chain_takes_few_steps(spark, monkeypatch):
    # 600 trips in one bucket, each reaching into the next two: 200 anchors.
    at = [datetime(2025, 3, 1) + timedelta(minutes=2 * i) for i in range(600)]
    rows = [("202503", 1, t, 1, 2, t + timedelta(minutes=5)) for t in at]
    written = []
    materialize = merge.sinks.materialize
    monkeypatch.setattr(merge.sinks, "materialize", lambda df: written.append(df) or materialize(df))
    got = merge.merge_anchored(spark.createDataFrame(rows, TRIP_SCHEMA), scan_limit=0)
    assert _collect(got, FINAL) == brute_anchored(rows)
    assert len(written) <= 6


def test_next_start_after_reads_each_row_once(spark):
    # A frame that reaches to the end of its partition is read anew for each row.
    df = spark.createDataFrame(_trips(1), TRIP_SCHEMA)
    found = intervals.with_next_start_after(df, ["user_id"], "start_ts", "end_ts", "nxt", HOUR)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe" in plan
    assert "unboundedfollowing" not in plan


@pytest.mark.parametrize("seed", [1, 2])
def test_next_start_after(spark, seed):
    rows = _trips(seed)
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {(r.user_id, r.start_ts): r.nxt for r in intervals.with_next_start_after(df, ["user_id"], "start_ts", "end_ts", "nxt", HOUR).collect()}
    want = {}
    for trips in _by_user(rows).values():
        for t in trips:
            later = [u[2] for u in trips if u[2] > t[5]]
            want[(t[1], t[2])] = min(later) if later else None
    assert got == want
