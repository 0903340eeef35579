"""Judging incoming trips one at a time, in parallel.

A trip is refused if a trip that the table holds when it arrives contains its
start.  Whether an accepted trip does depends on trips that start no later, so
a user's trips can be judged in order of start instead of arrival.  The sweep
keeps only the trips still open.  Accepted ones among them arrived in the
reverse order of their starts (or a later one would have been refused), so the
one that started last decides: it arrived first and, of those that are not
covered by it for good, ends first.  Each trip costs a constant time.

A sweep covers one user and day.  Trips of the stored table stand in every day
they touch; accepted trips that are still open after a day are handed on to
the user's next day, and only days that get other open trips than before are
judged again.  Each time more days are judged at once, so that even a chain that
never settles ends after a few turns.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.columns import epoch_micros, plus_seconds
from tripforge.operators.constraints import KEY, any_null, ends_before_start
from tripforge.operators.intervals import DAY_SECONDS
from tripforge.operators.sequential import scan_groups
from tripforge.sources.sinks import materialize
from tripforge.sources.trip_table import MONTH, OVER

#: Each turn judges 2 ** WIDER times as many days at once as the one before.
WIDER = 3

_SWEPT = "user_id long, day long, row long, reason string, open boolean, b_row long, b_start long, b_end long, b_stored boolean, copy boolean, start long, end long, places long"


class Bounds(NamedTuple):
    """The first and last start of a batch, and the months between them that
    it has starts in."""

    low: datetime | None
    high: datetime | None
    months: list


def instant_literal(t: datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def start_bounds(incoming: DataFrame) -> Bounds:
    keyed = incoming.where(~any_null(KEY))
    return Bounds(*keyed.agg(F.min("start_ts"), F.max("start_ts"), F.collect_set(F.trunc(F.col("start_ts").cast("date"), "month"))).first())


def stored_near(stored: DataFrame, incoming: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """The stored trips that can matter to a batch: those of its users, open
    at some time between its first and last start.

    The bounds are literals, so they reach the scan; a table partitioned by
    month opens only the batch's months (a number bounded by the calendar) and
    the few trips that run over a month's end.  The batch's users are joined
    before anything else, so that no other stored rows are shuffled if those
    users fit into a broadcast.
    """
    low, high, months = bounds or start_bounds(incoming)
    if low is None:
        return stored.limit(0)
    first, last = instant_literal(low), instant_literal(high)
    near = stored.where(((F.col("end_ts") >= first) | (F.col("start_ts") >= first)) & (F.col("start_ts") <= last))
    if MONTH in stored.columns:
        near = near.where(F.col(MONTH).isin(months) | F.col(OVER))
    return near.join(incoming.select("user_id").distinct(), "user_id", "left_semi")


def _sweep(pdf: pd.DataFrame, group_start: np.ndarray, state):
    """One Arrow batch of the sweep.  State: the open stored and accepted
    trips (latest start last), the latest stored start, and the group."""
    stored, accepted, stored_at, group = state or ([], [], None, None)
    out = []
    columns = [pdf[c].tolist() for c in ("user_id", "day", "row", "start", "end", "places", "settled", "stored", "flaw", "group_end")]
    for new, user, day, row, start, end, places, settled, is_stored, flaw, group_end in zip(group_start.tolist(), *columns, strict=True):
        if new:
            out += _handed_on(accepted, group)
            stored, accepted, stored_at, group = [], [], None, None
        if settled:
            held = stored if is_stored else accepted
            if is_stored:
                stored_at = start
            if end >= start:
                while held and held[-1][1] <= end:
                    held.pop()
                held.append((start, end, row, places))
            continue
        group = (user, day, group_end)
        for held in (stored, accepted):
            while held and held[-1][1] < start:
                held.pop()
        blockers = [(h[-1], h is stored) for h in (stored, accepted) if h and (h is stored or h[-1][2] < row)]
        if blockers:
            (b_start, b_end, b_row, b_places), by_stored = max(blockers, key=lambda b: b[0][0])
            copy = flaw != "null" and (b_start, b_end, b_places) == (start, end, places)
            out.append((user, day, row, "overlap", False, b_row, b_start, b_end, by_stored, copy, 0, 0, 0))
            continue
        reason = flaw or ("key" if stored_at == start else "")
        out.append((user, day, row, reason, False, 0, 0, 0, False, False, 0, 0, 0))
        if not reason:
            while accepted and accepted[-1][1] <= end:
                accepted.pop()
            accepted.append((start, end, row, places))
    return _frame(out), (stored, accepted, stored_at, group)


def _handed_on(accepted: list, group) -> list:
    """Accepted trips still open after the last day of a group, as rows."""
    if group is None:
        return []
    user, day, group_end = group
    return [(user, day, row, "", True, 0, 0, 0, False, False, start, end, places) for start, end, row, places in accepted if end >= group_end]


def _frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _SWEPT.split(", ")])


def _group(day: Column | str, level: int) -> Column:
    return F.shiftright(day, level)


def _judge(rows: DataFrame, level: int, bucket_seconds: int) -> DataFrame:
    """Sweep each user's rows in groups of ``2 ** level`` days.  What is open
    after a group's last incoming trip and that trip's day is handed on."""
    grouped = rows.withColumns({"group": _group("day", level), "group_end": (F.col("day") + 1) * bucket_seconds * 1_000_000})
    order = ["start", "incoming", "row"]

    def finish(state) -> pd.DataFrame | None:
        return _frame(_handed_on(state[1], state[3])) if state else None

    return materialize(scan_groups(grouped.withColumn("incoming", ~F.col("settled")), ["user_id", "group"], order, _sweep, finish, _SWEPT))


def judge_rows(incoming: DataFrame, stored: DataFrame, order: str = "arrival", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Judge incoming trips one at a time in ``order`` (unique, a whole
    number) against the stored trips and those accepted before.

    One row per incoming trip: ``order``, ``reason`` (the first rule it breaks,
    or null if it is accepted) and, where another trip contains its start, that
    trip as ``blocker_start_ts``, ``blocker_end_ts`` and ``blocker_<order>``
    (null for a stored one); of several, the one that started last.  ``copy``
    tells whether both have the same times and stations.  Trips without user
    or start overlap nothing.
    """
    width = bucket_seconds * 1_000_000
    flaw = F.when(any_null(), "null").when(ends_before_start(), "end_before_start").otherwise("")
    places = F.shiftleft(F.coalesce("origin_id", F.lit(0)).cast("long"), 32) + F.coalesce("dest_id", F.lit(0))
    columns = ["user_id", "day", "row", "start", "end", "places", "settled", "stored", "flaw"]

    def swept(df: DataFrame, row: Column, flaw: Column, is_stored: bool) -> DataFrame:
        start = epoch_micros("start_ts")
        shaped = {"start": start, "end": F.coalesce(epoch_micros("end_ts"), start - 1), "places": places, "row": row.cast("long"), "flaw": flaw}
        shaped |= {"settled": F.lit(is_stored), "stored": F.lit(is_stored)}
        return df.where(~any_null(KEY)).select("user_id", *[c.alias(n) for n, c in shaped.items()]).withColumn("day", F.floor(F.col("start") / width))

    trips = swept(incoming, F.col(order), flaw, False)
    bounds = start_bounds(incoming)
    near = swept(stored_near(stored, incoming, bounds), F.lit(-1), F.lit(""), True)
    if bounds.low is not None:
        low, high = ((t - datetime(1970, 1, 1)) // timedelta(microseconds=1) // width for t in (bounds.low, bounds.high))
        last = F.floor(F.greatest("start", "end") / width)
        near = near.withColumn("day", F.explode(F.sequence(F.greatest("day", F.lit(low)), F.least(last, F.lit(high)))))
    rows = trips.select(*columns).unionByName(near.select(*columns))

    done = _judge(rows, 0, bucket_seconds)
    judged, handed = done.where("not open"), done.where("open")
    if not handed.isEmpty():
        judged = _hand_on(judged, handed, trips, rows, bucket_seconds)

    def when_blocked(value: Column) -> Column:
        return F.when(F.col("reason") == "overlap", value)

    def instant(micros: str) -> Column:
        return plus_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(micros).cast("decimal(20,0)") / 1_000_000)

    named = judged.select(
        F.col("row").cast(incoming.schema[order].dataType).alias(order),
        F.nullif("reason", F.lit("")).alias("reason"),
        when_blocked(F.when(~F.col("b_stored"), F.col("b_row"))).alias(f"blocker_{order}"),
        when_blocked(instant("b_start")).alias("blocker_start_ts"),
        when_blocked(instant("b_end")).alias("blocker_end_ts"),
        when_blocked(F.col("copy")).alias("copy"),
    )
    return named.unionByName(incoming.where(any_null(KEY)).select(order, F.lit("null").alias("reason")), allowMissingColumns=True)


def _hand_on(judged: DataFrame, handed: DataFrame, trips: DataFrame, rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """Judge days again until each has met the trips that earlier days left open."""
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = trips.join(handed.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id", "day").agg(F.min("start").alias("first"))
    days = materialize(days.select("user_id", "day", F.lead("day").over(by_day).alias("next_day"), F.lead("first").over(by_day).alias("next_first")).where("next_day is not null"))
    span = ["user_id", "day", "row", "start", "end", "places"]
    handed, changed, level = handed.select(*span), handed.select(*span), 0
    while True:
        # Open trips matter to the next day if they reach its first trip.
        reached = changed.join(days, ["user_id", "day"]).where((F.col("end") >= F.col("next_first")) & (_group("day", level) != _group("next_day", level)))
        level += WIDER
        again = materialize(reached.select("user_id", _group("next_day", level).alias("group")).distinct())
        if again.isEmpty():
            return judged
        group = ["user_id", "group"]

        def within(df: DataFrame, how: str, level: int = level, again: DataFrame = again) -> DataFrame:
            return df.withColumn("group", _group("day", level)).join(again, group, how).drop("group")

        given = handed.join(days, ["user_id", "day"]).where(_group("day", level) != _group("next_day", level)).drop("day").withColumnRenamed("next_day", "day")
        given = given.withColumns({"settled": F.lit(True), "stored": F.lit(False), "flaw": F.lit("")})
        done = _judge(within(rows.unionByName(given.select(*rows.columns)), "left_semi"), level, bucket_seconds)
        judged = within(judged, "left_anti").unionByName(done.where("not open"))
        after = done.where("open").select(*span)
        versions = within(handed, "left_semi").withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
        changed = versions.groupBy(*span).agg(F.sum("n").alias("n")).where("n <> 0").drop("n")
        handed = within(handed, "left_anti").unionByName(after)
