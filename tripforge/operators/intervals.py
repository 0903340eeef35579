"""Ordered scans and range joins over keyed intervals, built to survive skew.

A trip is a closed interval ``[start, end]`` keyed by user.  Many questions
about trips need the trips of one user in start order: "what is the greatest
end among the earlier trips?" (islands), or "which trips start inside this
one?" (range joins).  A window partitioned by the user alone would send every
trip of a hot user (a shared operator account may hold a large share of all
rows) to a single task.  Every scan here is therefore split by a time bucket
as well:

* per (key, bucket) the value of interest is pre-aggregated (map-side
  partial aggregation), a window over the *buckets* of each key (a table
  far smaller than the data) carries it forward, and the result is joined
  back and finished with a window partitioned by (key, bucket);
* range joins explode each interval into the buckets it touches and
  equi-join on (key, bucket), with the range test as a residual condition,
  so the join is partitioned by (key, bucket) instead of by key.

The bucket width defaults to one day and is a parameter: it bounds the rows
a task must hold for one key at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripforge.functions.columns import epoch_micros, epoch_seconds, from_epoch_micros
from tripforge.operators.sequential import scan_groups

DAY_SECONDS = 86400
BUCKET = "_bucket"


def time_bucket(ts: Column | str, bucket_seconds: int = DAY_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``bucket_seconds`` since 1970."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def with_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    out: str,
    bucket: str = BUCKET,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same key that come
    before this row (and the row itself when ``inclusive``), in bucket order
    and then ``order`` within a bucket.

    ``df`` must carry a bucket column that is monotone in ``order``.
    """
    value = F.col(value) if isinstance(value, str) else value
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    over_buckets = W.partitionBy(*keys).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, F.max("_bucket_max").over(over_buckets).alias("_carry"))
    in_bucket = (
        W.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.join(carry, [*keys, bucket], "inner")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(in_bucket)))
        .drop("_carry")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    prev_value: Column | None = None,
    next_value: Column | None = None,
    prev_out: str = "_prev",
    next_out: str = "_next",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``prev_out`` = ``prev_value`` of the previous row and ``next_out``
    = ``next_value`` of the next row of the same key in ``order`` (a
    timestamp, unique per key); null at a key's first or last row.

    ``lag`` and ``lead`` run per (key, bucket).  Across a bucket boundary
    the neighbour is the last row of the nearest earlier non-empty bucket
    (or the first row of the nearest later one): each bucket contributes
    its two edge values (``max_by``/``min_by``, combined map-side), a window
    over the buckets of a key shifts them by one, and the result is joined
    back on (key, bucket).
    """
    b = df.withColumn(BUCKET, time_bucket(order, bucket_seconds))
    w = W.partitionBy(*keys, BUCKET).orderBy(order)
    over_buckets = W.partitionBy(*keys).orderBy(BUCKET)
    local, edges, shifted, out = [], [], [], []
    if prev_value is not None:
        wrapped = F.struct(prev_value.alias("v"))
        local.append(F.lag(wrapped).over(w).alias("_lag"))
        edges.append(F.max_by(wrapped, F.col(order)).alias("_last"))
        shifted.append(F.lag("_last").over(over_buckets).alias("_from_prev"))
        out.append(F.coalesce(F.col("_lag"), F.col("_from_prev")).getField("v").alias(prev_out))
    if next_value is not None:
        wrapped = F.struct(next_value.alias("v"))
        local.append(F.lead(wrapped).over(w).alias("_lead"))
        edges.append(F.min_by(wrapped, F.col(order)).alias("_first"))
        shifted.append(F.lead("_first").over(over_buckets).alias("_from_next"))
        out.append(F.coalesce(F.col("_lead"), F.col("_from_next")).getField("v").alias(next_out))
    b = b.select("*", *local)
    summary = b.groupBy(*keys, BUCKET).agg(*edges).select(*keys, BUCKET, *shifted)
    joined = b.join(summary, [*keys, BUCKET], "inner")
    return joined.select(*df.columns, BUCKET, *out).drop(BUCKET)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "_position",
    bucket_seconds: int = DAY_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = 1-based position of the row among the rows of its key
    in ``order`` (a timestamp, unique per key): rows of the key in earlier
    buckets (a running sum over per-bucket counts) plus the row number
    within its own bucket."""
    b = df.withColumn(BUCKET, time_bucket(order, bucket_seconds))
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = W.partitionBy(*keys).orderBy(BUCKET).rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"))
    in_bucket = W.partitionBy(*keys, BUCKET).orderBy(order)
    b = b.join(offsets, [*keys, BUCKET], "inner")
    b = b.withColumn(out, F.col("_offset") + F.row_number().over(in_bucket)).drop("_offset")
    return b if keep_bucket else b.drop(BUCKET)


def with_next_start_after(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    out: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``out`` = the earliest ``start`` of the same key that is strictly
    after this row's ``end`` (null if none): an as-of lookup.

    Starts (candidates) and ends (probes) of a key are merged into one time
    line; a probe's answer is the least candidate after it.  Per (key,
    bucket) a window takes the least later candidate inside the bucket, and
    the least candidate of all later buckets comes from a window over the
    per-bucket minima (a table of one row per key and bucket), so a hot key
    is split over many tasks.
    """
    cand = df.select(*keys, F.col(start).alias("_t"), F.lit(1).alias("_kind"), F.col(start).alias("_cand"), F.lit(None).cast(df.schema[start].dataType).alias("_probe"))
    probe = df.select(*keys, F.col(end).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(df.schema[start].dataType).alias("_cand"), F.col(start).alias("_probe"))
    ev = cand.unionByName(probe).withColumn(BUCKET, time_bucket("_t", bucket_seconds))
    per_bucket = ev.groupBy(*keys, BUCKET).agg(F.min("_cand").alias("_bucket_min"))
    # Latest first: a frame that grows row by row costs one step a row, where
    # one that shrinks is summed up anew for each.
    later_buckets = W.partitionBy(*keys).orderBy(F.desc(BUCKET)).rowsBetween(W.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, BUCKET, F.min("_bucket_min").over(later_buckets).alias("_carry"))
    # At one instant a probe sorts before a candidate, so a start equal to
    # the end is not "after" it.
    later_here = W.partitionBy(*keys, BUCKET).orderBy(F.desc("_t"), "_kind").rowsBetween(W.unboundedPreceding, -1)
    answered = (
        ev.join(carry, [*keys, BUCKET], "inner")
        .withColumn("_later", F.least(F.min("_cand").over(later_here), F.col("_carry")))
        .where(F.col("_kind") == 0)
        .select(*keys, F.col("_probe").alias(start), F.col("_later").alias(out))
    )
    return df.join(answered, [*keys, start], "left")


def peak_open(df: DataFrame, keys: Sequence[str] = ("user_id",), start: str = "start_ts", end: str = "end_ts", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per key the number of intervals (``trips``), the most of them open at
    one instant (``peak_open``, both ends included) and the earliest such
    instant (``peak_ts``).

    Starts and ends are counted per instant, then summed up within each time
    bucket on top of the sums of earlier buckets, so a hot key is split over
    many tasks.
    """
    events = df.select(*keys, F.explode(F.array(F.struct(F.col(start).alias("_t"), F.lit(1).alias("_s")), F.struct(F.col(end).alias("_t"), F.lit(0).alias("_s")))).alias("_e"))
    at = events.groupBy(*keys, F.col("_e._t").alias("_t")).agg(F.sum("_e._s").alias("_opens"), F.sum(1 - F.col("_e._s")).alias("_closes"))
    at = at.withColumn(BUCKET, time_bucket("_t", bucket_seconds))
    change = F.col("_opens") - F.col("_closes")
    earlier = W.partitionBy(*keys).orderBy(BUCKET).rowsBetween(W.unboundedPreceding, -1)
    carried = at.groupBy(*keys, BUCKET).agg(F.sum(change).alias("_net")).select(*keys, BUCKET, F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_before"))
    here = W.partitionBy(*keys, BUCKET).orderBy("_t").rowsBetween(W.unboundedPreceding, 0)
    # An interval that ends at this instant is still open.
    counted = at.join(carried, [*keys, BUCKET]).withColumn("_open", F.col("_before") + F.sum(change).over(here) + F.col("_closes"))
    top = F.max(F.struct("_open", (-epoch_seconds("_t")).alias("_early"), "_t"))
    return counted.groupBy(*keys).agg(F.sum("_opens").alias("trips"), top.alias("_top")).select(*keys, "trips", F.col("_top._open").alias("peak_open"), F.col("_top._t").alias("peak_ts"))


def with_islands(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    island: str = "island_start",
    bucket_seconds: int = DAY_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Label each interval with its island: per key in start order, an
    interval opens a new island unless its start is ``<=`` the greatest end
    of all earlier intervals (touching intervals chain; nested ones stay).

    The island label is the start of the interval that opened it, so
    (keys, island) identifies an island.  Keys must be non-null; starts may
    repeat.

    One window pass per (key, bucket) finds the *local* openers (ignoring
    earlier buckets).  A bucket summary of two numbers (its greatest end and
    its last local opener) is enough to decide, over the buckets of a key,
    which local openers really open an island: those starting after the
    greatest end of all earlier buckets.  The summary is joined back and a
    second window in the same partitioning labels every row.
    """
    b = df.withColumn(BUCKET, time_bucket(start, bucket_seconds))
    in_bucket = W.partitionBy(*keys, BUCKET).orderBy(start)
    before = in_bucket.rowsBetween(W.unboundedPreceding, -1)
    b = b.withColumn("_local_prior", F.max(end).over(before))
    local_opens = F.col("_local_prior").isNull() | (F.col(start) > F.col("_local_prior"))
    summary = b.groupBy(*keys, BUCKET).agg(
        F.max(end).alias("_bucket_end"),
        F.max(F.when(local_opens, F.col(start))).alias("_last_local_open"),
    )
    earlier = W.partitionBy(*keys).orderBy(BUCKET).rowsBetween(W.unboundedPreceding, -1)
    summary = summary.withColumn("_carry_end", F.max("_bucket_end").over(earlier))
    real_open = F.when(
        F.col("_carry_end").isNull() | (F.col("_last_local_open") > F.col("_carry_end")),
        F.col("_last_local_open"),
    )
    summary = summary.withColumn("_carry_open", F.max(real_open).over(earlier))
    b = b.join(summary.select(*keys, BUCKET, "_carry_end", "_carry_open"), [*keys, BUCKET], "inner")
    prior = F.greatest(F.col("_carry_end"), F.col("_local_prior"))
    opens = prior.isNull() | (F.col(start) > prior)
    # Equal starts share a frame, and so a label, in whatever order they are sorted.
    upto = in_bucket.rangeBetween(W.unboundedPreceding, W.currentRow)
    b = b.withColumn(island, F.greatest(F.col("_carry_open"), F.max(F.when(opens, F.col(start))).over(upto)))
    b = b.drop("_local_prior", "_carry_end", "_carry_open")
    return b if keep_bucket else b.drop(BUCKET)


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str] = ("user_id",),
    point: str = "start_ts",
    start: str = "start_ts",
    end: str = "end_ts",
    how: str = "inner",
    lower_inclusive: bool = True,
    extra: Column | None = None,
    bucket_seconds: int = DAY_SECONDS,
    point_alias: str = "p",
    interval_alias: str = "i",
) -> DataFrame:
    """Join points to the intervals of the same key that contain them:
    ``i.start <= p.point <= i.end`` (``<`` at the start unless
    ``lower_inclusive``).

    Intervals with a null or inverted span contain nothing.  Each interval is
    exploded into the buckets it touches and the point is matched on its own
    bucket, so every (point, interval) pair is produced exactly once and the
    join is partitioned by (key, bucket).  ``how`` is any join type with the
    points on the left; for ``inner`` and ``left`` the columns of both sides
    are reachable as ``p.<col>`` and ``i.<col>``.
    """
    p = points.withColumn(BUCKET, time_bucket(point, bucket_seconds)).alias(point_alias)
    iv = (
        intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
        .withColumn(
            BUCKET,
            F.explode(F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds))),
        )
        .alias(interval_alias)
    )

    def pc(c: str) -> Column:
        return F.col(f"{point_alias}.{c}")

    def ic(c: str) -> Column:
        return F.col(f"{interval_alias}.{c}")

    cond = pc(BUCKET) == ic(BUCKET)
    for k in keys:
        cond = cond & (pc(k) == ic(k))
    low = ic(start) <= pc(point) if lower_inclusive else ic(start) < pc(point)
    cond = cond & low & (pc(point) <= ic(end))
    if extra is not None:
        cond = cond & extra
    joined = p.join(iv, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.drop(BUCKET)
    return joined


def in_touched_buckets(intervals: DataFrame, points: DataFrame | None, start: str, end: str, bucket_seconds: int) -> DataFrame:
    """Each interval once for every bucket it touches, its own first, up to the
    last one in which any of ``points`` starts, so that an end far in the future
    costs no more than the calendar of the points; intervals that start later are
    left out.  Short intervals need no such limit and go without ``points``.
    One without an end or with one before its start stands where it starts."""
    own, last = time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds)
    columns = intervals.columns
    if points is not None:
        limit = points.agg(F.max(time_bucket(start, bucket_seconds)).alias("_last"))
        intervals = intervals.join(F.broadcast(limit), own.isNull() | (own <= F.col("_last")))
        last = F.least(last, "_last")
    touched = F.sequence(own, F.when(F.col(end) >= F.col(start), last).otherwise(own))
    return intervals.select(*columns, F.explode_outer(touched).alias(BUCKET))


def with_covered(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    lower_inclusive: bool = True,
    out: str = "_covered",
    bucket_seconds: int = DAY_SECONDS,
    last_start: Column | None = None,
) -> DataFrame:
    """Add ``out``: whether the row's ``start`` lies in ``[start, end]`` of an
    interval of the same key (``(start, end]`` unless ``lower_inclusive``).

    No pairs are formed: an interval stands in every time bucket that it touches,
    up to the last one with points.  There points and intervals are sorted
    together by start, and a point is covered if the latest end before it
    reaches the point.  So each row is shuffled once, however the buckets of a
    key follow each other.  Rows with a null key or start are not covered.

    ``points`` are read three times: to find the last start, to sort them, and
    for rows with a null key or start.  A caller who knows that there are no such
    rows gives ``last_start``, which no start is after; they are then read once.
    """
    known = F.col(start).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    whole = intervals.where(known & (F.col(end) >= F.col(start))).select(*keys, start, F.col(end).alias("_end"))
    if last_start is None:
        spans = in_touched_buckets(whole, points.where(known), start, "_end", bucket_seconds)
    else:
        cut = whole.where(F.col(start) <= last_start).withColumn("_end", F.least("_end", last_start))
        spans = in_touched_buckets(cut, None, start, "_end", bucket_seconds)
    spans = spans.withColumns({"_first": F.lit(lower_inclusive), "_span": F.lit(True)})
    rows = (points.where(known) if last_start is None else points).withColumns({BUCKET: time_bucket(start, bucket_seconds), "_first": F.lit(not lower_inclusive), "_span": F.lit(False)})
    before = W.partitionBy(*keys, BUCKET).orderBy(start, F.desc("_first")).rowsBetween(W.unboundedPreceding, -1)
    swept = rows.unionByName(spans, allowMissingColumns=True).withColumn("_reach", F.max("_end").over(before))
    covered = F.coalesce(F.col("_reach") >= F.col(start), F.lit(False))
    found = swept.where(~F.col("_span")).select(*points.columns, covered.alias(out))
    return found.unionByName(points.where(~known).withColumn(out, F.lit(False))) if last_start is None else found


def overlap_pairs(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Ordered pairs (a, b) of one key's intervals with
    ``a.start < b.start <= a.end``: b starts inside a (touching counts)."""
    pairs = point_in_interval_join(
        df.select(*keys, start, end),
        df.select(*keys, start, end),
        keys,
        point=start,
        start=start,
        end=end,
        how="inner",
        lower_inclusive=False,
        bucket_seconds=bucket_seconds,
        point_alias="b",
        interval_alias="a",
    )
    return pairs.select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        F.col(f"a.{start}").alias("a_start"),
        F.col(f"a.{end}").alias("a_end"),
        F.col(f"b.{start}").alias("b_start"),
        F.col(f"b.{end}").alias("b_end"),
    )


def start_counts(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per interval, how many intervals of the same key start in
    ``(start, end]``, as ``overlaps``: the starts up to its end less those up to
    its own start.

    Starts and ends stand on one time line and are counted within each bucket
    on top of the counts of earlier buckets, so no pairs are formed and a hot
    key is split over many tasks.  (keys, start) must be unique.
    """
    ends = F.array(*[F.struct(F.col(c).alias("t"), F.lit(n).alias("opens")) for c, n in ((start, 1), (end, 0))])
    line = df.select(*keys, start, end, F.inline(ends)).withColumn(BUCKET, time_bucket("t", bucket_seconds))
    earlier = W.partitionBy(*keys).orderBy(BUCKET).rowsBetween(W.unboundedPreceding, -1)
    carried = line.groupBy(*keys, BUCKET).agg(F.sum("opens").alias("_own")).select(*keys, BUCKET, F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"))
    # A start at the very instant counts, in whatever order the two are sorted.
    here = W.partitionBy(*keys, BUCKET).orderBy("t").rangeBetween(W.unboundedPreceding, W.currentRow)
    rank = line.join(carried, [*keys, BUCKET]).withColumn("rank", F.col("_before") + F.sum("opens").over(here))
    return rank.groupBy(*keys, start, end).agg((F.max("rank") - F.min("rank")).alias("overlaps"))


def _last_ends(pdf: pd.DataFrame, group_start: np.ndarray, state):
    """One Arrow batch of a key's bucket, latest start first: the greatest end
    among the later starts up to each row's own end.

    State: the later intervals that end after all between them and the row, as
    their negated starts (so that they ascend) and ends."""
    starts, ends = state or ([], [])
    out = []
    for new, start, end in zip(group_start.tolist(), pdf["_start"].tolist(), pdf["_end"].tolist(), strict=True):
        if new:
            starts, ends = [], []
        at = bisect_left(starts, -end)
        out.append(max(end, ends[at]) if at < len(ends) else end)
        while ends and ends[-1] <= end:
            starts.pop()
            ends.pop()
        starts.append(-start)
        ends.append(end)
    return pdf.drop(columns=["_end", "_back"]).assign(_reach=out), (starts, ends)


def with_extended_end(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per interval, the greatest end among itself and the intervals of the
    same key that start in ``(start, end]``, as ``extended_end``.

    No pairs are formed.  Within its own bucket an interval finds the answer
    by a binary search among the later ones that matter.  One that ends in a
    later bucket also takes the greatest end of that bucket's starts up to its
    own end, and of each bucket between.  (keys, start) must be unique.
    """
    spans = df.select(*keys, F.col(start).alias("_at"), F.col(end).alias("_until"), time_bucket(start, bucket_seconds).alias(BUCKET), time_bucket(end, bucket_seconds).alias("_last"))
    own = spans.select(*keys, BUCKET, "_at", epoch_micros("_at").alias("_start"), epoch_micros("_until").alias("_end")).withColumn("_back", -F.col("_start"))
    schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys) + f", {BUCKET} long, _at timestamp_ntz, _start long, _reach long"
    here = scan_groups(own, [*keys, BUCKET], ["_back"], _last_ends, lambda state: None, schema).select(*keys, "_at", "_reach")

    crossing = spans.where(F.col("_last") > F.col(BUCKET))
    probes = crossing.select(*keys, "_at", F.col("_until").alias("_t"), F.lit(None).cast("long").alias("_end"), F.col("_last").alias(BUCKET))
    line = spans.select(*keys, F.lit(None).cast("timestamp_ntz").alias("_at"), F.col("_at").alias("_t"), epoch_micros("_until").alias("_end"), BUCKET).unionByName(probes)
    upto = W.partitionBy(*keys, BUCKET).orderBy("_t").rangeBetween(W.unboundedPreceding, W.currentRow)
    last = line.withColumn("_reach", F.max("_end").over(upto)).where("_at is not null").select(*keys, "_at", "_reach")

    whole = spans.groupBy(*keys, F.col(BUCKET).alias("_day")).agg(F.max(epoch_micros("_until")).alias("_reach"))
    between = crossing.where(F.col("_last") > F.col(BUCKET) + 1).join(whole, list(keys)).where((F.col("_day") > F.col(BUCKET)) & (F.col("_day") < F.col("_last"))).select(*keys, "_at", "_reach")

    most = here.unionByName(last).unionByName(between).groupBy(*keys, F.col("_at").alias(start)).agg(F.max("_reach").alias("_reach"))
    return df.join(most, [*keys, start]).select(*df.columns, from_epoch_micros("_reach").alias("extended_end"))


def first_member(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    carry: Sequence[str] = ("dest_id",),
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per interval, the earliest later interval of the same key that starts
    inside it, as ``next_start``, ``next_end`` and ``next_<carry>``.

    The earliest start after ``start`` is simply the next interval in start
    order, found with ``with_neighbours`` (bucketed, so a hot key is split
    over many tasks); it is reported when it starts inside this one.
    """
    nxt = F.struct(F.col(start).alias("s"), F.col(end).alias("e"), *[F.col(c).alias(c) for c in carry])
    isl = with_neighbours(df, keys, start, next_value=nxt, next_out="_next", bucket_seconds=bucket_seconds)
    inside = F.col("_next.s") <= F.col(end)
    return isl.select(
        *[c for c in df.columns],
        F.when(inside, F.col("_next.s")).alias("next_start"),
        F.when(inside, F.col("_next.e")).alias("next_end"),
        *[F.when(inside, F.col(f"_next.{c}")).alias(f"next_{c}") for c in carry],
    )
