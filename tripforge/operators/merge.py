"""Three ways to merge one user's overlapping trips.

* ``merge_transitive`` (temporal coalescing): every chain of overlapping
  trips becomes one trip.  Its output never overlaps, so it always passes a
  start-only insert guard.  This is the default merge.
* ``merge_anchored``: the earliest remaining trip absorbs the trips starting
  inside its *original* span and only its end grows; a trip starting in the
  added stretch survives as a later anchor.
* ``merge_pairwise``: runs of trips each overlapping the one before are cut
  into pairs (1-2, 3-4, ...); the first of a pair takes the second's end and
  destination if that end is not before its own and not after ``as_of``, and
  the second is dropped either way.

Rows of different islands (see ``intervals.with_islands``) never interact.
The transitive merge groups by island within each (key, day bucket) and then
joins the few islands that run over a bucket's end;
the pairwise merge needs only each trip's neighbours and its position in
its run, computed per (key, day bucket) with one small per-bucket summary;
the anchored merge is a scan per island.
Input must have non-null keys and starts, unique (keys, start), and
``end >= start``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripforge.functions.columns import epoch_micros, from_epoch_micros
from tripforge.operators.intervals import (
    BUCKET,
    DAY_SECONDS,
    in_touched_buckets,
    time_bucket,
    with_islands,
    with_next_start_after,
    with_prior_max,
)
from tripforge.operators.sequential import scan_groups
from tripforge.sources import sinks

ISLAND = "_island"


def _ordered(df: DataFrame, cols: dict[str, Column]) -> list[Column]:
    """Columns of ``df`` in their original order, replaced where given."""
    return [cols[c].alias(c) if c in cols else F.col(c) for c in df.columns]


def merge_transitive(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    last_cols: Sequence[str] = ("dest_id", "dest_name"),
    count_col: str | None = None,
    bucket_seconds: int = DAY_SECONDS,
    short: bool = False,
) -> DataFrame:
    """One row per island: earliest start, latest end; columns in
    ``last_cols`` from the trip that ends last (the later start winning
    ties); every other column from the island's first trip.  ``count_col``
    adds the number of trips merged.  ``short`` promises that no trip runs over
    more than a few buckets; ``df`` is then read only once."""
    last_cols = [c for c in last_cols if c in df.columns]
    first_cols = [c for c in df.columns if c not in (*keys, start, end, *last_cols)]
    # Trips that run into later buckets stand there too, so each bucket knows
    # by itself which of its trips open an island.
    rows = in_touched_buckets(df, None if short else df, start, end, bucket_seconds)
    in_bucket = W.partitionBy(*keys, BUCKET).orderBy(start)
    prior = F.max(end).over(in_bucket.rowsBetween(W.unboundedPreceding, -1))
    rows = rows.withColumns({"_own": F.col(BUCKET).eqNullSafe(time_bucket(start, bucket_seconds)), "_prior": prior})
    opens = F.col("_own") & (F.col("_prior").isNull() | (F.col(start) > F.col("_prior")))
    upto = in_bucket.rangeBetween(W.unboundedPreceding, W.currentRow)
    labelled = rows.withColumn(ISLAND, F.max(F.when(opens, F.col(start))).over(upto)).where("_own")
    pieces = labelled.groupBy(*keys, BUCKET, ISLAND).agg(
        F.min(start).alias("_start"),
        F.max(end).alias("_end"),
        F.min_by(F.struct(F.lit(0).alias("_"), *first_cols), F.col(start)).alias("_first"),
        F.max_by(F.struct(F.lit(0).alias("_"), *last_cols), F.struct(F.col(end), F.col(start))).alias("_last"),
        F.count(F.lit(1)).alias("_trips"),
    )
    # Stored, since two branches read them.  A piece that opens an island starts it.
    pieces = sinks.stage(pieces.withColumn("_opens", F.col(ISLAND).isNotNull()).drop(ISLAND)).withColumn(ISLAND, F.when(F.col("_opens"), F.col("_start"))).drop("_opens")
    # Only a bucket's first piece can continue an island and only its last one
    # can be continued, so few pieces are left to put together.
    whole = F.col(ISLAND).isNotNull() & (time_bucket("_end", bucket_seconds) == F.col(BUCKET))
    so_far = W.partitionBy(*keys).orderBy("_start").rowsBetween(W.unboundedPreceding, W.currentRow)
    joined = pieces.where(~whole).withColumn(ISLAND, F.max(ISLAND).over(so_far)).groupBy(*keys, ISLAND).agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.min_by("_first", "_start").alias("_first"),
        F.max_by("_last", F.struct("_end", "_start")).alias("_last"),
        F.sum("_trips").alias("_trips"),
    )
    merged = pieces.where(whole).drop(BUCKET).unionByName(joined)
    cols = {start: F.col("_start"), end: F.col("_end")}
    cols.update({c: F.col(f"_first.{c}") for c in first_cols})
    cols.update({c: F.col(f"_last.{c}") for c in last_cols})
    out = [cols[c].alias(c) if c in cols else F.col(c) for c in df.columns]
    if count_col:
        out.append(F.col("_trips").alias(count_col))
    return merged.select(*out)


def merge_pairwise(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    carry: Sequence[str] = ("dest_id", "dest_name"),
    as_of: datetime | Column | None = None,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Pairwise merge.  ``as_of`` defaults to the current local time."""
    carry = [c for c in carry if c in df.columns]
    if as_of is None:
        limit = F.localtimestamp()
    elif isinstance(as_of, Column):
        limit = as_of
    else:
        limit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    b = df.withColumn(BUCKET, time_bucket(start, bucket_seconds))
    in_bucket = W.partitionBy(*keys, BUCKET).orderBy(start)
    nxt = F.struct(F.col(start).alias("_s"), F.col(end).alias("_e"), *[F.col(c) for c in carry])
    # Per row, from its own bucket: previous end, next trip, row number, and
    # whether it breaks the run (starts after the previous trip's end).
    b = (
        b.withColumn("_lag_end", F.lag(end).over(in_bucket))
        .withColumn("_lead", F.lead(nxt).over(in_bucket))
        .withColumn("_rn", F.row_number().over(in_bucket))
    )
    local_break = F.col(start) > F.col("_lag_end")
    # Per (key, bucket): first start, last end, first trip, size and the
    # last row number that breaks a run inside the bucket.  A window over
    # the buckets of each key (a small table) turns these into what each
    # bucket needs from the buckets before and after it.
    summary = b.groupBy(*keys, BUCKET).agg(
        F.min(start).alias("_first_start"),
        F.max_by(F.col(end), F.col(start)).alias("_last_end"),
        F.min_by(nxt, F.col(start)).alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(local_break, F.col("_rn"))).alias("_local_last_break"),
    )
    over = W.partitionBy(*keys).orderBy(BUCKET)
    summary = (
        summary.withColumn("_prev_last_end", F.lag("_last_end").over(over))
        .withColumn("_next_first", F.lead("_first").over(over))
        .withColumn(
            "_offset", F.coalesce(F.sum("_rows").over(over.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        )
    )
    first_breaks = F.col("_prev_last_end").isNull() | (F.col("_first_start") > F.col("_prev_last_end"))
    last_break_pos = F.col("_offset") + F.coalesce(
        F.col("_local_last_break"), F.when(first_breaks, F.lit(1))
    )
    summary = summary.withColumn(
        "_carry_break", F.max(last_break_pos).over(over.rowsBetween(W.unboundedPreceding, -1))
    ).select(*keys, BUCKET, "_prev_last_end", "_next_first", "_offset", "_carry_break")
    j = b.join(summary, [*keys, BUCKET], "inner")
    prev_end = F.coalesce(F.col("_lag_end"), F.col("_prev_last_end"))
    j = j.withColumn("_pos", F.col("_offset") + F.col("_rn")).withColumn(
        "_break", prev_end.isNull() | (F.col(start) > prev_end)
    )
    upto = in_bucket.rowsBetween(W.unboundedPreceding, 0)
    run_first = F.greatest(F.col("_carry_break"), F.max(F.when(F.col("_break"), F.col("_pos"))).over(upto))
    j = j.withColumn("_run_first", run_first)
    # The next trip is the partner when it continues this trip's run; odd
    # positions in a run are the first of a pair.
    partner = F.coalesce(F.col("_lead"), F.col("_next_first"))
    firsts = j.where((F.col("_pos") - F.col("_run_first")) % 2 == 0).withColumn(
        "_partner", F.when(partner.getField("_s") <= F.col(end), partner)
    )
    takes = (
        F.col("_partner").isNotNull()
        & (F.col(end) <= F.col("_partner._e"))
        & (F.col("_partner._e") <= limit)
    )
    cols = {end: F.when(takes, F.col("_partner._e")).otherwise(F.col(end))}
    cols.update({c: F.when(takes, F.col(f"_partner.{c}")).otherwise(F.col(c)) for c in carry})
    return firsts.select(*_ordered(df, cols))


def _ns(series: pd.Series) -> np.ndarray:
    return series.to_numpy(dtype="datetime64[ns]").view("int64")


def _anchored_step(end: str, start: str, count_col: str | None = None):
    """One batch of the anchored fold.  State: the open anchor (a one-row
    frame), its original end, its extended end and the trips it absorbed."""

    def step(pdf: pd.DataFrame, group_start: np.ndarray, state):
        s, e = _ns(pdf[start]), _ns(pdf[end])
        carried, original_end, carried_ext, carried_count = state if state is not None else (None, None, None, 0)
        ext = e.copy()
        count = np.zeros(len(pdf), dtype="int64")
        anchors: list[int] = []
        current = -1
        for i in range(len(pdf)):
            if group_start[i] or original_end is None or s[i] > original_end:
                anchors.append(i)
                current = i
                original_end = e[i]
            elif current == -1:
                carried_ext = max(carried_ext, e[i])
                carried_count += 1
            else:
                ext[current] = max(ext[current], e[i])
                count[current] += 1
        pieces = []
        if current == -1:
            new_state = (carried, original_end, carried_ext, carried_count)
        else:
            if carried is not None:
                pieces.append(_merged_rows(carried, end, [carried_ext], count_col, [carried_count]))
            closed = anchors[:-1]
            if closed:
                pieces.append(_merged_rows(pdf.iloc[closed], end, ext[closed], count_col, count[closed]))
            new_state = (pdf.iloc[[current]].reset_index(drop=True), original_end, ext[current], count[current])
        out = pd.concat(pieces, ignore_index=True) if pieces else pdf.iloc[:0]
        return out.drop(columns=[ISLAND]), new_state

    def finish(state):
        if state is None or state[0] is None:
            return None
        carried, _, carried_ext, carried_count = state
        return _merged_rows(carried, end, [carried_ext], count_col, [carried_count]).drop(columns=[ISLAND])

    return step, finish


def _merged_rows(rows: pd.DataFrame, end: str, ends, count_col: str | None, counts) -> pd.DataFrame:
    out = rows.reset_index(drop=True).copy()
    out[end] = pd.to_datetime(np.asarray(ends, dtype="int64"))
    if count_col:
        out[count_col] = np.asarray(counts, dtype="int64")
    return out


# Islands with more trips than this are merged bucket by bucket instead of by
# one sequential scan, so no single task walks a very large island.
ANCHORED_SCAN_LIMIT = 200_000

# Stands for "no later trip" where a null would turn whole numbers into floats.
_NONE = -(2**63)


def _leaving(pdf: pd.DataFrame, group_start: np.ndarray, state):
    """One batch of a bucket, latest start first: the first anchor outside the
    bucket on the chain from each trip.  State: the same of all later trips."""
    out = []
    for new, at, following in zip(group_start.tolist(), pdf["_at"].tolist(), pdf["_next"].tolist(), strict=True):
        if new:
            state = {}
        state[at] = state.get(following, following)
        out.append(state[at])
    return pdf.drop(columns=["_next", "_back"]).assign(_leave=out), state


def _anchor_runs(pdf: pd.DataFrame, group_start: np.ndarray, until):
    """One batch of a bucket in start order: a row for each anchor with the
    trips up to the next one, and for trips before the first anchor.  State:
    the original end of the open anchor."""
    opens = np.zeros(len(pdf), dtype=bool)
    ends = pdf["_until"].to_numpy()
    for i, (new, at, end, enters) in enumerate(zip(group_start.tolist(), pdf["_at"].tolist(), ends.tolist(), pdf["_enters"].tolist(), strict=True)):
        if new:
            until = None
        if enters or (until is not None and at > until):
            opens[i] = True
            until = end
    begins = opens | group_start
    begins[0] = True
    first = np.flatnonzero(begins)
    runs = pdf.iloc[first].drop(columns=["_until", "_enters"])
    return runs.assign(_opens=opens[first], _reach=np.maximum.reduceat(ends, first), _trips=np.diff(first, append=len(pdf))), until


def _entered_anchors(leaves: DataFrame, heads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The anchors at which a chain enters a bucket, and the ``heads``.

    Only trips at which some chain could enter a bucket take part, a small share
    of all.  Jump tables over 1, 2, 4, ... buckets are built by joining the
    previous table with itself until every jump leaves the last bucket; then the
    heads are expanded level by level from the largest jump down.  The number of
    steps grows with the logarithm of the number of buckets.
    """
    can_enter = leaves.where(F.col("_leave") != _NONE).select(*keys, F.col("_leave").alias("_at")).unionByName(heads).distinct()
    levels = [sinks.materialize(leaves.join(can_enter, [*keys, "_at"], "left_semi").where(F.col("_leave") != _NONE).select(*keys, "_at", "_leave"))]
    while not levels[-1].isEmpty():
        further = levels[-1].select(*keys, F.col("_at").alias("_leave"), F.col("_leave").alias("_further"))
        levels.append(sinks.materialize(levels[-1].join(further, [*keys, "_leave"]).select(*keys, "_at", F.col("_further").alias("_leave"))))
    anchors = heads
    for jump in reversed(levels[:-1]):
        images = anchors.join(jump, [*keys, "_at"]).select(*keys, F.col("_leave").alias("_at"))
        anchors = sinks.materialize(anchors.unionByName(images).distinct())
    return anchors


def _anchors_by_bucket(isl: DataFrame, keys: Sequence[str], start: str, end: str, bucket_seconds: int) -> DataFrame:
    """The anchors of the islands in ``isl`` (which carries ``ISLAND``) as
    (keys, ``_at``), with ``_reach``, the greatest end among each anchor and the
    trips it absorbs, and their number ``_absorbed``.  Times are microseconds.

    The anchor after an anchor is the first trip starting after its original
    end.  One scan per (key, bucket) tells for every trip where a chain through
    it would leave the bucket, so that chains are followed over buckets and not
    over trips (``_entered_anchors``).  With the anchor known at which each
    bucket is entered, a second scan marks the others, all buckets in parallel.
    A task holds two numbers for each trip of one key and bucket.
    """
    types = ", ".join(f"`{k}` {isl.schema[k].dataType.simpleString()}" for k in keys) + f", {BUCKET} long, _at long"
    spans = with_next_start_after(isl.select(*keys, start, end), keys, start, end, "_following", bucket_seconds).select(
        *keys,
        time_bucket(start, bucket_seconds).alias(BUCKET),
        epoch_micros(start).alias("_at"),
        epoch_micros(end).alias("_until"),
        F.coalesce(epoch_micros("_following"), F.lit(_NONE)).alias("_next"),
    )
    back = spans.withColumn("_back", -F.col("_at"))
    leaves = sinks.materialize(scan_groups(back, [*keys, BUCKET], ["_back"], _leaving, lambda state: None, f"{types}, _until long, _leave long"))
    heads = isl.where(F.col(start) == F.col(ISLAND)).select(*keys, epoch_micros(start).alias("_at"))
    entered = _entered_anchors(leaves, heads, keys).withColumn("_enters", F.lit(True))
    marked = leaves.drop("_leave").join(entered, [*keys, "_at"], "left").select(*keys, BUCKET, "_at", "_until", F.coalesce("_enters", F.lit(False)).alias("_enters"))
    runs = scan_groups(marked, [*keys, BUCKET], ["_at"], _anchor_runs, lambda state: None, f"{types}, _opens boolean, _reach long, _trips long")
    # Trips before a bucket's first anchor belong to the last one before it.
    owned = with_prior_max(sinks.materialize(runs), keys, ["_at"], F.when(F.col("_opens"), F.col("_at")), "_anchor", inclusive=True)
    return owned.groupBy(*keys, F.col("_anchor").alias("_at")).agg(F.max("_reach").alias("_reach"), (F.sum("_trips") - 1).alias("_absorbed"))


def merge_anchored(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_seconds: int = DAY_SECONDS,
    scan_limit: int = ANCHORED_SCAN_LIMIT,
    count_col: str | None = None,
) -> DataFrame:
    """Anchored merge.  The next anchor after an anchor is the first trip
    starting after its original end; every island's first trip is an
    anchor.  Islands of at most ``scan_limit`` trips follow the chain with a
    sequential scan in start order whose state is only the open anchor;
    larger islands are scanned bucket by bucket (``_anchors_by_bucket``), and
    each anchor's end becomes the greatest end among it and the trips up to the
    next anchor.  ``count_col`` adds the number of trips each anchor absorbed."""
    # Labelled once and checkpointed: the sizes and both ways to merge read it.
    isl = sinks.materialize(with_islands(df, keys, start, end, ISLAND, bucket_seconds))
    sizes = isl.groupBy(*keys, ISLAND).agg(F.count(F.lit(1)).alias("_island_rows"))
    big = sizes.where(F.col("_island_rows") > scan_limit).select(*keys, ISLAND)
    step, finish = _anchored_step(end, start, count_col)
    schema = StructType([*df.schema.fields, *([StructField(count_col, LongType())] if count_col else [])])
    scanned = scan_groups(isl.join(big, [*keys, ISLAND], "left_anti"), [*keys, ISLAND], [start], step, finish, schema)
    if big.limit(1).count() == 0:
        return scanned
    large = isl.join(big, [*keys, ISLAND], "left_semi")
    anchors = _anchors_by_bucket(large, keys, start, end, bucket_seconds)
    rows = large.withColumn("_at", epoch_micros(start)).join(anchors, [*keys, "_at"])
    absorbed = [F.col("_absorbed").alias(count_col)] if count_col else []
    merged = rows.select(*_ordered(df, {end: from_epoch_micros("_reach")}), *absorbed)
    return scanned.unionByName(merged)
