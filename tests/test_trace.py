"""The fate of export rows, on hand-built rows and against the clean trips.

The hand-built rows are made up for this test: one user's chain of two
overlapping trips, a key with three lengths, a key whose rows are all alike,
and a row without a user.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tripforge.operators.validate import EXPORT_COLUMNS
from tripforge.plans import export_jobs, trips

SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def _row(user, start, minutes):
    return ("202401", user, f"03/01/2024 {start}", "5", "A", "6", "B", f"0H {minutes}MIN 0SEG", "01/02/2024")


def test_fates_of_hand_built_rows(spark):
    rows = [_row("1", "08:00", 30), _row("1", "08:20", 5), _row("1", "08:20", 20), _row("1", "08:20", 50)]
    rows += [_row("1", "08:41", 5)] + [_row("2", "08:00", 9)] * 3 + [_row("", "08:00", 9)]
    got = Counter(
        (r.user_id, r.start_ts, r.duration_seconds // 60, r.fate, r.trip_start_ts)
        for r in trips.trace_trips(spark.createDataFrame(rows, SCHEMA)).collect()
    )
    at = {k: datetime(2024, 1, 3, 8, k) for k in (0, 20, 41)}
    # The second of three lengths (20 minutes) is kept and ends at 08:40.
    assert got == Counter(
        {
            (1, at[0], 30, "first", at[0]): 1,
            (1, at[20], 5, "duplicate", at[0]): 1,
            (1, at[20], 20, "merged", at[0]): 1,
            (1, at[20], 50, "duplicate", at[0]): 1,
            (1, at[41], 5, "first", at[41]): 1,
            (2, at[0], 9, "first", at[0]): 1,
            (2, at[0], 9, "duplicate", at[0]): 2,
        }
    )


def test_first_rows_are_the_clean_trips(spark, data_root):
    folder = f"{data_root}/sf0.001"
    traced = export_jobs.trace_export_rows(spark, folder).collect()
    clean = export_jobs.clean_trips(spark, folder).collect()
    first = Counter((r.user_id, r.start_ts, r.period, r.origin_id) for r in traced if r.fate == "first")
    assert first == Counter((r.user_id, r.start_ts, r.period, r.origin_id) for r in clean)
    assert len(traced) == export_jobs.export_to_trips(spark, folder).count()
    kept = Counter((r.user_id, r.start_ts) for r in traced if r.fate != "duplicate")
    assert set(kept.values()) == {1} and set(kept) == {(r.user_id, r.start_ts) for r in traced}
