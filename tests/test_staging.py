"""The staging migration on hand-built export rows.

The rows are made up for this test: a complete row, a repeated textual key
with three durations, two spellings of one instant, a row with a
non-numeric user id, a bad creation date, and an incomplete row.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from tripforge.functions import columns as C
from tripforge.operators import dedup
from tripforge.operators.validate import EXPORT_COLUMNS
from tripforge.plans import trips

ROWS = [
    ("202401", "1", "03/01/2024 08:00", "5", "A", "6", "B", "0H 5MIN 0SEG", "01/02/2024"),
    ("202401", "2", "03/01/2024 09:00", "5", "A", "6", "B", "0H 9MIN 0SEG", "01/02/2024"),
    ("202401", "2", "03/01/2024 09:00", "5", "A", "7", "C", "0H 10MIN 0SEG", "01/02/2024"),
    ("202401", "2", "03/01/2024 09:00", "5", "A", "8", "D", "1H 0MIN 0SEG", "01/02/2024"),
    ("202401", "3", "3/1/2024 9:00", "5", "A", "6", "B", "5MIN", "01/02/2024"),
    ("202401", "3", "03/01/2024 09:00", "5", "A", "6", "B", "100H 0MIN 0SEG", "01/02/2024"),
    ("202401", "", "03/01/2024 10:00", "5", "A", "6", "B", "0H 1MIN 0SEG", "01/02/2024"),
]
BAD = [
    ("202401", "ABC", "03/01/2024 11:00", "5", "A", "6", "B", "0H 1MIN 0SEG", "01/02/2024"),
    ("202401", "4", "03/01/2024 12:00", "5", "A", "6", "B", "0H 1MIN 0SEG", "31/02/2025"),
]
SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def test_lenient_staging(spark):
    raw = spark.createDataFrame(ROWS + BAD, SCHEMA)
    got = {(r.user_id, r.start_text): r for r in trips.stage_trips(raw, strict=False).collect()}
    # The incomplete row and the two untypable rows are gone; two spellings
    # of one instant stay two textual keys.
    assert set(got) == {(1, "03/01/2024 08:00"), (2, "03/01/2024 09:00"), (3, "3/1/2024 9:00"), (3, "03/01/2024 09:00")}
    # Second of three by duration: 9 min, 10 min, 60 min -> 10 min.
    assert got[(2, "03/01/2024 09:00")].duration == timedelta(minutes=10)
    assert got[(2, "03/01/2024 09:00")].dest_id == 7
    # Minutes-only and 100-hour durations type without a shape filter.
    assert got[(3, "3/1/2024 9:00")].duration == timedelta(minutes=5)
    assert got[(3, "03/01/2024 09:00")].duration == timedelta(hours=100)


def test_strict_staging_refuses_untypable_rows(spark):
    with pytest.raises(trips.StagingError):
        trips.stage_trips(spark.createDataFrame(ROWS + BAD, SCHEMA), strict=True)
    assert trips.stage_trips(spark.createDataFrame(ROWS, SCHEMA), strict=True).count() == 4


def test_literal_migration_ranks_duration_text(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.user_id, r.start_text): r for r in trips.clean_trips_literal(raw).collect()}
    # As text, "0H 10MIN 0SEG" < "0H 9MIN 0SEG" < "1H 0MIN 0SEG": the second is 9 min.
    assert got[(2, "03/01/2024 09:00")].duration_text == "0H 9MIN 0SEG"
    # The literal shape needs one or two characters before each unit.
    assert (3, "3/1/2024 9:00") not in got and (3, "03/01/2024 09:00") not in got


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_staging_matches_each_duration_once(spark):
    staged = trips.stage_trips(spark.createDataFrame(ROWS + BAD, SCHEMA), strict=False)
    assert _plan(staged).count(C.DURATION_GRAMMAR) == 1


def test_exact_duplicates_group_only_rows_whose_hash_repeats(spark):
    torn = (None, *ROWS[0][1:])
    # Equal but for a null in another column, which the hash does not tell apart.
    shifted = [(None, "1", *ROWS[0][2:]), ("1", None, *ROWS[0][2:])]
    raw = spark.createDataFrame([*ROWS, ROWS[1], ROWS[1], torn, torn, *shifted], SCHEMA)
    found = dedup.exact_duplicates(raw)
    assert {tuple(r) for r in found.collect()} == {(*ROWS[1], 3), (*torn, 3)}
    assert "LeftSemi" in _plan(found)
