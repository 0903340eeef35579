"""Each job against an independent SQL formulation of the same result."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tripforge.plans import export_jobs, guard_jobs, interval_jobs
from tripforge.plans import reference_sql as R

CASES = [
    ("validation_report", export_jobs.validation_report, R.VALIDATION_REPORT_SQL),
    ("rejected_export_rows", export_jobs.rejected_export_rows, R.REJECTED_EXPORT_ROWS_SQL),
    ("export_to_trips", export_jobs.export_to_trips, R.EXPORT_TO_TRIPS_SQL),
    ("trip_end_times", export_jobs.trip_end_times, R.TRIP_END_TIMES_SQL),
    ("period_start_mismatch", export_jobs.period_start_mismatch, R.PERIOD_START_MISMATCH_SQL),
    ("duplicate_keys", export_jobs.duplicate_keys, R.DUPLICATE_KEYS_SQL),
    ("unique_key_trips", export_jobs.unique_key_trips, R.UNIQUE_KEY_TRIPS_SQL),
    ("duplicate_key_trips", export_jobs.duplicate_key_trips, R.DUPLICATE_KEY_TRIPS_SQL),
    ("distinct_trip_users", export_jobs.distinct_trip_users, R.DISTINCT_TRIP_USERS_SQL),
    ("second_row_per_key", export_jobs.second_row_per_key, R.SECOND_ROW_PER_KEY_SQL),
    ("resolve_duplicates", export_jobs.resolve_duplicates, R.RESOLVE_DUPLICATES_SQL),
    ("start_spelling_collisions", export_jobs.start_spelling_collisions, R.START_SPELLING_COLLISIONS_SQL),
    ("exact_duplicate_rows", export_jobs.exact_duplicate_rows, R.EXACT_DUPLICATE_ROWS_SQL),
    ("clean_trips", export_jobs.clean_trips, R.CLEAN_TRIPS_SQL),
    ("merge_transitive", interval_jobs.merge_transitive, R.MERGE_TRANSITIVE_SQL),
    ("merge_anchored", interval_jobs.merge_anchored, R.MERGE_ANCHORED_SQL),
    ("merge_pairwise", interval_jobs.merge_pairwise, R.MERGE_PAIRWISE_SQL),
    ("overlap_islands", interval_jobs.overlap_islands, R.OVERLAP_ISLANDS_SQL),
    ("busy_time_per_user", interval_jobs.busy_time_per_user, R.BUSY_TIME_PER_USER_SQL),
    ("island_size_histogram", interval_jobs.island_size_histogram, R.ISLAND_SIZE_HISTOGRAM_SQL),
    ("repair_stored_overlaps", interval_jobs.repair_stored_overlaps, R.REPAIR_STORED_OVERLAPS_SQL),
    ("overlap_pairs", interval_jobs.overlap_pairs, R.OVERLAP_PAIRS_SQL),
    ("stored_overlap_audit", interval_jobs.stored_overlap_audit, R.STORED_OVERLAP_AUDIT_SQL),
    ("overlap_counts", interval_jobs.overlap_counts, R.OVERLAP_COUNTS_SQL),
    ("extended_end", interval_jobs.extended_end, R.EXTENDED_END_SQL),
    ("first_overlap", interval_jobs.first_overlap, R.FIRST_OVERLAP_SQL),
    ("drop_covered_trips", interval_jobs.drop_covered_trips, R.DROP_COVERED_TRIPS_SQL),
    ("final_table_audit", interval_jobs.final_table_audit, R.FINAL_TABLE_AUDIT_SQL),
    ("start_conflicts", guard_jobs.start_conflicts, R.START_CONFLICTS_SQL),
    ("batch_self_conflicts", guard_jobs.batch_self_conflicts, R.BATCH_SELF_CONFLICTS_SQL),
    ("null_violations", guard_jobs.null_violations, R.NULL_VIOLATIONS_SQL),
    ("order_violations", guard_jobs.order_violations, R.ORDER_VIOLATIONS_SQL),
    ("key_violations", guard_jobs.key_violations, R.KEY_VIOLATIONS_SQL),
    ("parse_durations", export_jobs.parse_durations, R.PARSE_DURATIONS_SQL),
    ("parse_start_times", export_jobs.parse_start_times, R.PARSE_START_TIMES_SQL),
    ("normalize_duration_units", export_jobs.normalize_duration_units, R.NORMALIZE_DURATION_UNITS_SQL),
    ("duration_shape_digits", export_jobs.duration_shape_digits, R.DURATION_SHAPE_DIGITS_SQL),
    ("duration_shape_literal", export_jobs.duration_shape_literal, R.DURATION_SHAPE_LITERAL_SQL),
    ("drop_incomplete_trips", export_jobs.drop_incomplete_trips, R.DROP_INCOMPLETE_TRIPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anchored_merge_by_doubling_matches_reference_sql(spark, data_root, folder):
    """The pointer-doubling path for large islands, forced on every island."""
    from tripforge.operators import merge
    from tripforge.sources.tables import read_table

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    got = merge.merge_anchored(read_table(spark, data_dir, "trip_log"), scan_limit=0)
    assert_same(got, R.MERGE_ANCHORED_SQL, data_dir)
