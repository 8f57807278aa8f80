"""Tests for deduplication, reversal matching and reissue diffs on trips with no primary key."""

import math

from farebox.operators import matching
from tests.builders import create_raw_trips, collect_sorted_rows, trip


def make_reversal(**overrides) -> dict:
    return trip(fare_amount=-10.0, total_amount=-17.75, **overrides)


def test_deduplication_matches_nulls_and_nan_and_is_case_sensitive(spark):
    null_and_nan = {"vendorid": None, "tip_amount": math.nan}
    trips = [
        trip(**null_and_nan, source_month="2025-02"),
        trip(**null_and_nan),
        trip(**null_and_nan),
        trip(),
    ]
    deduplicated_df = matching.deduplicate_trips(
        create_raw_trips(spark, [*trips, trip(store_and_fwd_flag="n")])
    )

    actual = collect_sorted_rows(
        deduplicated_df, "record_id", "source_month", "copies", "months_seen"
    )

    assert actual == [(1, "2025-02", 3, 2), (4, "2025-01", 1, 1), (5, "2025-01", 1, 1)]
    assert matching.deduplicate_trips(deduplicated_df).count() == 3


def test_original_matches_at_most_one_reversal(spark):
    trips = [
        make_reversal(),
        trip(passenger_count=0),
        make_reversal(),
        trip(),
        make_reversal(),
    ]
    assert collect_sorted_rows(
        matching.match_reversals(create_raw_trips(spark, trips))
    ) == [
        (1, 2, 17.75, False),
        (3, 4, 17.75, True),
        (5, None, 17.75, None),
    ]


def test_reversal_with_null_join_key_is_unmatched(spark):
    raw_df = create_raw_trips(
        spark, [trip(vendorid=None), make_reversal(vendorid=None)]
    )
    assert collect_sorted_rows(
        matching.match_reversals(raw_df), "reversal_id", "original_id"
    ) == [(2, None)]


def test_reissue_diff_reports_last_occurrences_of_excess_rows(spark):
    common_trip = trip(vendorid=None)
    corrected_trip = trip(tip_amount=3.0)
    current_df = create_raw_trips(
        spark, [common_trip] * 4 + [trip(), trip(source_month="2025-02")]
    )
    reissued_df = create_raw_trips(spark, [corrected_trip, common_trip])

    changes = collect_sorted_rows(
        matching.diff_reissued_trips(current_df, reissued_df),
        "change_kind",
        "record_id",
    )

    assert changes == [
        ("added", 1),
        *(("removed", record_id) for record_id in (2, 3, 4, 5)),
    ]
