"""Test trip validation rules and derived columns for the silver layer."""

import pytest

from farebox.operators import cleansing
from farebox.operators.cleansing import BOUNDARY_RULES, ELAPSED_RULES, TripRules
from farebox.schemas import DROPOFF
from tests.builders import (
    at,
    collect_column,
    create_raw_trips,
    collect_sorted_rows,
    trip,
)


def make_trip_between(start: str, end: str) -> dict:
    return trip(at(start), **{DROPOFF: at(end)})


# Each case is (trip, verdict under BOUNDARY_RULES, verdict under ELAPSED_RULES).
CLASSIFICATION_CASES = [
    (trip(), "clean", "clean"),
    (make_trip_between("10:00:50", "10:01:10"), "clean", "invalid"),
    (make_trip_between("10:00:00", "10:00:59"), "invalid", "invalid"),
    (make_trip_between("10:00:00.9", "10:01:00.1"), "clean", "clean"),
    (make_trip_between("10:00:00", "14:00:00"), "clean", "clean"),
    (make_trip_between("10:00:00", "14:00:30"), "clean", "invalid"),
    (make_trip_between("10:00:00", "09:50:00"), "invalid", "invalid"),
    (trip(**{DROPOFF: None}), "undecided", "undecided"),
    (trip(passenger_count=6), "clean", "clean"),
    (trip(passenger_count=0), "invalid", "invalid"),
    (trip(passenger_count=7), "invalid", "invalid"),
    (trip(passenger_count=None), "undecided", "undecided"),
    (trip(passenger_count=None, fare_amount=-1.0), "invalid", "invalid"),
    (trip(trip_distance=0.0), "invalid", "invalid"),
    (trip(pulocationid=None), "invalid", "invalid"),
    (trip(pulocationid=999), "clean", "clean"),
    (trip(tip_amount=None), "clean", "clean"),
]


@pytest.mark.parametrize(
    ("rules", "position"), [(BOUNDARY_RULES, 1), (ELAPSED_RULES, 2)]
)
def test_silver_quarantine_and_summary_classify_trips_consistently(
    spark, rules, position
):
    raw_df = create_raw_trips(spark, [case[0] for case in CLASSIFICATION_CASES])
    expected = [case[position] for case in CLASSIFICATION_CASES]

    clean_df = cleansing.clean_trips(raw_df, rules).selectExpr(
        "record_id", "'clean' AS verdict"
    )
    rejected_df = cleansing.get_rejected_trips(raw_df, rules).select(
        "record_id", "verdict"
    )
    summary_df = cleansing.summarize_cleaning(raw_df, rules).drop("generated_at")

    assert (
        collect_column(clean_df.union(rejected_df), "verdict", by="record_id")
        == expected
    )
    assert collect_sorted_rows(summary_df) == [
        (len(expected), expected.count("invalid"), expected.count("clean"))
    ]


def test_only_cbd_congestion_fee_defaults_to_zero(spark):
    raw_df = create_raw_trips(
        spark, [trip(), trip(cbd_congestion_fee=None), trip(tolls_amount=None)]
    )
    revenue = collect_column(
        cleansing.clean_trips(raw_df), "gross_revenue", by="record_id"
    )
    assert revenue == [15.25, 14.5, None]


def test_cleans_older_schema_with_missing_fee_columns(spark):
    raw_df = create_raw_trips(spark, [trip()]).drop("cbd_congestion_fee", "airport_fee")
    assert collect_sorted_rows(
        cleansing.clean_trips(raw_df), "gross_revenue", "airport_fee"
    ) == [(14.5, None)]


def test_rejected_rows_list_failed_and_unknown_rules_in_order(spark):
    invalid_trip = trip(
        dolocationid=None, trip_distance=0.0, fare_amount=None, passenger_count=None
    )
    rejected_df = cleansing.get_rejected_trips(create_raw_trips(spark, [invalid_trip]))
    reasons = collect_sorted_rows(rejected_df, "failed_rules", "unknown_rules")
    assert reasons == [("distance,dropoff_zone", "fare,passengers")]


def test_summary_of_empty_input_has_null_invalid_count(spark):
    summary_df = cleansing.summarize_cleaning(create_raw_trips(spark, []))
    assert collect_sorted_rows(summary_df.drop("generated_at")) == [(0, None, 0)]


def test_validation_bounds_are_configurable(spark):
    raw_df = create_raw_trips(spark, [trip(passenger_count=8, minutes=300)])
    assert (
        cleansing.clean_trips(
            raw_df, TripRules(passengers=(1, 8), minutes=(1, 300))
        ).count()
        == 1
    )


def test_unknown_duration_mode_raises():
    with pytest.raises(ValueError, match="duration"):
        TripRules(duration="rounded")
