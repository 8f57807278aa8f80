"""Tests for the gold metrics and zone dimension, using datasets small enough to verify by hand."""

from datetime import timedelta

from farebox.operators import marts
from tests.builders import (
    MORNING,
    at,
    collect_column,
    collect_sorted_rows,
    silver_trips,
    trip,
    zones,
)


def test_zone_name_trimming_strips_spaces_but_keeps_tabs(spark):
    names = [" Old Town ", "\tDocks", "  ", None, "N/A"]
    trimmed_df = zones(
        spark,
        [(location_id, "North", name, None) for location_id, name in enumerate(names)],
    )
    assert collect_column(trimmed_df, "zone", by="location_id") == [
        "Old Town",
        "\tDocks",
        "",
        None,
        "N/A",
    ]


def test_zone_hour_totals(spark):
    trips = [
        trip(at("10:00:00")),
        trip(
            at("10:59:59"),
            passenger_count=3,
            trip_distance=4.0,
            ratecodeid=2,
            tip_amount=None,
        ),
        trip(at("11:00:00"), ratecodeid=None, tip_amount=None, cbd_congestion_fee=None),
    ]
    assert collect_sorted_rows(
        marts.zone_hourly_metrics(silver_trips(spark, trips), zones(spark))
    ) == [
        (at("10:00"), "North", "Harbour", 2, 4, 6.0, 3.0, 15.25, 1.5, 2.0, 1),
        (at("11:00"), "North", "Harbour", 1, 1, 2.0, 2.0, None, 0.0, None, 0),
    ]


def test_zone_metrics_merge_equal_names_fan_out_duplicate_ids_and_drop_unmatched_ids(
    spark,
):
    lookup = [
        (1, "N", "Twin"),
        (2, "N", "Twin "),
        (3, "N", "Again"),
        (3, "N", "Again"),
        (4,),
    ]
    trips = silver_trips(spark, [trip(pulocationid=zone) for zone in (1, 2, 3, 4, 5)])
    hourly_df = marts.zone_hourly_metrics(trips, zones(spark, lookup))
    assert collect_sorted_rows(hourly_df, "pickup_zone", "trips") == [
        (None, 1),
        ("Again", 2),
        ("Twin", 2),
    ]


def test_unmapped_payment_codes_are_grouped_separately_from_unknown(spark):
    trips = silver_trips(spark, [trip(payment_type=code) for code in (0, 9, None, 5)])
    metrics = marts.payment_type_metrics(trips)
    assert collect_sorted_rows(metrics, "description", "trips") == [
        (None, 3),
        ("Unknown", 1),
    ]


def test_fare_per_mile_is_mean_of_ratios(spark):
    trips = silver_trips(spark, [trip(trip_distance=1.0), trip(trip_distance=10.0)])
    assert marts.payment_type_metrics(trips).first().fare_per_mile == 5.5


def test_latest_hours_window_bounds_are_inclusive(spark):
    trips = silver_trips(
        spark, [trip(MORNING + timedelta(hours=hour)) for hour in range(200)]
    )
    latest_df = marts.filter_latest_hours(
        marts.zone_hourly_metrics(trips, zones(spark))
    )
    expected = [(MORNING + timedelta(hours=hour),) for hour in range(31, 200)]
    assert collect_sorted_rows(latest_df, "pickup_hour") == expected
