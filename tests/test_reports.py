"""Edge cases for reports and audits, using datasets small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from farebox.analytics import demand, fares, for_hire
from farebox.operators import marts
from farebox.operators.cleansing import clean_trips
from farebox.operators.datasets import conform_trips, rename_green_timestamps
from farebox.operators.envelopes import parse_valid_headers
from farebox.quality import audits, profiles
from tests.builders import (
    MORNING,
    at,
    create_dataframe,
    messages,
    create_raw_trips,
    collect_sorted_rows,
    silver_trips,
    trip,
    zones,
)


def test_peak_concurrency_includes_pickup_and_excludes_dropoff(spark):
    trips = [
        trip(at("10:10"), minutes=20),
        trip(at("10:30"), minutes=150),
        trip(at("12:20:00.000001"), minutes=5),
        trip(at("12:40"), minutes=20),
    ]
    assert collect_sorted_rows(
        demand.compute_peak_concurrency(silver_trips(spark, trips))
    ) == [
        (at("10:00"), 1, at("10:10")),
        (at("11:00"), 1, at("11:00")),
        (at("12:00"), 2, at("12:20:00.000001")),
    ]


def test_7day_mean_includes_days_without_trips(spark):
    trips = silver_trips(
        spark, [trip(MORNING + timedelta(day)) for day in (0, 0, 6, 7)]
    )
    trend = collect_sorted_rows(
        demand.compute_daily_trend(trips), "pickup_day", "trips_7day_mean", "week_ratio"
    )
    assert [row[1:] for row in trend] == [(2 / 7, None), (3 / 7, None), (2 / 7, 0.5)]


def test_surge_baseline_uses_exactly_four_previous_weeks(spark):
    weeks_ago = [0] * 6 + [1] * 4 + [4] * 4 + [5] * 4
    trips = silver_trips(
        spark, [trip(MORNING - timedelta(weeks=weeks)) for weeks in weeks_ago]
    )
    assert collect_sorted_rows(demand.detect_demand_surges(trips)) == [
        (1, MORNING, 6, 2.0, 2)
    ]


def test_busiest_zones_include_ties_at_cutoff(spark):
    trips = silver_trips(spark, [trip(pulocationid=1), trip(pulocationid=2)])
    busiest_df = demand.rank_busiest_zones(trips, zones(spark), top=1)
    assert collect_sorted_rows(busiest_df, "trips_rank", "day_share") == [(1, 0.5)] * 2


def test_any_deviation_on_flat_fare_route_is_an_outlier(spark):
    flat_fare_trips = [trip(fare_amount=fare) for fare in [69.99, 70.01] + [70.0] * 6]
    low_volume_trips = [row | {"dolocationid": 3} for row in flat_fare_trips[:7]]
    outliers = fares.detect_fare_outliers(
        silver_trips(spark, flat_fare_trips + low_volume_trips)
    )
    assert collect_sorted_rows(outliers, "record_id", "side") == [
        (1, "low"),
        (2, "high"),
    ]


def test_duplicate_reversal_refunds_only_one_trip(spark):
    reversal = trip(fare_amount=-10.0, total_amount=-17.75)
    raw_df = create_raw_trips(
        spark, [trip(), trip(), trip(passenger_count=2), reversal, reversal]
    )
    assert collect_sorted_rows(audits.compute_overstated_revenue(raw_df)) == [
        (MORNING.date(), 3, 1, 1, 45.75, 15.25, 15.25, 15.25)
    ]


def test_drift_is_fraction_of_rows_that_changed_bins(spark):
    march_trips = [
        trip(source_month="2025-03", fare_amount=fare)
        for fare in (10.0, 9.99, 50.0, None)
    ]
    drift = profiles.measure_drift(
        create_raw_trips(spark, [trip(), *march_trips]), ["fare_amount", "vendorid"]
    )
    assert collect_sorted_rows(drift) == [
        ("2025-03", "fare_amount", "2025-01", pytest.approx(0.5)),
        ("2025-03", "vendorid", "2025-01", 0.0),
    ]


def test_nan_fare_counts_toward_route_size_and_ranks_last(spark):
    trips = [trip(fare_amount=fare) for fare in [10.0] * 6 + [500.0, math.nan]]
    assert collect_sorted_rows(
        fares.detect_fare_outliers(silver_trips(spark, trips))
    ) == [
        (7, 1, 2, 50_000, 1000, 1000, "high"),
        (8, 1, 2, None, 1000, 1000, "high"),
    ]


@pytest.fixture
def green(spark):
    trips = [
        trip(),
        trip(at("10:59"), passenger_count=3, trip_distance=4.0),
        trip(minutes=241),
    ]
    column_renames = {
        f"tpep_{event}_datetime": f"lpep_{event}_datetime"
        for event in ("pickup", "dropoff")
    }
    return (
        create_raw_trips(spark, trips)
        .withColumnsRenamed(column_renames)
        .drop("airport_fee")
    )


@pytest.fixture
def fhv(spark):
    schema = (
        "record_id long, dispatching_base_num string, affiliated_base_number string, sr_flag int, "
        "pulocationid int, dropoff_datetime timestamp_ntz"
    )
    rows = [
        (1, "B1", "b1 ", 1, 7, at("10:10")),
        (2, " b1", "B2", None, None, at("10:30")),
        (3, "B1", None, None, 7, at("09:00")),
        (4, "", "B2", None, 7, None),
    ]
    pickup_expr = f"TIMESTAMP_NTZ '{MORNING}' AS pickup_datetime"
    return create_dataframe(spark, schema, rows).selectExpr(
        "*", "'2025-01' AS source_month", pickup_expr
    )


def test_green_trips_use_yellow_cleansing_rules(spark, green):
    hourly_df = marts.zone_hourly_metrics(
        clean_trips(rename_green_timestamps(green)), zones(spark)
    )
    assert collect_sorted_rows(hourly_df) == [
        (MORNING, "North", "Harbour", 2, 4, 6.0, 3.0, 30.5, 1.5, 4.0, 0)
    ]


def test_base_activity_groups_by_normalized_base_code(fhv):
    assert collect_sorted_rows(for_hire.summarize_base_activity(fhv)) == [
        ("2025-01", None, 1, 0, 0, 0, 1, None),
        ("2025-01", "B1", 3, 1, 1, 1, 1, 20.0),
    ]


def test_conform_trips_fills_missing_columns_with_null(spark, green, fhv):
    trips = conform_trips(create_raw_trips(spark, [trip()]), green, fhv)
    assert collect_sorted_rows(
        trips, "dataset", "dispatching_base_num", "trip_minutes", "gross_revenue"
    ) == [
        ("fhv", " b1", 30, None),
        ("fhv", "B1", 10, None),
        *[("green", None, 10, 15.25)] * 2,
        ("yellow", None, 10, 15.25),
    ]
