"""Compare sketch estimates with exact results computed in Python."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from farebox.analytics import sketches
from tests.builders import (
    MORNING,
    collect_column,
    collect_sorted_rows,
    silver_trips,
    trip,
)


@pytest.fixture(scope="module")
def trips(spark):
    """Build trips from two busy months (a third flat-fare), a single-trip month and invalid rows."""
    rng = random.Random(6)
    rows = [
        trip(
            MORNING + timedelta(days=rng.choice([0, 1, 2, 6, 7, 20])),
            minutes=rng.randint(1, 90),
            source_month=rng.choice(["2025-01", "2025-02"]),
            fare_amount=70.0 if rng.random() < 1 / 3 else rng.lognormvariate(3, 1),
            trip_distance=rng.expovariate(0.3),
            pulocationid=rng.randint(1, 120),
            dolocationid=rng.randint(1, 120),
        )
        for _ in range(20_000)
    ]
    isolated_trip = trip(MORNING - timedelta(days=5000), source_month="2025-03")
    return silver_trips(
        spark, [*rows, isolated_trip, trip(fare_amount=None), trip(pulocationid=None)]
    )


def test_quantile_rank_error_is_within_half_a_percent(trips):
    rows = trips.select(
        "source_month", "fare_amount", "trip_distance", "trip_minutes"
    ).collect()
    estimates = collect_sorted_rows(sketches.estimate_monthly_quantiles(trips))

    assert len(estimates) == 4 * 3 * 5
    for month, measure, pct, row_count, estimate in estimates:
        values = sorted(row[measure] for row in rows if month in (None, row[0]))
        min_rank = max(math.floor((pct / 100 - 0.005) * row_count), 1)
        max_rank = min(math.ceil((pct / 100 + 0.005) * row_count), row_count)
        assert row_count == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_nan_ranks_above_every_number(spark):
    fares = [*map(float, range(1, 81)), *[math.nan] * 20]
    trips = silver_trips(spark, [trip(fare_amount=fare) for fare in fares]).repartition(
        20
    )
    quantiles = sketches.estimate_monthly_quantiles(trips, ["fare_amount"]).filter(
        "source_month IS NULL"
    )
    expected = pytest.approx([25, 50, 75, math.nan, math.nan], abs=1, nan_ok=True)
    assert collect_column(quantiles, "estimate", by="pct") == expected


def test_route_estimates_are_within_five_percent(trips):
    routes_by_day = defaultdict(list)
    for pickup_ts, *route in trips.select(
        "pickup_ts", "pulocationid", "dolocationid"
    ).collect():
        routes_by_day[pickup_ts.date()].append(tuple(route))

    estimates = collect_sorted_rows(sketches.estimate_distinct_routes(trips))

    assert [row[:2] for row in estimates] == [
        (day, len(routes_by_day[day])) for day in sorted(routes_by_day)
    ]
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_routes = {
            route
            for lag in range(7)
            for route in routes_by_day.get(day - timedelta(lag), [])
        }
        assert daily_estimate == pytest.approx(
            len(set(routes_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_routes), rel=0.05, abs=2)


def test_route_estimates_ignore_duplicates_and_row_order(trips):
    columns = ("pickup_day", "routes", "routes_7day")
    expected = collect_sorted_rows(
        sketches.estimate_distinct_routes(trips.coalesce(1)), *columns
    )
    assert (
        collect_sorted_rows(
            sketches.estimate_distinct_routes(trips.union(trips).repartition(9)),
            *columns,
        )
        == expected
    )
