"""Tests that compare graph algorithms with dense-matrix reference implementations."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from farebox.analytics import network
from tests.builders import collect_sorted_rows, silver_trips, trip


def ride(src: int | None, dst: int | None, minutes: int = 10, **overrides) -> dict:
    return trip(pulocationid=src, dolocationid=dst, minutes=minutes, **overrides)


INVALID_TRIPS = [ride(None, 1), ride(1, None), ride(1, 77, fare_amount=0.0)] * 3


def test_flow_rank_matches_exact_pagerank(spark):
    rng = random.Random(4)
    routes = [(rng.randrange(6), rng.randrange(8)) for _ in range(60)]
    routes += [(8, 8), (9, 10), (10, 9), (11, 9), (0, 7), (0, 6)]
    counts = np.zeros((12, 12))
    np.add.at(counts, tuple(zip(*routes)), 1)
    departures = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, counts / np.maximum(departures, 1), 1 / 12
    )
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )

    ranked_df = network.flow_rank(
        silver_trips(spark, [ride(*route) for route in routes] + INVALID_TRIPS)
    )

    zones, actual_departures, scores = zip(*collect_sorted_rows(ranked_df))
    assert zones == tuple(range(12))
    assert actual_departures == tuple(departures.ravel())
    assert scores == pytest.approx(expected, rel=1e-8)


def test_travel_times_match_floyd_warshall(spark):
    rng = random.Random(5)
    rides = [
        (rng.randrange(9), rng.randrange(9), rng.randint(1, 9)) for _ in range(190)
    ]
    rides += [(zone, zone + 1, 2) for zone in range(8, 14)] * 3 + [(9, 11, 4)] * 3
    durations = defaultdict(list)
    for src, dst, minutes in rides:
        durations[src, dst].append(minutes)
    edge_weights = {
        route: sorted(times)[(len(times) - 1) // 2]
        for route, times in durations.items()
        if len(times) >= 3 and route[0] != route[1]
    }
    shortest = {route: (minutes, 1) for route, minutes in edge_weights.items()}
    for via, src, dst in product(range(15), repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(candidate, shortest.get((src, dst), candidate))

    actual_df = network.travel_times(
        silver_trips(spark, [ride(*args) for args in rides] + INVALID_TRIPS)
    )

    assert collect_sorted_rows(actual_df) == [
        (*route, *shortest[route], edge_weights.get(route))
        for route in sorted(shortest)
    ]


def test_catchments_handle_long_chains_ending_in_long_cycles(spark):
    chain = [ride(zone, zone + 1) for zone in range(1, 30)] + [ride(30, 20)]
    catchments_df = network.catchments(
        silver_trips(spark, [*chain, ride(40, 40), *INVALID_TRIPS])
    )
    expected = [(zone, 1, 30) for zone in range(1, 31)] + [(40, 40, 1)]
    assert (
        collect_sorted_rows(
            catchments_df, "location_id", "catchment_id", "catchment_zones"
        )
        == expected
    )


@pytest.mark.parametrize(
    "analyse", [network.flow_rank, network.travel_times, network.catchments]
)
def test_result_is_empty_without_valid_trips(spark, analyse):
    assert analyse(silver_trips(spark, INVALID_TRIPS)).isEmpty()
