"""Tests that check row positions, pagination, ranks, quantiles and batching against brute force."""

import math
import random
from fractions import Fraction

import pytest

from farebox.operators import ordering
from farebox.operators.quantiles import exact_quantiles
from tests.builders import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def ids() -> dict[str, list[int]]:
    """Return dense IDs around block boundaries, sparse IDs over all 64 bits, and a single ID."""
    rng = random.Random(1)
    sparse_ids = {rng.randrange(-(2**63), 2**63) for _ in range(200)} | {
        -(2**63),
        2**63 - 1,
    }
    dense_ids = {
        boundary + delta
        for boundary in (0, 2**16, 2**40)
        for delta in range(-40, 40, 3)
    }
    return {"dense": sorted(dense_ids), "scattered": sorted(sparse_ids), "single": [5]}


def create_id_dataframe(spark, ids):
    rows = [
        (group, row_id)
        for group, group_ids in ids.items()
        for row_id in reversed(group_ids)
    ]
    return create_dataframe(spark, "name string, id bigint", rows).repartition(5)


def get_expected_positions(ids) -> list[tuple]:
    return [
        (name, row_id, position)
        for name in ids
        for position, row_id in enumerate(ids[name])
    ]


def test_positions_have_no_gaps(spark, ids):
    numbered_df = ordering.with_position(
        create_id_dataframe(spark, ids), ["name"], "id"
    )
    assert collect_sorted_rows(
        numbered_df, "name", "id", "row_position"
    ) == get_expected_positions(ids)


@pytest.mark.parametrize(("offset", "limit"), [(0, 1), (10, 45), (190, 100), (3, 0)])
def test_pagination_applies_offset_and_limit_per_group(spark, ids, offset, limit):
    page = ordering.paginate_rows(
        create_id_dataframe(spark, ids), ["name"], "id", offset, limit
    )
    expected = [
        row for row in get_expected_positions(ids) if offset <= row[2] < offset + limit
    ]
    assert collect_sorted_rows(page, "name", "id", "row_position") == expected


def test_tied_counts_share_a_rank(spark):
    groups = create_dataframe(
        spark, "code int, n bigint", [(1, 9), (2, 4), (None, 4), (3, 1)]
    )
    ranks = collect_sorted_rows(
        ordering.with_count_rank(groups, "n", "rank"), "rank", "code"
    )
    assert ranks == [(1, 1), (2, None), (2, 2), (4, 3)]


def test_quantiles_use_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.choice([1.0, 1.0000001, -3.5, 0.0]) for _ in range(50)],
        1: [rng.uniform(-1e6, 1e6) for _ in range(333)] + [math.inf, -math.inf],
        2: [4.0],
    }
    probabilities = {
        "low": Fraction(1, 1000),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    actual_df = exact_quantiles(
        create_dataframe(spark, "code int, v double", rows),
        ["code"],
        "v",
        probabilities,
    )

    def compute_quantiles(values: list[float]) -> list[float]:
        return [
            sorted(values)[math.ceil(p * len(values)) - 1]
            for p in probabilities.values()
        ]

    assert collect_sorted_rows(actual_df) == [
        (key, len(values), *compute_quantiles(values)) for key, values in groups.items()
    ]
