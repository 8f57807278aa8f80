"""Tests for stratified sampling: exact sample sizes, weights, bias and reproducibility."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.data_folder import read_clean_trips
from farebox.operators.queries import stratified_trip_sample
from farebox.operators.sampling import stratified_sample
from tests.builders import create_dataframe, collect_sorted_rows

GROUP_SIZES = {None: 101, "hot": 20_000, "hundred": 100, "single": 1}


@pytest.fixture
def rows(spark):
    strata = [name for name, size in GROUP_SIZES.items() for _ in range(size)]
    return create_dataframe(spark, "id bigint, name string", enumerate(strata))


def test_sample_selects_lowest_hashes_per_stratum(rows):
    hashed_df = rows.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(0), "id"), 11)
    )
    sorted_rows = collect_sorted_rows(hashed_df, "lot", "id", "name")
    expected = []
    for name, size in GROUP_SIZES.items():
        sample_size = math.ceil(size / 100)
        sampled_ids = [row_id for _, row_id, stratum in sorted_rows if stratum == name][
            :sample_size
        ]
        expected += [(row_id, name, size / sample_size) for row_id in sampled_ids]

    assert collect_sorted_rows(stratified_sample(rows, ["name"], "id")) == sorted(
        expected
    )


def test_sample_depends_on_seed_but_not_partitioning(rows):
    def collect_sample_ids(df, seed):
        return collect_sorted_rows(
            stratified_sample(df, ["name"], "id", seed=seed), "id"
        )

    assert (
        collect_sample_ids(rows, 1)
        == collect_sample_ids(rows.repartition(7), 1)
        != collect_sample_ids(rows, 2)
    )


def test_weighted_sample_is_representative_of_clean_trips(spark, data_dir):
    trips = read_clean_trips(spark, data_dir).select(
        "source_month", "pulocationid", "pickup_ts"
    )
    population = trips.collect()
    sample = stratified_trip_sample(spark, data_dir).collect()

    weights = Counter()
    for row in sample:
        weights[row.source_month, row.pulocationid] += row.weight
    first_half_count = sum(row.pickup_ts.day <= 15 for row in population)
    first_half_estimate = sum(row.weight for row in sample if row.pickup_ts.day <= 15)

    assert weights == pytest.approx(Counter(row[:2] for row in population))
    assert abs(first_half_estimate - first_half_count) / len(
        population
    ) <= 4 / math.sqrt(len(sample))
