"""Tests that salted and broadcast lookup joins agree, and that salting mitigates key skew."""

import pytest
from pyspark.sql import functions as F

from farebox.operators.joins import join_lookup, prune_by_ranges
from tests.builders import collect_sorted_rows

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def sides(spark):
    """Return join inputs with half the rows on key 0, null keys and unmatched keys on each side."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key"
    lookup_df = session.range(-5, 900).selectExpr("id AS key", "-id AS value")
    return session.range(ROW_COUNT).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["salted", "broadcast"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(sides, how, broadcast_rows):
    fact_df, lookup_df = sides
    joined_df = join_lookup(fact_df, lookup_df, ["key"], "id", how, broadcast_rows)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(sides):
    joined_df = join_lookup(*sides, ["key"], "id", broadcast_rows=0)
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < ROW_COUNT / 3


@pytest.mark.parametrize(("spans", "kept"), [(0, 0), (3, 6), (101, 2000)])
def test_pruning_applies_only_when_range_count_is_small(spark, spans, kept):
    ranges_df = spark.range(spans).selectExpr("id * 10", "id * 10 + 1")
    assert prune_by_ranges(spark.range(2000), "id", ranges_df).count() == kept


def test_salted_join_handles_empty_input(sides):
    fact_df, lookup_df = sides
    assert join_lookup(
        fact_df.filter("id < 0"), lookup_df, ["key"], "id", broadcast_rows=0
    ).isEmpty()
