"""Aggregations using mergeable sketches, which scan the data once and shuffle only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.schemas import ROUTE_COLUMNS
from farebox.session import checkpoint

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14

# Each month's per-task sketches are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 256


def _extract_percentiles(measure: str, ranks: Sequence[float]) -> Column:
    """Extract the quantiles at the normalized ``ranks`` from a measure's KLL sketch.

    NaN is stored in the sketch as infinity, so a result of positive infinity is replaced with the
    measure's actual maximum, which may be either.
    """
    quantiles = F.kll_sketch_get_quantile_double(measure, F.lit(list(ranks)))
    max_value = F.col(f"{measure}_max")
    estimates = F.transform(
        quantiles, lambda x: F.when(x < math.inf, x).otherwise(max_value)
    )
    return estimates.alias("estimates")


def estimate_monthly_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("fare_amount", "trip_distance", "trip_minutes"),
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per source month and overall; overall rows have a null month.

    Each trip is added to one KLL sketch per measure. Sketches are merged into buckets, which are
    then rolled up by month and overall. With high probability, an estimate's rank is off by at
    most ``rank_error`` times its group's size.
    """
    k = math.ceil(3 / rank_error)
    ranks = [percentile / 100 for percentile in percentiles]
    partial_aggs = [F.count("*").alias("trips")]
    merge_aggs = [F.sum("trips").alias("trips")]
    for name in measures:
        value = F.col(name).cast("double")
        max_col = f"{name}_max"
        sketch = F.kll_sketch_agg_double(F.nanvl(value, F.lit(math.inf)), k)
        partial_aggs += [sketch.alias(name), F.max(value).alias(max_col)]
        merge_aggs += [
            F.kll_merge_agg_double(name, k).alias(name),
            F.max(max_col).alias(max_col),
        ]
    estimates = [
        F.struct(F.lit(name).alias("measure_name"), _extract_percentiles(name, ranks))
        for name in measures
    ]
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return (
        trips.select("source_month", *measures)
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("source_month", "lane")
        .agg(*partial_aggs)
        .rollup("source_month")
        .agg(*merge_aggs)
        .select("source_month", "trips", F.inline(F.array(*estimates)))
        .select("*", exploded_estimates.alias("pct", "estimate"))
        .select("source_month", "measure_name", "pct", "trips", "estimate")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    An unmerged sketch's estimate depends on row order, so the sketch is first merged with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes per day and per trailing seven days, using daily HLL sketches."""
    daily_sketches = trips.groupBy(clock.day("pickup_ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), _HLL_BITS).alias("sketch"),
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_ago")
        .groupBy(F.date_add("day", "days_ago").alias("pickup_day"))
        .agg(
            F.expr("max(n) FILTER (WHERE days_ago = 0) AS trips"),
            F.max(
                F.when(F.col("days_ago") == 0, _estimate_cardinality(F.col("sketch")))
            ).alias("routes"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("routes_7day"),
        )
        .filter("trips IS NOT NULL")
    )


def find_frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find routes that account for at least ``1 / support_denominator`` of all trips.

    The counts are exact. A task's table of route counts is no larger than a frequency sketch
    of useful accuracy, so a sketch would only add error.
    """
    route_counts = checkpoint(
        trips.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("estimated_trips"))
    )
    total_trips = route_counts.agg(F.sum("estimated_trips")).scalar()
    is_frequent = F.col("estimated_trips") * support_denominator >= F.col("total_trips")
    return route_counts.withColumn("total_trips", total_trips).filter(is_frequent)
