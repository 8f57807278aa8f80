"""Gold marts: metrics per pickup zone and hour, and per payment label and day.

Each mart is built in two steps. The first computes additive partial aggregates (``shares``) over
any subset of trips: a month, a micro-batch or a single trip. The second sums them and derives the
means. Full builds, monthly loads and streaming jobs all use the same two steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, money
from farebox.operators.zones import join_zone

ZONE_HOUR_KEY = ("pickup_hour", "pickup_borough", "pickup_zone")

# Per-trip SQL expression for each additive zone-hour measure.
_ZONE_HOUR_MEASURES = {
    "trips": "1L",
    "passengers": "passenger_count",
    "total_miles": "trip_distance",
    "gross_revenue": "gross_revenue",
    "congestion_fees": "cbd_congestion_fee",
    "tips": "tip_amount",
    "jfk_trips": f"CAST(ratecodeid <=> {money.AIRPORT_RATE} AS BIGINT)",
}


def project_trip_measures(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project each clean trip to its pickup hour, zone id and additive measures."""
    measures = [
        F.expr(f"{expr} AS {name}") for name, expr in _ZONE_HOUR_MEASURES.items()
    ]
    hour = clock.period_number("pickup_ts", clock.HOUR).alias("hour")
    return trips.select(*by, hour, "pulocationid", *measures)


def _zone_hour_sums() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _ZONE_HOUR_MEASURES]


def zone_hour_shares(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate by hour number and zone id to avoid joining individual trips to zones."""
    return (
        project_trip_measures(trips, by)
        .groupBy(*by, "hour", "pulocationid")
        .agg(*_zone_hour_sums())
    )


def combine_zone_hours(
    shares: DataFrame, zones: DataFrame, **extra: Column
) -> DataFrame:
    """Merge partial aggregates by hour and zone *name*.

    Zone ids with the same name are combined, and unknown ids are dropped.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in extra.items()]
    return (
        join_zone(shares, zones)
        .groupBy("hour", "pickup_borough", "pickup_zone")
        .agg(*_zone_hour_sums(), *extra_aggs)
        .withColumn("pickup_hour", clock.period_start("hour", clock.HOUR))
        .selectExpr(
            *ZONE_HOUR_KEY,
            "trips",
            "passengers",
            "total_miles",
            "total_miles / trips AS avg_miles",
            "gross_revenue",
            "congestion_fees",
            "tips",
            "jfk_trips",
            *extra,
        )
    )


def zone_hourly_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, miles, revenue, fees and tips per pickup zone and hour."""
    return combine_zone_hours(zone_hour_shares(trips), zones)


def payment_shares(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate by day number and payment type. Unmapped and null codes get a null label."""
    day = clock.period_number("pickup_ts", clock.DAY).alias("day")
    return (
        trips.groupBy(*by, day, "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.sum("gross_revenue").alias("revenue"),
            F.sum("fare_per_mile").alias("fare_per_mile_sum"),
        )
        .withColumn("description", money.payment_label())
    )


def combine_payments(shares: DataFrame, **extra: Column) -> DataFrame:
    """Merge partial aggregates by day and payment label.

    ``fare_per_mile`` is the mean of the per-trip ratios, not a ratio of sums.
    """
    service_day = clock.period_start("day", clock.DAY).alias("service_day")
    return shares.groupBy(service_day, "description").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.expr("sum(fare_per_mile_sum) / sum(trips) AS fare_per_mile"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def payment_type_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean fare per mile by day and payment label."""
    return combine_payments(payment_shares(trips))


def latest_hours_query(table: str, days: int = 7) -> str:
    """Build SQL selecting the rows of a zone-hour table within ``days`` of its latest hour.

    The window is anchored on the data rather than the current time, so a single future-dated
    trip shifts it.
    """
    return f"""
        WITH horizon AS (SELECT max(pickup_hour) - make_dt_interval({days}) AS since FROM {table})
        SELECT hourly.* FROM {table} AS hourly
        WHERE hourly.pickup_hour >= (SELECT since FROM horizon)
    """


def filter_latest_hours(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Apply :func:`latest_hours_query` to zone-hour metrics that are not in the catalog."""
    return metrics.sparkSession.sql(
        latest_hours_query("{metrics}", days), metrics=metrics
    )
