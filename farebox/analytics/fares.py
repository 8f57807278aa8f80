"""Fare and revenue reports computed from clean trips."""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import clock, money
from farebox.operators.joins import join_lookup
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.zones import join_zone
from farebox.schemas import ROUTE_COLUMNS


def roll_up_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by zone, borough, month and overall; ``grain`` gives the level."""
    monthly_totals = (
        trips.groupBy(clock.first_of_month("pickup_ts").alias("month"), "pulocationid")
        .agg(F.count("*").alias("trips"), F.sum("gross_revenue").alias("gross_revenue"))
        .withColumn("pickup_month", clock.month_label("month"))
    )
    rollup_keys = ["pickup_month", "pickup_borough", "pickup_zone"]
    return (
        join_zone(monthly_totals, zones)
        .rollup(*rollup_keys)
        .agg(
            F.expr(
                "array('zone', 'borough', 'month', 'all')[bit_count(grouping_id())] AS grain"
            ),
            F.sum("trips").alias("trips"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
        .select("grain", *rollup_keys, "trips", "gross_revenue")
    )


def summarize_fares_by_band(trips: DataFrame, max_band: int = 30) -> DataFrame:
    """Compute the mean, exact median and exact p90 fare per rate code and one-mile band."""
    group_keys = ["ratecodeid", "mile_band"]
    banded = trips.withColumn(
        "mile_band", F.least("trip_distance", F.lit(max_band)).cast("int")
    )
    quantiles = {"median_fare": Fraction(1, 2), "p90_fare": Fraction(9, 10)}
    sum_columns = ["fare_amount", "fare_per_mile"]
    return exact_quantiles(
        banded, group_keys, "fare_amount", quantiles, sum_columns
    ).selectExpr(
        *group_keys,
        "size AS trips",
        "fare_amount_sum / size AS avg_fare",
        *quantiles,
        "fare_per_mile_sum / size AS fare_per_mile",
    )


def summarize_tips(trips: DataFrame) -> DataFrame:
    """Compute trip share, tipped trip count and tip-to-fare ratio per month and payment label."""
    month = clock.first_of_month("pickup_ts").alias("month")
    month_share = F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    return (
        trips.groupBy(month, money.payment_label().alias("description"))
        .agg(
            F.count("*").alias("trips"),
            F.expr("count_if(tip_amount > 0) AS tipped_trips"),
            F.expr(
                "sum(tip_amount) / sum(if(tip_amount IS NULL, NULL, fare_amount)) AS tip_rate"
            ),
        )
        .select(
            clock.month_label("month").alias("pickup_month"),
            "description",
            "trips",
            month_share.alias("month_share"),
            "tipped_trips",
            "tip_rate",
        )
    )


def _total_cents(*amount_columns: str) -> Column:
    return reduce(add, (F.zeroifnull(money.cents(column)) for column in amount_columns))


def reconcile_charges(trips: DataFrame) -> DataFrame:
    """Reconcile revenue and other charges to billed totals per month and vendor, in exact cents."""
    charges = trips.select(
        "source_month",
        "vendorid",
        _total_cents(*money.REVENUE_CHARGES).alias("revenue"),
        _total_cents(*money.OTHER_CHARGES).alias("other"),
        _total_cents("total_amount").alias("billed"),
    )
    return charges.groupBy("source_month", "vendorid").agg(
        F.expr("count(*) AS trips"),
        F.expr("sum(revenue) AS revenue_cents"),
        F.expr("sum(other) AS other_cents"),
        F.expr("sum(billed) AS billed_cents"),
        F.expr("sum(billed - revenue - other) AS unexplained_cents"),
        F.expr("count_if(billed <> revenue + other) AS mismatched_trips"),
    )


def detect_fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_factor: int = 3
) -> DataFrame:
    """Find fares more than ``iqr_factor`` interquartile ranges outside their route's quartiles.

    A fare that is NaN or overflows when converted to cents sorts last and is reported as null.
    """
    max_long = 2**63 - 1
    fare_cents = F.coalesce(money.cents("fare_amount"), F.lit(max_long))
    fares = trips.select("record_id", *ROUTE_COLUMNS, fare_cents.alias("fare_cents"))
    quartiles = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}
    route_stats = exact_quantiles(fares, ROUTE_COLUMNS, "fare_cents", quartiles).filter(
        f"size >= {min_trips}"
    )
    margin = f"try_multiply(q3_cents - q1_cents, {iqr_factor})"
    amount_exprs = [
        f"nullif({name}, {max_long}) AS {name}" for name in ("fare_cents", *quartiles)
    ]
    return (
        join_lookup(fares, route_stats, ROUTE_COLUMNS, "record_id")
        .filter(f"greatest(q1_cents - fare_cents, fare_cents - q3_cents) > {margin}")
        .withColumn("side", F.expr("if(fare_cents < q1_cents, 'low', 'high')"))
        .selectExpr("record_id", *ROUTE_COLUMNS, *amount_exprs, "side")
    )


def fit_fare_regressions(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit a least-squares base fare and price per mile to standard-rate trips per pickup zone."""
    return (
        trips.filter(F.col("ratecodeid") == money.STANDARD_RATE)
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trips"),
            F.regr_intercept("fare_amount", "trip_distance").alias("base_fare"),
            F.regr_slope("fare_amount", "trip_distance").alias("per_mile"),
            F.regr_r2("fare_amount", "trip_distance").alias("fit"),
            F.expr("min(trip_distance) < max(trip_distance) AS distances_vary"),
            F.expr("min(fare_amount) < max(fare_amount) AS fares_vary"),
        )
        .filter(f"trips >= {min_trips} AND distances_vary AND fares_vary")
        .selectExpr(
            "pulocationid",
            "trips",
            "base_fare",
            "per_mile",
            "if(isnan(fit), fit, least(fit, 1)) AS r_squared",
        )
    )
