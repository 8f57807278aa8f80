"""Audits that trace dropped and duplicated rows across source, bronze, silver and gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators.cleansing import (
    BOUNDARY_RULES,
    TripRules,
    clean_trips,
    derive_trips,
)
from farebox.operators.matching import (
    aggregate_duplicates,
    match_reversals,
    find_match_candidates,
)
from farebox.operators.records import parse_trip_lines
from farebox.schemas import DROPOFF, PICKUP, ZONE_ID_RANGE
from farebox.session import materialize

# Approximate natural key for matching source trips to landed records.
_MATCH_KEY = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "total_amount",
)


def count_rule_failures(raw: DataFrame, rules: TripRules = BOUNDARY_RULES) -> DataFrame:
    """Count cleansing rule failures and validation outcomes per month and vendor."""
    conditions = rules.conditions()
    checks = {
        "bad_distance": conditions["distance"],
        "bad_fare": conditions["fare"],
        "bad_passengers": conditions["passengers"],
        "bad_minutes": conditions["minutes"],
        "missing_zone": f"{conditions['pickup_zone']} AND {conditions['dropoff_zone']}",
    }
    return (
        derive_trips(raw, rules)
        .groupBy("source_month", "vendorid")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.expr(f"count_if(NOT ({predicate})) AS {name}")
                for name, predicate in checks.items()
            ),
            F.count_if("invalid_trip_flag").alias("invalid_trips"),
            F.count_if(rules.verdict().isNull()).alias("undecided_trips"),
            F.count_if(rules.verdict()).alias("clean_trips"),
        )
    )


def find_duration_mismatches(raw: DataFrame) -> DataFrame:
    """Return trips that pass cleansing by minute boundaries but fail on elapsed duration."""
    min_minutes, max_minutes = BOUNDARY_RULES.minutes
    elapsed = F.col("elapsed_minutes")
    reason = (
        F.when(elapsed < min_minutes, "too_short").otherwise("too_long").alias("reason")
    )
    return (
        clean_trips(raw)
        .withColumn("elapsed_minutes", clock.elapsed_minutes("pickup_ts", "dropoff_ts"))
        .filter(~elapsed.between(min_minutes, max_minutes))
        .select(
            "record_id", "source_month", "trip_minutes", elapsed, reason, "fare_amount"
        )
    )


def _count_rows_per_zone_id(zones: DataFrame) -> DataFrame:
    return zones.groupBy("location_id").agg(F.count("*").alias("lookup_rows"))


def reconcile_layer_totals(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count bronze rows, silver rows and rows the zone join drops or duplicates, per pickup day."""
    is_clean = BOUNDARY_RULES.verdict()
    return (
        derive_trips(raw)
        .groupBy(
            clock.day("pickup_ts").alias("pickup_day"),
            F.expr("pulocationid AS location_id"),
        )
        .agg(
            F.count("*").alias("raw"),
            F.count_if(is_clean).alias("clean"),
            F.count_if(is_clean & F.col("gross_revenue").isNull()).alias("unpriced"),
        )
        .join(_count_rows_per_zone_id(zones), "location_id", "left")
        .fillna(0, "lookup_rows")
        .groupBy("pickup_day")
        .agg(
            F.expr("sum(raw) AS bronze_rows"),
            F.expr("sum(clean) AS silver_rows"),
            F.expr("sum(if(lookup_rows = 0, clean, 0)) AS unmatched_trips"),
            F.expr("sum(clean * greatest(lookup_rows - 1, 0)) AS extra_copies"),
            F.expr("sum(clean * lookup_rows) AS hourly_trips"),
            F.expr("sum(unpriced) AS trips_without_revenue"),
        )
    )


def find_zone_lookup_issues(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and dropoff zone IDs that are missing from or duplicated in the lookup."""
    unpivot_expr = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, location_id)"
    in_range = F.col("location_id").between(*ZONE_ID_RANGE).eqNullSafe(True)
    return (
        raw.selectExpr("source_month", unpivot_expr)
        .groupBy("trip_end", "location_id", "source_month")
        .count()
        .join(_count_rows_per_zone_id(zones), "location_id", "left")
        .fillna(0, "lookup_rows")
        .filter("lookup_rows <> 1")
        .groupBy("trip_end", "location_id", "lookup_rows")
        .agg(
            F.sum("count").alias("trips"),
            in_range.alias("in_range"),
            F.min("source_month").alias("first_month"),
            F.max("source_month").alias("last_month"),
        )
    )


def pickup_months_by_file(pickups: DataFrame) -> DataFrame:
    """Return the distribution of actual pickup months in each dataset's monthly files."""
    timing_expr = """
        CASE WHEN pickup_month IS NULL THEN 'unknown'
             WHEN pickup_month < source_month THEN 'earlier'
             WHEN pickup_month > source_month THEN 'later'
             ELSE 'in_month' END AS timing
    """
    file_key = ["dataset", "source_month"]
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(*file_key))
    return (
        pickups.groupBy(*file_key, clock.first_of_month("pickup_ts").alias("month"))
        .agg(F.count("*").alias("trips"))
        .withColumn("pickup_month", clock.month_label("month"))
        .select(
            *file_key,
            "pickup_month",
            F.expr(timing_expr),
            "trips",
            share.alias("share"),
        )
    )


def reconcile_source_with_landed(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Count matched, missing and surplus landed rows against the source, per month.

    Both sides are counted by match key, and the smaller count is the number of matches. This
    matches duplicates one-to-one and avoids join fan-out.
    """
    key_columns = ["source_month", *_MATCH_KEY]
    source = raw.selectExpr(*key_columns, "1 AS sent", "0 AS landed")
    landed = parse_trip_lines(lines, _MATCH_KEY).selectExpr(
        *key_columns, "0 AS sent", "if(line_kind = 'record', 1, 0) AS landed"
    )
    return (
        source.unionByName(landed)
        .groupBy(*key_columns)
        .agg(F.sum("sent").alias("sent"), F.sum("landed").alias("landed"))
        .groupBy("source_month")
        .agg(
            F.expr("sum(sent) AS source_rows"),
            F.expr("sum(landed) AS landed_rows"),
            F.expr("sum(least(sent, landed)) AS matched_rows"),
            F.expr("sum(greatest(sent - landed, 0)) AS missing_rows"),
            F.expr("sum(greatest(landed - sent, 0)) AS surplus_rows"),
        )
    )


def compute_overstated_revenue(raw: DataFrame) -> DataFrame:
    """Compute the silver trips and revenue due to duplicates and refunds, per pickup day.

    Rows are deduplicated first so that a duplicate reversal is not applied twice. ``net_revenue``
    excludes both duplicates and refunds. Null or NaN revenue counts as 0. Silver totals are
    aggregated directly from the scan; only the few rows that refer to the same ride are matched
    and subtracted.
    """
    pickup_day = clock.day("pickup_ts").alias("pickup_day")
    candidates = materialize(aggregate_duplicates(find_match_candidates(raw)))
    refunded_ids = (
        match_reversals(candidates).filter("original_is_clean").select("original_id")
    )
    adjustments = (
        clean_trips(candidates, keep=["copies"])
        .join(
            materialize(refunded_ids),
            F.col("record_id") == F.col("original_id"),
            "left",
        )
        .fillna(0, "gross_revenue")
        .groupBy(pickup_day)
        .agg(
            F.expr("sum(copies - 1) AS repeated_trips"),
            F.expr("count(original_id) AS refunded_trips"),
            F.expr("sum((copies - 1) * gross_revenue) AS repeated_revenue"),
            F.expr(
                "sum(if(original_id IS NULL, 0, gross_revenue)) AS refunded_revenue"
            ),
        )
    )
    silver_by_day = clean_trips(raw).fillna(0, "gross_revenue").groupBy(pickup_day)
    return (
        silver_by_day.agg(F.count("*"), F.sum("gross_revenue"))
        .toDF("pickup_day", "silver_trips", "silver_revenue")
        .join(adjustments, "pickup_day", "left")
        .fillna(0)
        .selectExpr(
            "pickup_day",
            *(f"{prefix}_trips" for prefix in ("silver", "repeated", "refunded")),
            *(f"{prefix}_revenue" for prefix in ("silver", "repeated", "refunded")),
            "silver_revenue - repeated_revenue - refunded_revenue AS net_revenue",
        )
    )
