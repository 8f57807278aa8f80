"""Reports on for-hire trips, which have a dispatching base but no fare data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleansing import BOUNDARY_RULES, TripRules


def normalize_base_code(column: str) -> Column:
    """Trim and uppercase a base code, returning null if it is blank."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def summarize_base_activity(
    fhv_trips: DataFrame, rules: TripRules = BOUNDARY_RULES
) -> DataFrame:
    """Compute trip counts and data quality metrics per month and dispatching base.

    ``borrowed_trips`` counts trips whose vehicle is affiliated with another base. ``avg_minutes``
    covers only trips with a valid duration; the rest are counted in ``untimed_trips``.
    """
    base_code = normalize_base_code("dispatching_base_num")
    minutes = rules.trip_minutes("pickup_datetime", "dropoff_datetime")
    valid_minutes = F.when(minutes.between(*rules.minutes), minutes)
    return fhv_trips.groupBy("source_month", base_code.alias("base")).agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        F.count_if(normalize_base_code("affiliated_base_number") != base_code).alias(
            "borrowed_trips"
        ),
        F.count_if(F.isnull("pulocationid")).alias("unlocated_trips"),
        F.count_if(valid_minutes.isNull()).alias("untimed_trips"),
        F.avg(valid_minutes).alias("avg_minutes"),
    )
