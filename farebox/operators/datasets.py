"""Conform datasets with different schemas to a common schema."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleansing import BOUNDARY_RULES, TripRules, clean_trips
from farebox.schemas import DROPOFF, PICKUP, PICKUP_COLUMNS, ROUTE_COLUMNS

_CONFORMED_COLUMNS = (
    *("dataset", "record_id", "source_month", "vendorid", "dispatching_base_num"),
    *(
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_COLUMNS,
        "trip_minutes",
        "passenger_count",
        "trip_distance",
    ),
    *("payment_type", "fare_amount", "total_amount", "gross_revenue"),
)


def union_pickups(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the pickup time and location of every raw trip across all datasets."""
    pickups = [
        trips.select(
            F.lit(dataset).alias("dataset"),
            "source_month",
            F.col(PICKUP_COLUMNS[dataset]).alias("pickup_ts"),
            "pulocationid",
        )
        for dataset, trips in datasets.items()
    ]
    return reduce(DataFrame.unionByName, pickups)


def rename_green_timestamps(green: DataFrame) -> DataFrame:
    """Rename green timestamp columns to match the yellow schema, so the same cleansing applies."""
    return green.withColumnsRenamed(
        {"lpep_pickup_datetime": PICKUP, "lpep_dropoff_datetime": DROPOFF}
    )


def conform_trips(
    yellow: DataFrame,
    green: DataFrame,
    fhv: DataFrame,
    rules: TripRules = BOUNDARY_RULES,
) -> DataFrame:
    """Union the valid trips of all three services, filling missing columns with null.

    Yellow and green trips must pass every rule. For-hire trips have no fare and often no zone,
    so only their duration is validated.
    """
    ts_renames = {"pickup_datetime": "pickup_ts", "dropoff_datetime": "dropoff_ts"}
    fhv_trips = fhv.withColumn(
        "trip_minutes", rules.trip_minutes(*ts_renames)
    ).withColumnsRenamed(ts_renames)
    valid_trips = {
        "yellow": clean_trips(yellow, rules),
        "green": clean_trips(rename_green_timestamps(green), rules),
        "fhv": fhv_trips.filter(rules.conditions()["minutes"]),
    }
    tagged = (
        trips.withColumn("dataset", F.lit(dataset))
        for dataset, trips in valid_trips.items()
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, tagged).select(*_CONFORMED_COLUMNS)
