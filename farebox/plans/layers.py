"""Full rebuilds of the bronze, silver and gold layers.

Every relation is fully overwritten, so reruns are idempotent, even after a failure.
Each layer is written once and read back by the next; independent writes run concurrently.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import marts
from farebox.operators.cleansing import (
    BOUNDARY_RULES,
    ELAPSED_RULES,
    TripRules,
    clean_trips,
    summarize_cleaning,
    get_rejected_trips,
)
from farebox.operators.zones import normalize_zones
from farebox.session import run_concurrently
from farebox.sinks.layers import LayerFolders, LayerTables
from farebox.sources.monthly_files import find_monthly_files, scan_months
from farebox.sources.zone_csv import read_zone_csv

# Published table and view names.
BRONZE_TRIPS = "bronze.yellow_tripdata"
SILVER_ZONES = "silver.taxi_zones"
SILVER_TRIPS = "silver.yellow_tripdata_clean"
SILVER_ALL_TRIPS = "silver.all_trips"
SILVER_SUMMARY = "silver.data_quality_summary"
GOLD_ZONE_HOURS = "gold.zone_hourly_metrics"
GOLD_GREEN_ZONE_HOURS = "gold.green_zone_hourly_metrics"
GOLD_PAYMENTS = "gold.payment_type_metrics"
GOLD_LATEST_HOURS = "gold.latest_hourly_view"
QUARANTINE = "silver.yellow_tripdata_rejected"

TABLES = (
    BRONZE_TRIPS,
    SILVER_ZONES,
    SILVER_TRIPS,
    SILVER_SUMMARY,
    GOLD_ZONE_HOURS,
    GOLD_PAYMENTS,
)
MONTH_PARTITION_COLUMNS = ("source_month",)


def copy_to_bronze(layers: LayerFolders, trips_folder: str) -> DataFrame:
    """Overwrite the bronze trips table with the raw rows of every monthly yellow file."""
    raw_trips = scan_months(layers.spark, trips_folder, "yellow").drop("dataset")
    return layers.replace(BRONZE_TRIPS, raw_trips, MONTH_PARTITION_COLUMNS)


def load_zones(spark: SparkSession, zone_csv: str) -> DataFrame:
    """Read the zone CSV, casting IDs and trimming names."""
    return normalize_zones(read_zone_csv(spark, zone_csv))


def build_silver_and_gold(
    layers: LayerFolders,
    bronze: DataFrame,
    zones: DataFrame,
    rules: TripRules = BOUNDARY_RULES,
) -> dict[str, DataFrame]:
    """Rebuild all silver and gold tables from raw trips and return the two stored marts."""

    def write_trips_and_marts() -> list[DataFrame]:
        silver = layers.replace(
            SILVER_TRIPS, clean_trips(bronze, rules), MONTH_PARTITION_COLUMNS
        )
        return run_concurrently(
            layers.spark,
            lambda: layers.replace(
                GOLD_ZONE_HOURS, marts.zone_hourly_metrics(silver, zones)
            ),
            lambda: layers.replace(GOLD_PAYMENTS, marts.payment_type_metrics(silver)),
        )

    gold, _, _ = run_concurrently(
        layers.spark,
        write_trips_and_marts,
        lambda: layers.replace(SILVER_ZONES, zones),
        lambda: layers.replace(SILVER_SUMMARY, summarize_cleaning(bronze, rules)),
    )
    return dict(zip((GOLD_ZONE_HOURS, GOLD_PAYMENTS), gold))


def publish_latest_hours(tables: LayerTables, days: int = 7) -> DataFrame:
    """Create or replace the view over the last ``days`` days of the gold hourly zone metrics."""
    query = marts.latest_hours_query(tables.name(GOLD_ZONE_HOURS), days)
    return tables.replace_view(GOLD_LATEST_HOURS, query)


def build_tables(
    target: LayerTables,
    trips_folder: str,
    zone_csv: str,
    refresh: bool = False,
    rules: TripRules = BOUNDARY_RULES,
) -> dict[str, DataFrame]:
    """Rebuild the six catalog tables and the latest-hours view, and return the two stored marts.

    With ``refresh``, only these seven relations are dropped first. Missing input fails the job
    before anything is dropped or written.
    """
    zones = load_zones(target.spark, zone_csv)
    if refresh:
        find_monthly_files(target.spark, trips_folder, "yellow")
        target.drop(TABLES, views=[GOLD_LATEST_HOURS])
    gold = build_silver_and_gold(
        target, copy_to_bronze(target, trips_folder), zones, rules
    )
    publish_latest_hours(target)
    return gold


def build_folders(
    target: LayerFolders,
    trips_folder: str,
    zone_csv: str,
    rules: TripRules = ELAPSED_RULES,
) -> dict[str, DataFrame]:
    """Rebuild the layers as Parquet folders and return the marts.

    The default rules measure trip duration with second precision.
    """
    zones = load_zones(target.spark, zone_csv)
    return build_silver_and_gold(
        target, copy_to_bronze(target, trips_folder), zones, rules
    )


def count_table_rows(tables: LayerTables) -> DataFrame:
    """Return the ``row_count`` of each relation that :func:`build_tables` publishes."""
    counts = [
        tables.read(name).agg(
            F.lit(name).alias("relation"), F.count("*").alias("row_count")
        )
        for name in (*TABLES, GOLD_LATEST_HOURS)
    ]
    return reduce(DataFrame.unionByName, counts)


def quarantine_rejects(
    layers: LayerFolders, raw_trips: DataFrame, rules: TripRules = BOUNDARY_RULES
) -> DataFrame:
    """Write valid trips to silver and quarantine the rest. Returns the stored quarantine table."""
    _, quarantine = run_concurrently(
        layers.spark,
        lambda: layers.replace(
            SILVER_TRIPS, clean_trips(raw_trips, rules), MONTH_PARTITION_COLUMNS
        ),
        lambda: layers.replace(
            QUARANTINE, get_rejected_trips(raw_trips, rules), MONTH_PARTITION_COLUMNS
        ),
    )
    return quarantine
