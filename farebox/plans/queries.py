"""Layer jobs exposed as queries over a data folder.

Each query writes to a new scratch folder and reads the result back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import (
    landing_location,
    open_queue,
    read_clean_trips,
    read_datasets,
    read_raw_trips,
    read_table,
    read_zones,
)
from farebox.operators import marts
from farebox.operators.cleansing import clean_trips, summarize_cleaning
from farebox.operators.datasets import conform_trips, rename_green_timestamps
from farebox.plans import landed, layers, monthly_loads, promotion, typed_tables
from farebox.session import checkpoint, scratch_folder
from farebox.sinks.layers import scratch_layers, scratch_tables


def _compute_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zone_hourly_metrics(
        read_clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def silver_trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with their duration, gross revenue and fare per mile."""
    trips = read_clean_trips(spark, data_dir)
    return scratch_layers(spark).replace(
        layers.SILVER_TRIPS, trips, layers.MONTH_PARTITION_COLUMNS
    )


def silver_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of raw, invalid and clean trip counts."""
    summary = summarize_cleaning(read_raw_trips(spark, data_dir))
    return scratch_layers(spark).replace(layers.SILVER_SUMMARY, summary)


def gold_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, miles, revenue, fees and tips by pickup zone and hour."""
    return scratch_layers(spark).replace(
        layers.GOLD_ZONE_HOURS, _compute_zone_hourly_metrics(spark, data_dir)
    )


def gold_green_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly zone metrics for green trips, using the same rules as for yellow trips."""
    trips = clean_trips(
        rename_green_timestamps(read_table(spark, data_dir, "green_trips"))
    )
    hourly = marts.zone_hourly_metrics(trips, read_zones(spark, data_dir))
    return scratch_layers(spark).replace(layers.GOLD_GREEN_ZONE_HOURS, hourly)


def gold_payment_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and average fare per mile by day and payment label."""
    payments = marts.payment_type_metrics(read_clean_trips(spark, data_dir))
    return scratch_layers(spark).replace(layers.GOLD_PAYMENTS, payments)


def gold_latest_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a catalog view over the last seven days of the hourly zone metrics."""
    tables = scratch_tables(spark)
    tables.replace(
        layers.GOLD_ZONE_HOURS, _compute_zone_hourly_metrics(spark, data_dir)
    )
    return layers.publish_latest_hours(tables)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw trips into silver and quarantine tables, and return the rejection reasons."""
    rejects = layers.quarantine_rejects(
        scratch_layers(spark), read_raw_trips(spark, data_dir)
    )
    return rejects.select(
        "record_id", "source_month", "verdict", "failed_rules", "unknown_rules"
    )


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month incrementally, reload the last one, and return the payment metrics."""
    raw_trips = read_raw_trips(spark, data_dir)
    mart = monthly_loads.payment_mart()
    warehouse = monthly_loads.MonthlyLayers(
        scratch_layers(spark), [mart], keeps_bronze=False
    )
    months = monthly_loads.list_source_months(raw_trips)
    for month in months:
        warehouse.load(raw_trips, [month])
    payments = warehouse.load(raw_trips, months[-1:])[mart.relation]
    source_month_count = F.size("source_months").cast("bigint")
    return payments.withColumn("months_merged", source_month_count).drop(
        "source_months"
    )


def reissue_refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly zone metrics after overwriting the original months with their reissues."""
    raw_trips = read_raw_trips(spark, data_dir)
    reissued_trips = read_table(spark, data_dir, "yellow_reissues")
    mart = monthly_loads.zone_hour_mart(read_zones(spark, data_dir))
    warehouse = monthly_loads.MonthlyLayers(scratch_layers(spark), [mart])

    def load_trips(trips: DataFrame) -> DataFrame:
        hourly = warehouse.load(trips, monthly_loads.list_source_months(trips))[
            mart.relation
        ]
        return hourly.withColumn("key", F.struct(*marts.ZONE_HOUR_KEY))

    previous_counts = checkpoint(
        load_trips(raw_trips).selectExpr("key", "trips AS previous_trips")
    )
    return (
        load_trips(reissued_trips)
        .join(previous_counts, "key", "left")
        .fillna(0, "previous_trips")
        .select(*marts.ZONE_HOUR_KEY, "trips", "previous_trips", "gross_revenue")
    )


def compact_landed_to_parquet(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compact the landed records into a typed Parquet table partitioned by month."""
    bronze_path = landing_location(data_dir)
    return landed.compact_landed(
        spark, bronze_path, scratch_folder(spark, "compacted"), strict
    )


def landed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the landed lines, and return hourly trip volumes by zone."""
    bronze_path = landing_location(data_dir)
    gold = landed.refine_landed(
        scratch_layers(spark), bronze_path, read_zones(spark, data_dir)
    )
    hourly = gold[layers.GOLD_ZONE_HOURS]
    return hourly.select(*marts.ZONE_HOUR_KEY, "trips", "passengers", "total_miles")


def replace_month_from_complete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month of bronze from its latest fully reconciled run."""
    return promotion.promote_complete_runs(
        open_queue(spark, data_dir).read(),
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "publish_receipts"),
        scratch_folder(spark, "product"),
    )


def conform_trip_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union yellow, green and for-hire trips into silver, partitioned by dataset and month."""
    trips = conform_trips(**read_datasets(spark, data_dir))
    partition_cols = ["dataset", *layers.MONTH_PARTITION_COLUMNS]
    return scratch_layers(spark).replace(layers.SILVER_ALL_TRIPS, trips, partition_cols)


def infer_bronze_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed table for each dataset in the queue, and profile the inferred fields."""
    messages = open_queue(spark, data_dir).read()
    output_path = scratch_folder(spark, "typed")
    tables = typed_tables.publish_typed_tables(messages, output_path)
    return typed_tables.profile_typed_tables(spark, tables)
