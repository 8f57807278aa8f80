"""Row-level queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import (
    read_clean_trips,
    read_datasets,
    read_raw_trips,
    read_table,
    read_zones,
)
from farebox.functions import clock, money
from farebox.operators import cleansing, matching, ordering, sampling, zones
from farebox.operators.datasets import union_pickups
from farebox.operators.joins import join_lookup
from farebox.schemas import PICKUP, TRIP_COLUMNS
from farebox.session import checkpoint, scratch_folder
from farebox.sinks.folders import overwrite_parquet


def flag_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's revenue, invalid flag, and duration and fare-per-mile variants."""
    return cleansing.derive_trips(read_raw_trips(spark, data_dir)).select(
        "record_id",
        "trip_minutes",
        clock.elapsed_minutes("pickup_ts", "dropoff_ts").alias("elapsed_minutes"),
        "gross_revenue",
        "fare_per_mile",
        money.fare_per_mile("positive").alias("guarded_fare_per_mile"),
        "invalid_trip_flag",
    )


def label_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its pickup zone names and payment label."""
    labelled = zones.label_trips(
        read_clean_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return labelled.selectExpr(
        "record_id",
        "pickup_ts",
        "pulocationid",
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone AS service_zone",
        "payment_type",
        "description",
    )


def page_source_rows(
    spark: SparkSession, data_dir: str, offset: int = 200, limit: int = 100
) -> DataFrame:
    """Return one page of rows from each monthly file, by row position."""
    raw = read_raw_trips(spark, data_dir)
    page = ordering.paginate_rows(raw, ["source_month"], "record_id", offset, limit)
    return page.select("source_month", "row_position", "record_id", *TRIP_COLUMNS)


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trips and return each trip's occurrence count in the source files."""
    deduplicated = matching.deduplicate_trips(read_raw_trips(spark, data_dir))
    written_trips = overwrite_parquet(
        deduplicated, scratch_folder(spark, "unique-trips")
    )
    return written_trips.select("record_id", "source_month", "copies", "months_seen")


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fare reversal to the trip it cancels, if any."""
    return matching.match_reversals(read_raw_trips(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed or added by reissued monthly files."""
    reissued = read_table(spark, data_dir, "yellow_reissues")
    return matching.diff_reissued_trips(
        read_raw_trips(spark, data_dir), reissued
    ).selectExpr(
        "change_kind",
        "record_id",
        "source_month",
        f"{PICKUP} AS pickup_ts",
        "total_amount",
    )


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted 1% sample that covers every month and pickup zone."""
    strata = ["source_month", "pulocationid"]
    columns = ["record_id", *strata, "pickup_ts", "fare_amount"]
    trips = read_clean_trips(spark, data_dir).select(columns)
    return sampling.stratified_sample(trips, strata, "record_id", one_in=100, seed=seed)
