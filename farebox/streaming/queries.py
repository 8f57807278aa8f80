"""Streaming jobs and queue audits exposed as queries over a data directory.

Each job streams all available data from the input tables and writes to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.data_folder import (
    landing_location,
    open_queue,
    read_table,
    read_zones,
    stream_table,
)
from farebox.operators.envelopes import parse_valid_headers
from farebox.schemas import TRIP_COLUMNS
from farebox.session import scratch_folder
from farebox.streaming import live_tables, monitors
from farebox.streaming.job import StreamJob


def _new_job(spark: SparkSession) -> StreamJob:
    return StreamJob(scratch_folder(spark, "stream"))


def _read_usable_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_headers(open_queue(spark, data_dir).read())


def stream_queue_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from each yellow batch's current message."""
    silver = live_tables.follow_silver(open_queue(spark, data_dir), _new_job(spark))
    lineage_columns = ["source_month", "batch_id", "line_no"]
    return silver.select(
        *lineage_columns, "pickup_ts", "pulocationid", "trip_minutes", "gross_revenue"
    )


def stream_queue_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue's daily payment mix without double-counting duplicates or resent months."""
    return live_tables.follow_payment_mix(open_queue(spark, data_dir), _new_job(spark))


def stream_zone_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the gold zone-hour table as trip files arrive, and return the table."""
    raw_trips = stream_table(spark, data_dir, "yellow_trips")
    return live_tables.follow_zone_hours(
        raw_trips, read_zones(spark, data_dir), _new_job(spark)
    )


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per zone over one-hour windows that slide every 15 minutes."""
    raw_trips = stream_table(spark, data_dir, "yellow_trips")
    return live_tables.stream_zone_demand(raw_trips, _new_job(spark))


def stream_envelope_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and validation verdict of every queue message."""
    return monitors.validate_envelopes(open_queue(spark, data_dir), _new_job(spark))


def stream_ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest throughput per run and minute."""
    return monitors.follow_throughput(open_queue(spark, data_dir), _new_job(spark))


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's messages, splitting at gaps longer than one minute."""
    return monitors.follow_idle_sessions(open_queue(spark, data_dir), _new_job(spark))


def stream_receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match receipts to messages and return the status of every queue offset."""
    receipts = stream_table(spark, data_dir, "publish_receipts")
    return monitors.match_receipts(
        receipts, open_queue(spark, data_dir), _new_job(spark)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality counts and alert flag for each landed month."""
    return monitors.monitor_bronze_quality(
        spark, landing_location(data_dir), _new_job(spark)
    )
