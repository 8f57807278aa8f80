"""Readers for a data folder, which stores the named queries' input tables as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas
from farebox.operators.cleansing import clean_trips
from farebox.operators.zones import normalize_zones
from farebox.sources.parquet import stream_parquet
from farebox.sources.queues import FolderQueue

# Tables with an explicit schema. Other schemas are inferred from the Parquet files.
_TABLE_SCHEMAS = {
    "yellow_trips": schemas.TRIPS_SCHEMA,
    "yellow_reissues": schemas.TRIPS_SCHEMA,
    "yellow_supplement": schemas.TRIPS_SCHEMA,
    "zone_lookup": schemas.LOOKUP_SCHEMA,
    "publish_receipts": schemas.RECEIPTS_SCHEMA,
    "ingest_runs": schemas.RUNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its explicit schema if it has one."""
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The table must have an explicit schema."""
    return stream_parquet(spark, table_path(data_dir, name), _TABLE_SCHEMAS[name])


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw yellow, green and for-hire trips, keyed by dataset name."""
    return {
        dataset: read_table(spark, data_dir, f"{dataset}_trips")
        for dataset in ("yellow", "green", "fhv")
    }


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow trips."""
    return read_table(spark, data_dir, "yellow_trips")


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the silver trips on the fly, so that column pruning reaches the source scan."""
    return clean_trips(read_raw_trips(spark, data_dir))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup with its values cast and trimmed."""
    return normalize_zones(read_table(spark, data_dir, "zone_lookup"))


def open_queue(spark: SparkSession, data_dir: str) -> FolderQueue:
    """Open the ``queue_messages`` table as a queue."""
    return FolderQueue(spark, table_path(data_dir, "queue_messages"))


def landing_location(data_dir: str) -> str:
    """Return the path of the ``landed_lines`` table, for use as a bronze location."""
    return table_path(data_dir, "landed_lines")
