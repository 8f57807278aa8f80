"""Test data builders for synthetic trips, zones, messages and landed lines."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.operators.cleansing import clean_trips
from farebox.operators.zones import normalize_zones

MORNING = datetime(2025, 1, 6, 10)

ZONE_CSV = "LocationID,Borough,Zone,service_zone\n1, North ,Harbour,Core\n2,South,Market,Outer\n"


def at(time_of_day: str) -> datetime:
    """Return the datetime for a time such as ``10:00:50`` on the date of :data:`MORNING`."""
    return datetime.fromisoformat(f"{MORNING.date()}T{time_of_day}")


def trip(pickup: datetime = MORNING, minutes: float = 10, **overrides) -> dict:
    """Build a trip, by default valid with a gross revenue of 15.25 and a fare of 5 per mile."""
    defaults = {
        "source_month": "2025-01",
        "vendorid": 1,
        schemas.PICKUP: pickup,
        schemas.DROPOFF: pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 17.75,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
    }
    return defaults | overrides


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and dict or tuple rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def _assign_record_ids(trips: Iterable[dict]) -> list[dict]:
    return [{"record_id": record_id} | row for record_id, row in enumerate(trips, 1)]


def create_raw_trips(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Create a raw trips DataFrame; ``record_id`` defaults to the 1-based row position."""
    return create_dataframe(spark, schemas.TRIPS_SCHEMA, _assign_record_ids(trips))


def silver_trips(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return clean_trips(create_raw_trips(spark, trips))


def zones(spark: SparkSession, rows: Sequence[tuple] = ()) -> DataFrame:
    """Create normalized zones from lookup rows, defaulting to the two in :data:`ZONE_CSV`."""
    rows = rows or [(1, "North", "Harbour", "Core"), (2, "South", "Market", "Outer")]
    return normalize_zones(create_dataframe(spark, schemas.LOOKUP_SCHEMA, rows))


def record(**overrides) -> dict:
    """Build the default trip as a JSON object, with overrides keyed by JSON field name."""
    values = {key: trip()[key.lower()] for key in schemas.TRIP_FIELDS}
    timestamps = {
        key: values[key].isoformat() for key in (schemas.PICKUP, schemas.DROPOFF)
    }
    return values | timestamps | overrides


def envelope(batch_id: int = 1, records: Sequence | None = None, **overrides) -> str:
    """Build a JSON message payload, by default for January yellow trips in run ``a``."""
    records = [record()] if records is None else records
    header = {
        "dataset": "yellow",
        "month": "2025-01",
        "run_id": "a",
        "batch_id": batch_id,
    }
    body = {"offset": 0, "row_count": len(records), "records": records}
    return json.dumps(header | body | overrides)


def _build_queue_rows(payloads: dict[int, str | None]) -> list[tuple]:
    return [(offset, MORNING, payload) for offset, payload in payloads.items()]


def messages(spark: SparkSession, payloads: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of queue messages with offsets starting at 0."""
    return create_dataframe(
        spark, schemas.QUEUE_SCHEMA, _build_queue_rows(dict(enumerate(payloads)))
    )


def append_stream_file(directory: Path, table: pa.Table) -> None:
    """Add a Parquet file, setting its mtime so a file stream reads it after all earlier files."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.glob("*.parquet")))
    path = directory / f"arrival-{file_index}.parquet"
    pq.write_table(table, path)
    os.utime(path, (MORNING.timestamp() + file_index,) * 2)


def enqueue_messages(queue_dir: Path, payloads: dict[int, str | None]) -> None:
    """Append messages, keyed by offset, to a file-based queue."""
    append_stream_file(
        queue_dir, arrow_table(schemas.QUEUE_SCHEMA, _build_queue_rows(payloads))
    )


def lines(
    spark: SparkSession, contents: Iterable[str | dict], month: str = "2025-01"
) -> DataFrame:
    """Create a DataFrame with one row per line of a single landed file."""
    path = f"yellow/{month}/batch_00001.jsonl"
    rows = [
        (
            path,
            line_no,
            month,
            MORNING,
            line if isinstance(line, str) else json.dumps(line),
        )
        for line_no, line in enumerate(contents, 1)
    ]
    return create_dataframe(spark, schemas.LINES_SCHEMA, rows)


def write_landed_file(
    bronze_dir: Path, month: str, contents: Iterable[str | dict], batch_id: int = 1
) -> Path:
    """Write one JSONL batch of yellow trips to the bronze layer and return its path."""
    path = bronze_dir / "yellow" / month / f"batch_{batch_id:05d}.jsonl"
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized = (
        line if isinstance(line, str) else json.dumps(line) for line in contents
    )
    path.write_text("".join(f"{line}\n" for line in serialized), encoding="utf-8")
    return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or tuple(df.columns)
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, sorted on the ``by`` column."""
    return [value for _, value in collect_sorted_rows(df, by, column)]
