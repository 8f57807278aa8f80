"""A small data folder made awkward on purpose. All damage here is made up for the tests.

A third of the trips are copies of one trip or of its reversal, values are missing or NaN at
random, lookup rows repeat, and every table is shuffled and split over several files.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farebox.schemas import DROPOFF, PICKUP

FILES_PER_TABLE = 3

_LINEAGE_COLUMNS = ("record_id", "source_month")

# Before the Unix epoch, in a DST gap, in a DST overlap, and just before a year boundary.
_EDGE_CASE_PICKUPS = (
    datetime(1969, 12, 31, 23, 58, 59, 500000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 50),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
)


def _inject_random_nulls(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        for name in row:
            if name not in _LINEAGE_COLUMNS and rng.random() < 0.01:
                row[name] = None


def _corrupt_yellow_trips(rows: list[dict], hot_trip: dict, rng: random.Random) -> None:
    for row in rng.sample(rows, len(rows) // 3):
        sign = rng.choice([1, 1, -1])
        row.update(hot_trip, record_id=row["record_id"])
        row.update(
            fare_amount=sign * hot_trip["fare_amount"],
            total_amount=sign * hot_trip["total_amount"],
        )
    for row, pickup in zip(rng.sample(rows, 20), _EDGE_CASE_PICKUPS * 5):
        row.update(
            {PICKUP: pickup, DROPOFF: pickup + timedelta(seconds=rng.randint(1, 9000))}
        )
    for row in rng.sample(rows, 6):
        row[rng.choice(["tip_amount", "extra", "total_amount"])] = math.nan


def _write_shuffled(
    rows: list[dict], schema: pa.Schema, path: Path, rng: random.Random
) -> None:
    path.mkdir()
    rng.shuffle(rows)
    for part in range(FILES_PER_TABLE):
        table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], schema)
        pq.write_table(table, path / f"part-{part}.parquet")


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Write corrupted copies of the trip, zone, queue and line tables in ``source``."""
    rng = random.Random(7)
    null_injected_tables = [
        f"{dataset}_trips" for dataset in ("yellow", "green", "fhv")
    ]
    null_injected_tables += ["yellow_reissues", "zone_lookup"]
    ingest_tables = [
        "queue_messages",
        "publish_receipts",
        "ingest_runs",
        "landed_lines",
    ]
    ingest_tables += ["batch_manifest"]
    source_tables = {
        name: pq.read_table(source / f"{name}.parquet")
        for name in null_injected_tables + ingest_tables
    }
    rows = {name: table.to_pylist() for name, table in source_tables.items()}

    hot_trip = next(
        row for row in rows["yellow_reissues"] if (row["passenger_count"] or 0) == 2
    ).copy()
    _corrupt_yellow_trips(rows["yellow_trips"], hot_trip, rng)
    _corrupt_yellow_trips(rows["yellow_reissues"], hot_trip, rng)
    rows["zone_lookup"] += [row.copy() for row in rng.sample(rows["zone_lookup"], 20)]
    rows["publish_receipts"] += rng.sample(rows["publish_receipts"], 10)
    for name in null_injected_tables:
        _inject_random_nulls(rows[name], rng)
    for message in rng.sample(rows["queue_messages"], 15):
        message["payload"] = rng.choice(rows["queue_messages"])["payload"]

    for name, table in source_tables.items():
        _write_shuffled(rows[name], table.schema, target / f"{name}.parquet", rng)
