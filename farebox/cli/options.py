"""Shared CLI option definitions, so that each flag means the same thing in every command."""

from typing import Any

from farebox.catalog import get_queries_by_name
from farebox.operators.batching import BatchSizes
from farebox.quality.rules import Thresholds
from farebox.schemas import DATASETS
from farebox.streaming import live_tables, monitors

# Streaming consumers whose only input is the queue, keyed by table name.
STREAM_CONSUMERS = {
    "silver": live_tables.follow_silver,
    "payment-mix": live_tables.follow_payment_mix,
    "envelopes": monitors.validate_envelopes,
    "throughput": monitors.follow_throughput,
    "idle-sessions": monitors.follow_idle_sessions,
}


def _path(help_text: str, required: bool = True) -> dict[str, Any]:
    return {"required": required, "metavar": "PATH", "help": help_text}


def _flag_option(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


def _numeric_option(
    help_text: str, default: float | None = None, value_type: type = int
) -> dict[str, Any]:
    default_suffix = "" if default is None else f" (default: {default})"
    return {
        "type": value_type,
        "default": default,
        "metavar": "N",
        "help": help_text + default_suffix,
    }


def _percent_option(criterion: str, default: float) -> dict[str, Any]:
    return _numeric_option(f"least percentage of rows {criterion}", default, float)


OPTIONS = {
    "--source": _path("folder of monthly files named DATASET_tripdata_YYYY-MM.parquet"),
    "--zones": _path("the zone lookup CSV"),
    "--target": _path("folder that the job writes its tables to"),
    "--bronze": _path("folder of landed JSON Lines"),
    "--product": _path("folder that whole months are published to"),
    "--state": _path("folder for the job's progress and tables; reuse it to resume"),
    "--data": _path("data folder, with its tables as NAME.parquet"),
    "--log": _path("data folder to log the run and its receipts in", required=False),
    "--output": _path("folder that the result replaces", required=False),
    "--queue": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, or a folder standing in for it",
    },
    "--dataset": {"choices": DATASETS, "default": "yellow", "help": "default: yellow"},
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "default: all that are there",
    },
    "--schema-prefix": {
        "default": "",
        "help": "goes before the names bronze, silver and gold",
    },
    "--run-id": {"help": "the id that tags the messages of one run"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, at an interval like '30 seconds'",
    },
    "--refresh": _flag_option("first drop the job's own tables and view"),
    "--skip-folders": _flag_option("build the catalog tables only"),
    "--strict": _flag_option("fail on a line that is neither blank nor a JSON object"),
    "--write": _flag_option("save the report over --output instead of printing it"),
    "--chunk-size": _numeric_option("rows per page", BatchSizes.chunk_size),
    "--max-records": _numeric_option("most rows per message", BatchSizes.max_records),
    "--start-offset": _numeric_option(
        "first offset to read, in a folder or a topic of one partition"
    ),
    "--idle-seconds": _numeric_option(
        "with --every, stop after this long without a message"
    ),
    "--max-batches": _numeric_option("stop after this many messages"),
    "--min-rows": _numeric_option("least number of rows in a month", Thresholds.rows),
    "--min-complete": _percent_option("with all key columns", Thresholds.complete),
    "--min-valid-amount": _percent_option(
        "with no negative amount", Thresholds.valid_amount
    ),
    "--min-valid-zone": _percent_option(
        "with both zone ids in range", Thresholds.valid_zone
    ),
    "--min-in-month": _percent_option("picked up in their month", Thresholds.in_month),
    "table": {"choices": STREAM_CONSUMERS, "help": "the table to keep current"},
    "name": {
        "choices": get_queries_by_name(),
        "metavar": "NAME",
        "help": "see 'farebox queries'",
    },
}
