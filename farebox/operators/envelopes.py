"""Queue envelopes: one JSON object per batch, with a header and the batch's records.

A message is *usable* if its payload is a JSON object with string ``dataset`` and ``month``, an
integer ``batch_id`` and an array ``records``. The first three form the batch key. A batch's
*current* message is its usable message with the highest queue offset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, json_values
from farebox.operators.joins import prune_by_ranges
from farebox.operators.records import (
    trip_record_schema,
    extract_trip_columns,
    with_json_object,
)
from farebox.schemas import DATASETS, JSON_KEYS, TRIP_COLUMNS
from farebox.sources.monthly_files import monthly_file_name

BATCH_KEY = ("dataset", "source_month", "batch_id")

_HEADER_FIELDS = (
    "dataset: variant, month: variant, run_id: variant, "
    "batch_id: bigint, offset: bigint, row_count: bigint"
)


def pack_envelopes(df: DataFrame, fields: Sequence[str], source_url: str) -> DataFrame:
    """Serialize each batch to one row with its key, ``row_count`` and JSON ``payload``.

    Rows in ``df`` must already be assigned to batches, so no group exceeds the message limit, and
    must have ``run_id`` and ``message_no``. ``fields`` lists the record columns; lowercase trip
    columns are renamed to their published JSON keys. ``source_url`` is the source files' folder.
    Each envelope is timestamped when it is emitted.
    """
    record_sql = ", ".join(
        f"`{name}` AS `{JSON_KEYS.get(name, name)}`" for name in fields
    )
    batches = df.groupBy("message_no", "run_id", *BATCH_KEY, "row_offset").agg(
        F.expr(
            f"sort_array(collect_list(struct(line_no, struct({record_sql}) AS record))) AS lines"
        )
    )
    file_name = F.format_string(
        monthly_file_name("%s", "%s"), "dataset", "source_month"
    )
    row_count = F.size("lines").alias("row_count")
    envelope = F.struct(
        "dataset",
        F.col("source_month").alias("month"),
        "run_id",
        F.concat(F.lit(source_url.rstrip("/") + "/"), file_name).alias("source_url"),
        "batch_id",
        F.col("row_offset").alias("offset"),
        row_count,
        clock.row_timestamp().alias("emitted_at"),
        F.col("lines.record").alias("records"),
    )
    payload = F.to_json(envelope, json_values.WRITE_OPTIONS).alias("payload")
    return batches.select("message_no", "run_id", *BATCH_KEY, row_count, payload)


def _decode(messages: DataFrame, record_type: str, records: Column) -> DataFrame:
    envelope_type = f"struct<{_HEADER_FIELDS}, records: array<{record_type}>>"
    return (
        with_json_object(messages, "payload", envelope_type, "envelope")
        .select(
            "*",
            json_values.text("envelope.dataset").alias("dataset"),
            json_values.text("envelope.month").alias("source_month"),
            json_values.text("envelope.run_id").alias("run_id"),
            records.alias("records"),
        )
        .selectExpr(
            "* EXCEPT (envelope)",
            "envelope.batch_id",
            "envelope.offset AS row_offset",
            "envelope.row_count",
            "CAST(array_size(records) AS BIGINT) AS record_count",
            "octet_length(payload) AS payload_bytes",
            "envelope IS NOT NULL AS readable",
            "dataset IS NOT NULL AND source_month IS NOT NULL"
            " AND envelope.batch_id IS NOT NULL AND records IS NOT NULL AS usable",
        )
    )


def decode_envelopes(messages: DataFrame, record_type: str = "string") -> DataFrame:
    """Add header fields, ``record_count``, ``usable`` and ``records`` (JSON strings by default).

    Fields that are missing or of the wrong JSON type are null. Malformed payloads never raise.
    """
    return _decode(messages, record_type, F.col("envelope.records"))


def decode_trip_envelopes(
    messages: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Like :func:`decode_envelopes`, but also parse the records as trips in the same pass.

    A single non-object element makes the whole typed array null. Only those messages fall back
    to per-record parsing.
    """
    record_type = trip_record_schema(columns)
    json_records = F.from_json(
        "payload", "records array<string>", json_values.READ_OPTIONS
    )["records"]
    fallback_records = F.transform(
        F.when(F.col("envelope").isNotNull(), json_records),
        lambda record: F.from_json(record, record_type, json_values.READ_OPTIONS),
    )
    return _decode(
        messages, record_type, F.coalesce("envelope.records", fallback_records)
    )


def decode_headers(messages: DataFrame) -> DataFrame:
    """Like :func:`decode_envelopes`, but drop the records after validating and counting them."""
    return decode_trip_envelopes(messages, columns=()).drop("records")


def parse_valid_headers(messages: DataFrame) -> DataFrame:
    """Return the decoded headers of usable messages."""
    return decode_headers(messages).filter("usable")


def prune_by_offset_range(messages: DataFrame, target_offsets: DataFrame) -> DataFrame:
    """Let the scan skip messages outside the offset ranges of the runs in ``target_offsets``."""
    offset_ranges = target_offsets.groupBy("run_id").agg(
        F.min("queue_offset"), F.max("queue_offset")
    )
    return prune_by_ranges(messages, "queue_offset", offset_ranges.drop("run_id"))


def select_run(
    messages: DataFrame,
    run_id: str | None = None,
    decode: Callable[[DataFrame], DataFrame] = decode_envelopes,
) -> DataFrame:
    """Decode the messages of one run, or all messages if ``run_id`` is ``None``.

    Unreadable messages that may belong to the run are kept so they can be quarantined.
    """
    if run_id is None:
        return decode(messages)
    # A matching payload contains either the literal run id or JSON escapes. Skip parsing the rest.
    contains_run_id = F.col("payload").contains(f'"{run_id}"')
    candidates = messages.filter(contains_run_id | F.col("payload").contains("\\"))
    return decode(candidates).filter((F.col("run_id") == run_id) | ~F.col("readable"))


def verdict() -> Column:
    """Return the first validation error of a decoded message, or ``ok``."""
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(~F.col("usable"), "missing_field")
        .when(~F.col("dataset").isin(*DATASETS), "unknown_dataset")
        .when(F.expr("row_count IS DISTINCT FROM record_count"), "count_mismatch")
        .otherwise("ok")
    )


def get_current_batches(
    messages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the offset, run, record count and ``extra_cols`` of each batch's current message."""
    latest = F.max(
        F.struct("queue_offset", "run_id", "record_count", *extra_cols)
    ).alias("latest")
    return messages.groupBy(*BATCH_KEY).agg(latest).select(*BATCH_KEY, "latest.*")


def unpack_trips(
    messages: DataFrame, keep: Sequence[str], columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Explode decoded envelopes into one typed row per trip, with ``keep`` and ``line_no``."""
    return messages.select(
        *keep, F.posexplode("records").alias("index", "record")
    ).select(
        *keep,
        F.expr("CAST(index + 1 AS BIGINT) AS line_no"),
        *extract_trip_columns(columns),
    )
