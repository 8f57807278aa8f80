"""Streaming jobs that monitor ingestion. Each function returns the stored table.

Monitors tolerate malformed input, never drop late data and do not depend on arrival order.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators import envelopes
from farebox.quality.rules import LINE_COUNTS, Thresholds, check_lines, line_counts
from farebox.session import cached
from farebox.sinks.folders import overwrite_parquet
from farebox.sinks.partitions import PartitionedTable
from farebox.sources import filesystem, landed
from farebox.sources.filesystem import working_folder
from farebox.sources.queues import Queue
from farebox.streaming.job import StreamJob
from farebox.streaming.ledger import HEADER_COLUMNS, batch_block
from farebox.streaming.totals import BlockTotals

log = logging.getLogger(__name__)

_OFFSETS_PER_BLOCK = 2**22
_SLOTS_PER_BLOCK = 1440

# Messages with the same values in these columns are duplicate deliveries.
_DELIVERY_KEY = ("block", "run_id", *envelopes.BATCH_KEY)

# Maps each throughput metric to the SQL expression that is summed over messages.
_VOLUME_METRICS = {
    "messages": "1",
    "records": "record_count",
    "payload_bytes": "payload_bytes",
}


def validate_envelopes(queue: Queue, job: StreamJob) -> DataFrame:
    """Record each message's header and verdict, and write invalid payloads to ``dead_letters``."""
    header_columns = [
        "dataset",
        "source_month",
        "run_id",
        "batch_id",
        "row_offset",
        "row_count",
    ]
    validated = (
        envelopes.decode_headers(queue.stream())
        .withColumn("verdict", envelopes.verdict())
        .withColumn("payload", F.expr("if(verdict = 'ok', NULL, payload)"))
        .select("queue_offset", "verdict", *header_columns, "record_count", "payload")
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df) as messages:
            job.append("headers", messages.drop("payload"), epoch_id)
            job.append("dead_letters", messages.filter("verdict <> 'ok'"), epoch_id)

    job.run(validated, write_batch)
    return job.read("headers", like=validated.drop("payload"))


def _merge_deliveries(
    existing: DataFrame, incoming: DataFrame, epoch_id: int
) -> DataFrame:
    """Merge a micro-batch into the delivery totals idempotently.

    Existing rows stamped with ``epoch_id`` already include it and are not incremented again.
    """
    is_replay = F.min("epoch") == epoch_id
    sums = [
        F.when(is_replay, F.max(name)).otherwise(F.sum(name)).alias(name)
        for name in _VOLUME_METRICS
    ]
    return (
        existing.unionByName(incoming.withColumn("epoch", F.lit(epoch_id)))
        .groupBy(*_DELIVERY_KEY, "minute_start")
        .agg(
            F.min("first_offset").alias("first_offset"),
            *sums,
            F.max("epoch").alias("epoch"),
        )
    )


def _aggregate_deliveries(headers: DataFrame) -> DataFrame:
    """Aggregate to one row per run, batch and minute, so redeliveries use little storage."""
    minute_start = clock.truncate("appended_at", clock.MINUTE).alias("minute_start")
    return (
        headers.select("*", batch_block())
        .groupBy(*_DELIVERY_KEY, minute_start)
        .agg(
            F.min("queue_offset").alias("first_offset"),
            *(
                F.expr(f"sum({expression}) AS {name}")
                for name, expression in _VOLUME_METRICS.items()
            ),
        )
    )


def follow_throughput(queue: Queue, job: StreamJob) -> DataFrame:
    """Track message, record, byte and duplicate delivery counts per run and minute."""
    headers = envelopes.parse_valid_headers(queue.stream()).select(
        *HEADER_COLUMNS, "appended_at", "payload_bytes"
    )
    schema = _aggregate_deliveries(headers).schema.add("epoch", "long")
    deliveries = PartitionedTable(
        queue.spark, job.path("deliveries"), schema, ["block"]
    )
    totals = BlockTotals(
        queue.spark,
        job,
        key={"run_id": "string", "minute_start": "timestamp_ntz"},
        amounts=dict.fromkeys([*_VOLUME_METRICS, "repeated_messages"], "bigint"),
    )
    has_original = F.col("first_offset") == F.min("first_offset").over(
        Window.partitionBy(*_DELIVERY_KEY)
    )
    duplicate_count = F.col("messages") - has_original.cast("int")

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(_aggregate_deliveries(batch_df)) as incoming:
            blocks = deliveries.partitions_of(incoming)
            deliveries.rewrite(
                blocks, lambda existing: _merge_deliveries(existing, incoming, epoch_id)
            )
        totals.update(
            deliveries.read(blocks).withColumn("repeated_messages", duplicate_count),
            blocks,
        )

    job.run(headers, write_batch)
    return totals.read()


def _sessionize(
    intervals: DataFrame, idle_seconds: int, *group_columns: str
) -> DataFrame:
    """Merge time intervals that are at most ``idle_seconds`` apart into sessions."""
    window_spec = Window.partitionBy(*group_columns).orderBy("session_start")
    idle_deadline = F.lag("session_end").over(window_spec) + F.expr(
        f"INTERVAL {idle_seconds} SECONDS"
    )
    return (
        intervals.withColumn("after_silence", F.col("session_start") > idle_deadline)
        .withColumn("session", F.count_if("after_silence").over(window_spec))
        .groupBy(*group_columns, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def follow_idle_sessions(
    queue: Queue, job: StreamJob, idle_seconds: int = 60
) -> DataFrame:
    """Sessionize each run's messages, splitting at gaps longer than ``idle_seconds``.

    ``session_window`` would process an entire run in one task. Instead, the state holds one interval
    per run and time slot of ``idle_seconds``, since a session gap cannot fit within a slot. Each
    micro-batch sessionizes only the blocks of slots that it changed (one day each by default), and
    the returned view merges sessions across blocks.
    """
    intervals = (
        envelopes.parse_valid_headers(queue.stream())
        .groupBy(
            "run_id", clock.period_number("appended_at", idle_seconds).alias("slot")
        )
        .agg(
            F.min("appended_at").alias("session_start"),
            F.max("appended_at").alias("session_end"),
            F.count("*").alias("messages"),
            F.sum("record_count").alias("records"),
        )
        .withColumn("block", F.expr(f"slot DIV {_SLOTS_PER_BLOCK}"))
    )
    spark = queue.spark
    slots = PartitionedTable(spark, job.path("slots"), intervals.schema, ["block"])
    sessions = PartitionedTable(
        spark, job.path("sessions"), intervals.drop("slot").schema, ["block"]
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df) as updates:
            blocks = slots.upsert(updates, ["run_id", "slot"])
        sessions.replace(
            _sessionize(slots.read(blocks), idle_seconds, "run_id", "block"), blocks
        )

    job.run(intervals, write_batch, "update")
    return _sessionize(sessions.read(), idle_seconds, "run_id")


def match_receipts(
    receipts: DataFrame, queue: Queue, job: StreamJob, timeout_seconds: int = 60
) -> DataFrame:
    """Match streamed receipts to messages by offset, marking each ok, slow, lost or unacknowledged.

    A stream-stream outer join requires a watermark, but either side can arrive arbitrarily late.
    Unmatched rows are therefore kept in the ``waiting`` table until their match arrives. Matched
    pairs are appended to ``matches`` and never rewritten.
    """
    events = (
        receipts.select("queue_offset", "run_id", "batch_id", "acked_at")
        .unionByName(
            queue.stream().select("queue_offset", "appended_at"),
            allowMissingColumns=True,
        )
        .withColumn(
            "block",
            F.expr(f"queue_offset DIV {_OFFSETS_PER_BLOCK * queue.offset_step}"),
        )
    )
    status_sql = f"""
        CASE WHEN appended_at IS NULL THEN 'lost'
             WHEN acked_at IS NULL THEN 'unacknowledged'
             WHEN ack_micros > {timeout_seconds * 1_000_000} THEN 'slow'
             ELSE 'ok' END
    """

    def match_by_offset(df: DataFrame) -> DataFrame:
        value_columns = ("run_id", "batch_id", "acked_at", "appended_at")
        return (
            df.groupBy("queue_offset", "block")
            .agg(*(F.max(name).alias(name) for name in value_columns))
            .withColumn(
                "ack_micros", F.timestamp_diff("MICROSECOND", "appended_at", "acked_at")
            )
            .withColumn("status", F.expr(status_sql))
        )

    matches, unmatched = (
        PartitionedTable(
            queue.spark, job.path(name), match_by_offset(events).schema, ["block"]
        )
        for name in ("matches", "waiting")
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        unmatched.recover()
        with cached(batch_df) as incoming, working_folder(
            queue.spark, job.path("_merged")
        ) as temp_dir:
            blocks = unmatched.partitions_of(incoming)
            candidates = unmatched.read(blocks).join(
                incoming, "queue_offset", "left_semi"
            )
            merged = match_by_offset(
                incoming.unionByName(candidates.select(*incoming.columns))
            )
            updates = overwrite_parquet(
                merged.join(matches.read(blocks), "queue_offset", "anti"), temp_dir
            )
            matches.append(updates.filter("ack_micros IS NOT NULL"))
            unmatched.upsert(
                updates.filter("ack_micros IS NULL"), ["queue_offset"], keys=incoming
            )

    job.run(events, write_batch)
    results = matches.read().unionByName(unmatched.read())
    return results.select("queue_offset", "status", "run_id", "batch_id", "ack_micros")


def _with_alerts(counts: DataFrame, thresholds: Thresholds) -> DataFrame:
    should_alert = F.expr("broken_lines > 0 OR records = 0") | ~thresholds.all_reached()
    return counts.drop("blank_lines").withColumn("alert", should_alert)


def _publish_quality(monthly_quality: DataFrame, job: StreamJob) -> None:
    stored = overwrite_parquet(monthly_quality, job.path("quality"))
    for row in stored.filter("alert").drop("alert").collect():
        log.warning("Quality alert: %s", row.asDict())


def follow_quality(
    lines: DataFrame, job: StreamJob, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Maintain monthly quality counts and an ``alert`` flag from a stream of landed lines.

    A month is flagged if it has a malformed line, has no records or falls below a percentage
    threshold. Alerts are also logged after every micro-batch.
    """
    counts = check_lines(lines).groupBy("source_month").agg(*line_counts())
    monthly_quality = _with_alerts(counts, thresholds)
    job.run(
        monthly_quality,
        lambda batch_df, epoch_id: _publish_quality(batch_df, job),
        "complete",
    )
    return job.read("quality", like=monthly_quality)


def monitor_bronze_quality(
    spark: SparkSession,
    bronze_path: str,
    job: StreamJob,
    thresholds: Thresholds = Thresholds(),
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Monitor a bronze location as in :func:`follow_quality`, optionally limited to ``months``.

    A packed table is append-only, so it is streamed. In a directory, batch files can be overwritten,
    which a file stream would miss. In that case counts are stored per file, and each trigger
    recomputes them for files whose size or modification time has changed.
    """
    job.pin(spark, months=months)
    if landed.is_packed(bronze_path):
        return follow_quality(
            landed.stream_packed_lines(spark, bronze_path, months), job, thresholds
        )
    if not filesystem.exists(spark, bronze_path):
        raise FileNotFoundError(f"Nothing to follow at {bronze_path}")
    schema = ", ".join(
        [landed.FILES_SCHEMA, *(f"{name} bigint" for name in LINE_COUNTS)]
    )
    scores = PartitionedTable(spark, job.path("files"), schema, ["source_month"])

    def refresh_quality() -> None:
        _score_changed_files(scores, bronze_path, months)
        counts = scores.read().groupBy("source_month").sum(*LINE_COUNTS)
        _publish_quality(
            _with_alerts(counts.toDF("source_month", *LINE_COUNTS), thresholds), job
        )

    refresh_quality()
    if job.interval:
        trigger_stream = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        job.run(trigger_stream, lambda batch_df, epoch_id: refresh_quality())
    return spark.read.parquet(job.path("quality"))


def _score_changed_files(
    scores: PartitionedTable, bronze_path: str, months: Sequence[str] | None
) -> None:
    spark = scores.spark
    version_key = ["file_path", "bytes", "modified_at"]
    scores.recover()
    with working_folder(spark, f"{scores.path}/_changes") as temp_dir:
        files = overwrite_parquet(
            landed.list_landed_files(spark, bronze_path, months), f"{temp_dir}/files"
        )
        known_files = scores.read().select(files.columns)
        changed = overwrite_parquet(
            files.join(known_files, version_key, "left_anti"), f"{temp_dir}/changed"
        )
        deleted = overwrite_parquet(
            known_files.join(files, "file_path", "left_anti"), f"{temp_dir}/gone"
        )
        counts = (
            check_lines(landed.read_files(changed))
            .groupBy("file_path")
            .agg(*line_counts())
        )
        with cached(changed.join(counts, "file_path", "left").fillna(0)) as updates:
            scores.upsert(updates, ["file_path"], keys=changed.unionByName(deleted))
