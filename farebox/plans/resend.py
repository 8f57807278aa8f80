"""Rebuild published batches that were never delivered from the source rows and resend them."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.data_folder import read_table
from farebox.operators.datasets import union_pickups
from farebox.operators.envelopes import pack_envelopes, parse_valid_headers
from farebox.operators.joins import join_lookup
from farebox.operators.ordering import with_position
from farebox.session import materialize
from farebox.sources.queues import Queue, Start
from farebox.streaming.publisher import log_receipts

_RUN_BATCH_KEY = ["run_id", "batch_id"]

_SKIP_REASON = """
    CASE WHEN dataset IS NULL THEN 'not_in_manifest'
         WHEN row_count <= 0 THEN 'no_rows'
         WHEN row_offset NOT BETWEEN 0 AND coalesce(source_rows, 0) - row_count
             THEN 'source_rows_missing' END
"""


class ResendResult(NamedTuple):
    """The resent message count and start offset, plus the skipped batches with a ``reason``."""

    messages: int
    first_offset: Start
    unsent: DataFrame


def resend_missing(
    queue: Queue,
    log_dir: str,
    manifest: DataFrame,
    datasets: Mapping[str, DataFrame],
    source_url: str,
) -> ResendResult:
    """Resend batches with a receipt in ``log_dir`` but no valid message, keeping their run IDs.

    ``manifest`` maps each batch to its row range in the raw trips in ``datasets``. Batches that
    cannot be fully rebuilt are reported and skipped. The operation is idempotent: resent messages
    are valid and get their own receipts, so a rerun sends nothing.
    """
    receipts = read_table(queue.spark, log_dir, "publish_receipts")
    month_key = ["dataset", "source_month"]
    row_counts = (
        union_pickups(datasets)
        .groupBy(*month_key)
        .agg(F.count("*").alias("source_rows"))
    )
    missing = (
        receipts.select(*_RUN_BATCH_KEY)
        .dropna()
        .subtract(parse_valid_headers(queue.read()).select(*_RUN_BATCH_KEY).distinct())
        .join(manifest.distinct(), _RUN_BATCH_KEY, "left")
    )
    candidates = join_lookup(missing, row_counts, month_key, "batch_id", "left")
    candidates = materialize(candidates.withColumn("reason", F.expr(_SKIP_REASON)))
    unsent = candidates.filter("reason IS NOT NULL").select(*_RUN_BATCH_KEY, "reason")
    batches = _number_messages(candidates.filter("reason IS NULL"))
    pending = (
        batches.groupBy("dataset")
        .agg(F.collect_set("source_month"), F.count("*"))
        .collect()
    )
    if not pending:
        return ResendResult(0, None, unsent)

    rebuilt = [
        _rebuild_batches(
            batches.filter(F.col("dataset") == dataset),
            datasets[dataset].filter(F.col("source_month").isin(months)),
            source_url,
        )
        for dataset, months, _ in pending
    ]
    # Avoid reusing the offsets of lost messages, which are recorded only in the receipts.
    next_offset = receipts.agg(F.max("queue_offset")).first()[0] + 1
    sent = queue.append(reduce(DataFrame.unionByName, rebuilt), next_offset)
    log_receipts(sent.receipts, log_dir)
    return ResendResult(sum(count for *_, count in pending), sent.start, unsent)


def _number_messages(batches: DataFrame) -> DataFrame:
    keyed = materialize(batches.withColumn("key", F.monotonically_increasing_id()))
    numbered = with_position(keyed, [], "key", "message_no")
    return materialize(numbered.withColumn("message_no", F.col("message_no") + 1))


def _rebuild_batches(
    batches: DataFrame, trips: DataFrame, source_url: str
) -> DataFrame:
    """Rebuild envelopes, computing positions on record IDs alone before joining the full rows."""
    lines = batches.withColumn("line_no", F.explode(F.sequence(F.lit(1), "row_count")))
    record_ids = lines.withColumn(
        "row_position", F.expr("row_offset + line_no - 1")
    ).join(
        with_position(
            trips.select("source_month", "record_id"), ["source_month"], "record_id"
        ),
        ["source_month", "row_position"],
    )
    batch_rows = join_lookup(
        trips, record_ids.drop("source_month"), ["record_id"], "record_id"
    )
    fields = [
        name for name in trips.columns if name not in ("record_id", "source_month")
    ]
    return pack_envelopes(batch_rows, fields, source_url)
