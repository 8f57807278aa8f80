"""Publish monthly partitions from complete ingestion runs.

Landing overwrites individual batches, so resending a month with different batch boundaries leaves
stale batches behind. Promotion avoids this by sourcing each month from exactly one reconciled run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.envelopes import (
    BATCH_KEY,
    get_current_batches,
    decode_envelopes,
    prune_by_offset_range,
    parse_valid_headers,
)
from farebox.session import checkpoint, materialize
from farebox.sinks.batch_files import record_lines
from farebox.sinks.folders import LINES_PER_FILE
from farebox.sinks.partitions import overwrite_partitions
from farebox.streaming.reconciliation import run_statuses

_MONTH_KEY = ["dataset", "source_month"]
_MONTH_RUN_KEY = [*_MONTH_KEY, "run_id"]


def _get_latest_complete_runs(
    runs: DataFrame, receipts: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the latest non-empty, reconciled run that covers each dataset and month."""
    complete_runs = run_statuses(runs, receipts, headers).filter(
        "status = 'ok' AND consumed > 0"
    )
    return (
        runs.join(complete_runs, "run_id", "left_semi")
        .withColumn("source_month", F.explode("source_months"))
        .groupBy(*_MONTH_KEY)
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    )


def promote_complete_runs(
    messages: DataFrame, runs: DataFrame, receipts: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite each month under ``output_path`` with the JSON Lines of its latest complete run.

    ``messages`` holds the undecoded queue messages. Months without a complete run are unchanged.
    Returns the run ID, batch count and record count for each overwritten month.
    """
    headers = checkpoint(
        parse_valid_headers(messages).select(
            *BATCH_KEY, "run_id", "queue_offset", "record_count"
        )
    )
    latest_runs = materialize(_get_latest_complete_runs(runs, receipts, headers))
    candidates = headers.join(latest_runs, _MONTH_RUN_KEY)
    current_batches = get_current_batches(candidates)
    duplicate_offsets = materialize(
        candidates.select("queue_offset").join(
            current_batches, "queue_offset", "left_anti"
        )
    )

    lines = (
        decode_envelopes(prune_by_offset_range(messages, candidates))
        .filter("usable")
        .join(latest_runs, _MONTH_RUN_KEY)
        .join(duplicate_offsets, "queue_offset", "left_anti")
        .select(*_MONTH_KEY, F.explode(record_lines()).alias("value"))
    )
    partitions = [tuple(row) for row in latest_runs.select(*_MONTH_KEY).collect()]
    overwrite_partitions(
        lines,
        output_path,
        _MONTH_KEY,
        partitions,
        "text",
        maxRecordsPerFile=LINES_PER_FILE,
    )

    monthly_counts = current_batches.groupBy(*_MONTH_KEY).agg(
        F.count("*").alias("batches"), F.sum("record_count").alias("records")
    )
    return latest_runs.join(monthly_counts, _MONTH_KEY, "left").fillna(
        0, ["batches", "records"]
    )
