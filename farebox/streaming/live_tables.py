"""Silver and gold tables updated incrementally from a stream. Each function returns the stored table.

Trips can arrive years late, so these jobs do not set a watermark. Streaming state holds only
aggregates, so it grows with the number of zones and hours rather than trips.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators import envelopes, marts
from farebox.operators.cleansing import clean_trips
from farebox.schemas import PICKUP, TRIP_COLUMNS
from farebox.session import cached
from farebox.sinks.partitions import Partition, PartitionedTable
from farebox.sources.queues import Queue
from farebox.streaming.job import StreamJob
from farebox.streaming.ledger import HEADER_COLUMNS, BatchLedger, batch_block
from farebox.streaming.totals import BlockTotals

_BATCH_KEY = ["source_month", "batch_id"]

# A block holds up to five million trips, which bounds the rewrite when a batch is replaced.
_BATCHES_PER_BLOCK = 5_000


def _stream_batches_to_table(
    queue: Queue,
    job: StreamJob,
    table_name: str,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    on_change: Callable[[DataFrame, list[Partition]], None] | None = None,
) -> DataFrame:
    """Upsert ``transform(trips)`` into ``table_name`` for each yellow batch's current message.

    ``on_change`` receives the updated contents of the blocks affected by each micro-batch.
    """
    spark = queue.spark
    decoded = envelopes.decode_trip_envelopes(queue.stream(), columns)
    yellow_messages = decoded.filter("usable AND dataset = 'yellow'").select(
        *HEADER_COLUMNS, "records"
    )
    block = batch_block(_BATCHES_PER_BLOCK)

    def build_rows(messages: DataFrame) -> DataFrame:
        return transform(envelopes.unpack_trips(messages, _BATCH_KEY, columns)).select(
            "*", block
        )

    ledger = BatchLedger(spark, job.path("ledger"))
    table = PartitionedTable(
        spark, job.path(table_name), build_rows(yellow_messages).schema, ["block"]
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df) as messages, ledger.taking(messages) as current:
            partitions = table.upsert(
                build_rows(current), _BATCH_KEY, current.select(*_BATCH_KEY, block)
            )
            if on_change:
                on_change(table.read(partitions), partitions)

    job.run(yellow_messages, write_batch)
    return table.read().drop("block")


def follow_silver(queue: Queue, job: StreamJob) -> DataFrame:
    """Stream cleaned trips from the queue to silver. A resent batch replaces all its earlier rows."""
    return _stream_batches_to_table(queue, job, "silver", TRIP_COLUMNS, clean_trips)


def follow_payment_mix(queue: Queue, job: StreamJob) -> DataFrame:
    """Maintain raw trip counts, refunds and charges per day and payment type from the queue.

    Partial aggregates are stored per batch, so a resent batch replaces its earlier contribution.
    """
    totals = BlockTotals(
        queue.spark,
        job,
        key={"pickup_day": "date", "payment_type": "bigint"},
        amounts={"trips": "bigint", "refunds": "bigint", "charged_amount": "double"},
    )

    def aggregate_payments(trips: DataFrame) -> DataFrame:
        return trips.groupBy(
            *_BATCH_KEY, F.expr(f"date({PICKUP}) AS pickup_day"), "payment_type"
        ).agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(total_amount < 0) AS refunds"),
            F.expr("sum(if(total_amount > 0, total_amount, 0)) AS charged_amount"),
        )

    columns = [PICKUP, "payment_type", "total_amount"]
    _stream_batches_to_table(
        queue, job, "shares", columns, aggregate_payments, totals.update
    )
    return totals.read()


def _upsert_changes(
    aggregates: DataFrame,
    job: StreamJob,
    table_name: str,
    key_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table partitioned by month."""
    stream = aggregates.withColumn("month", clock.month_label(time_column))
    table = PartitionedTable(
        aggregates.sparkSession, job.path(table_name), stream.schema, ["month"]
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df) as updates:
            table.upsert(updates, key_columns)

    job.run(stream, write_batch, "update")
    return table.read().drop("month")


def follow_zone_hours(raw: DataFrame, zones: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain the gold zone-hour table from a stream of raw trips, including all late arrivals."""
    metrics = marts.combine_zone_hours(
        marts.project_trip_measures(clean_trips(raw)), zones
    )
    return _upsert_changes(
        metrics, job, "zone_hourly_metrics", marts.ZONE_HOUR_KEY, "pickup_hour"
    )


def stream_zone_demand(
    raw: DataFrame, job: StreamJob, window_minutes: int = 60, step_minutes: int = 15
) -> DataFrame:
    """Maintain pickup counts per zone and sliding window from a stream of raw trips.

    The state and table hold one total per step (a tumbling window), so a trip is counted once rather
    than once per overlapping window. The returned view rolls the steps up into sliding windows.
    """
    if window_minutes % step_minutes:
        raise ValueError("A window must be a whole number of steps")
    step_duration = f"{step_minutes} minutes"
    step_totals = (
        clean_trips(raw)
        .groupBy(F.window("pickup_ts", step_duration), "pulocationid")
        .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
        .selectExpr("window.start AS step_start", "pulocationid", "trips", "passengers")
    )
    key_columns = ["step_start", "pulocationid"]
    return (
        _upsert_changes(
            step_totals, job, "zone_demand_steps", key_columns, "step_start"
        )
        .groupBy(
            F.window("step_start", f"{window_minutes} minutes", step_duration),
            "pulocationid",
        )
        .agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
