"""Tests for publishing, the end-to-end ingest job, reconciliation and promotion."""

import json
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.data_folder import read_table
from farebox.operators.envelopes import parse_valid_headers
from farebox.plans.promotion import promote_complete_runs
from farebox.schemas import PICKUP, RECEIPTS_SCHEMA, TRIP_FIELDS
from farebox.sources import queues
from farebox.sources.landed import read_json_lines
from farebox.sources.queues import FolderQueue, SendResult
from tests.builders import (
    at,
    create_dataframe,
    messages,
    collect_sorted_rows,
    trip,
)


class LossyQueue(FolderQueue):
    """Acknowledges batch 2 but drops it."""

    def append(self, envelopes):
        start_offset, receipts = super().append(envelopes.filter("batch_id <> 2"))
        fake_receipt = {"batch_id": F.lit(2), "queue_offset": F.lit(start_offset + 1)}
        return SendResult(
            start_offset, receipts.union(receipts.limit(1).withColumns(fake_receipt))
        )


class SlowQueue(FolderQueue):
    """Delays each message by ``batch_id`` seconds to simulate a long-running publish."""

    def append(self, envelopes):
        sleep_expr = F.reflect(
            F.lit("java.lang.Thread"), F.lit("sleep"), F.col("batch_id") * 1000
        )
        delayed_df = envelopes.repartitionByRange(3, "batch_id").withColumn(
            "pause", sleep_expr
        )
        return super().append(
            delayed_df.withColumn("message_no", F.expr("if(pause = '', 0, batch_id)"))
        )


class PartialSendQueue(FolderQueue):
    """Fails the first send attempt after writing only one message."""

    def append(self, envelopes):
        if self.read().isEmpty():
            super().append(envelopes.filter("batch_id = 1"))
            raise ConnectionError("an outage made up for the test")
        return super().append(envelopes)


def make_vendor_trips(count: int, start_id: int = 0) -> list[dict]:
    return [trip(vendorid=vendor_id) for vendor_id in range(start_id, start_id + count)]


@pytest.fixture
def queue(spark, tmp_path) -> FolderQueue:
    return FolderQueue(spark, str(tmp_path / "queue"))


def test_kafka_records_are_keyed_by_batch_and_preserve_order(spark):
    batch = [("yellow", "2025-01", 3, "é")]
    sent_df = create_dataframe(
        spark,
        "dataset string, source_month string, batch_id int, payload string",
        batch,
    )
    records = queues.to_kafka_records(
        sent_df.selectExpr("*", "'r' run_id", "5 row_count"), "tag"
    )
    stored_df = records.selectExpr(
        "headers",
        "CAST(value AS BINARY) AS value",
        "timestamp_seconds(0) AS timestamp",
        "stack(3, 0, 7L, 1, 7L, 0, 8L) AS (partition, offset)",
    )

    received = queues.from_kafka_records(stored_df).collect()

    assert collect_sorted_rows(records, "key") == [("yellow/2025-01/3",)]
    assert (
        received[0].queue_offset < received[1].queue_offset < received[2].queue_offset
    )
    assert received[0][1:] == (datetime(1970, 1, 1), "é")

    receipts = queues.kafka_receipts(stored_df, "tag")
    assert collect_sorted_rows(receipts) == [
        (row.queue_offset, "r", 3, 5, row.appended_at) for row in received
    ]
    assert queues.kafka_start_offsets(receipts) == {0: 7, 1: 7}
    assert queues.kafka_receipts(stored_df, "another").isEmpty()


def test_kafka_reader_options_set_starting_offsets(spark):
    from_earliest, single_partition, multi_partition = map(
        queues.KafkaQueue(spark, "a:1", "t").reader_options, [None, 100, {2: 7, 0: 9}]
    )
    assert (from_earliest["subscribe"], from_earliest["startingOffsets"]) == (
        "t",
        "earliest",
    )
    assert (single_partition["subscribe"], single_partition["startingOffsets"]) == (
        "t",
        '{"t": {"0": 100}}',
    )
    assert (multi_partition["assign"], "subscribe" in multi_partition) == (
        '{"t": [0, 2]}',
        False,
    )
    assert json.loads(multi_partition["startingOffsets"]) == {"t": {"0": 9, "2": 7}}


def test_parses_queue_addresses(spark):
    assert queues.queue_from_address(spark, "kafka://a:1,b:2/t") == queues.KafkaQueue(
        spark, "a:1,b:2", "t"
    )
    assert queues.queue_from_address(spark, "/queue") == FolderQueue(spark, "/queue")
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        queues.queue_from_address(spark, "kafka://a:1")
