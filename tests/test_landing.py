"""From queue messages to batch files and live tables. Faulty messages are made up for the tests."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from farebox.schemas import QUEUE_SCHEMA, RECEIPTS_SCHEMA
from farebox.sources.parquet import stream_parquet
from farebox.sources.queues import FolderQueue, KafkaQueue
from farebox.streaming import live_tables, monitors
from farebox.streaming.job import StreamJob
from tests.builders import (
    MORNING,
    append_stream_file,
    arrow_table,
    collect_column,
    enqueue_messages,
    envelope,
    collect_sorted_rows,
)
from tests.stops import run_with_restart


@pytest.fixture
def topic(tmp_path) -> Path:
    return tmp_path / "queue"


@pytest.fixture
def queue(spark, topic) -> FolderQueue:
    return FolderQueue(spark, str(topic), files_per_trigger=1)


@pytest.fixture
def job(tmp_path) -> StreamJob:
    return StreamJob(str(tmp_path / "job"))


@pytest.mark.parametrize(
    "follow", [live_tables.follow_silver, live_tables.follow_payment_mix]
)
def test_resending_batch_as_empty_deletes_its_rows(topic, queue, job, follow):
    enqueue_messages(topic, {0: envelope(1)})
    assert follow(queue, job).count() == 1
    enqueue_messages(topic, {1: envelope(1, [])})
    assert follow(queue, job).isEmpty()


def test_new_batch_does_not_rewrite_live_table_files(topic, queue, job):
    def ingest_batch(batch_id: int) -> set[Path]:
        enqueue_messages(topic, {batch_id: envelope(batch_id)})
        assert live_tables.follow_silver(queue, job).count() == batch_id
        return set(Path(job.folder).rglob("*.parquet"))

    assert ingest_batch(1) < ingest_batch(2)


def test_matched_receipts_are_written_once_to_coarse_partitions(
    spark, topic, job, tmp_path
):
    class SparseQueue(FolderQueue):
        offset_step = KafkaQueue.offset_step

    def send_and_reconcile(message_index: int, receipt_index: int) -> list[tuple]:
        enqueue_messages(topic, {message_index * SparseQueue.offset_step: None})
        receipt_row = (
            receipt_index * SparseQueue.offset_step,
            "a",
            receipt_index,
            1,
            MORNING,
        )
        append_stream_file(
            tmp_path / "receipts", arrow_table(RECEIPTS_SCHEMA, [receipt_row])
        )
        receipts = stream_parquet(spark, str(tmp_path / "receipts"), RECEIPTS_SCHEMA)
        matches = monitors.match_receipts(receipts, SparseQueue(spark, str(topic)), job)
        return collect_column(matches, "status", by="queue_offset")

    assert send_and_reconcile(message_index=0, receipt_index=0) == ["ok"]
    initial_files = set(Path(job.path("matches")).rglob("*.parquet"))
    assert send_and_reconcile(message_index=1000, receipt_index=2000) == [
        "ok",
        "unacknowledged",
        "lost",
    ]
    assert send_and_reconcile(message_index=2000, receipt_index=0) == [
        "ok",
        "unacknowledged",
        "ok",
    ]
    assert initial_files < set(Path(job.path("matches/block=0")).glob("*.parquet"))


def test_duplicates_are_counted_by_event_time_regardless_of_arrival_order(
    topic, queue, tmp_path
):
    next_minute = MORNING + timedelta(minutes=1)
    for batch in (
        [(5, next_minute), (6, next_minute)],
        [(7, next_minute)],
        [(1, MORNING)],
    ):
        append_stream_file(
            topic,
            arrow_table(QUEUE_SCHEMA, [(*message, envelope()) for message in batch]),
        )

    throughput_df = run_with_restart(
        tmp_path / "job", lambda job: monitors.follow_throughput(queue, job)
    )

    counts = collect_sorted_rows(
        throughput_df, "minute_start", "messages", "repeated_messages"
    )
    assert counts == [(MORNING, 1, 0), (next_minute, 3, 3)]


def test_late_message_merges_two_sessions(topic, queue, job):
    def send_messages(*seconds: int) -> list[tuple]:
        rows = [
            (second, MORNING + timedelta(seconds=second), envelope())
            for second in seconds
        ]
        append_stream_file(topic, arrow_table(QUEUE_SCHEMA, rows))
        return collect_sorted_rows(
            monitors.follow_idle_sessions(queue, job), "messages"
        )

    assert send_messages(0, 60, 180) == [(1,), (2,)]
    assert send_messages(120) == [(4,)]

    # A session spanning midnight is not split, and the first day's files are not rewritten.
    first_day_files = set(Path(job.folder).rglob("*.parquet"))
    midnight = 38 * 3600
    assert send_messages(midnight - 30, midnight + 30) == [(2,), (4,)]
    assert first_day_files < set(Path(job.folder).rglob("*.parquet"))
