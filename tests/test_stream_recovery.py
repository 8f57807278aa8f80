"""Check that streams match their reference SQL despite out-of-order rows and micro-batch replay."""

import pytest

from farebox import schemas
from farebox.data_folder import read_zones, table_path
from farebox.sources.parquet import stream_parquet
from farebox.sources.queues import FolderQueue
from farebox.streaming import live_tables, monitors, sql
from tests.builders import collect_sorted_rows, silver_trips
from tests.compare import assert_matches_sql
from tests.stops import run_with_restart


@pytest.fixture
def queue(spark, awkward_data):
    return FolderQueue(
        spark, table_path(awkward_data, "queue_messages"), files_per_trigger=1
    )


@pytest.fixture
def file_by_file(spark, awkward_data):
    return lambda name, schema: stream_parquet(
        spark, table_path(awkward_data, name), schema, 1
    )


@pytest.mark.parametrize(
    ("follow", "expected"),
    [
        pytest.param(
            live_tables.follow_payment_mix, sql.STREAM_QUEUE_PAYMENT_MIX, id="payments"
        ),
        pytest.param(
            monitors.follow_throughput, sql.STREAM_INGEST_THROUGHPUT, id="throughput"
        ),
        pytest.param(
            monitors.follow_idle_sessions, sql.STREAM_IDLE_SESSIONS, id="sessions"
        ),
    ],
)
def test_queue_streams_match_sql_after_restart(
    queue, awkward_data, tmp_path, follow, expected
):
    result = run_with_restart(tmp_path, lambda job: follow(queue, job))
    assert_matches_sql(result, awkward_data, expected)


@pytest.mark.parametrize(
    ("follow", "expected"),
    [
        pytest.param(
            lambda raw_df, zones, job: live_tables.stream_zone_demand(raw_df, job),
            sql.STREAM_SLIDING_ZONE_DEMAND,
            id="demand",
        ),
        pytest.param(
            live_tables.follow_zone_hours, sql.STREAM_ZONE_HOURLY_UPSERT, id="hours"
        ),
    ],
)
def test_trip_streams_match_sql_after_restart(
    spark, file_by_file, awkward_data, tmp_path, follow, expected
):
    raw_df = file_by_file("yellow_trips", schemas.TRIPS_SCHEMA)
    zones = read_zones(spark, awkward_data)
    result = run_with_restart(tmp_path, lambda job: follow(raw_df, zones, job))
    assert_matches_sql(result, awkward_data, expected)


def test_silver_stream_matches_sql_and_batch_schema(
    spark, queue, awkward_data, tmp_path
):
    silver_df = run_with_restart(
        tmp_path, lambda job: live_tables.follow_silver(queue, job)
    )

    lineage_columns = ["source_month", "batch_id", "line_no"]
    projected_df = silver_df.select(
        *lineage_columns, "pickup_ts", "pulocationid", "trip_minutes", "gross_revenue"
    )
    assert_matches_sql(projected_df, awkward_data, sql.STREAM_QUEUE_TO_SILVER)
    assert (
        silver_df.drop(*lineage_columns).dtypes
        == silver_trips(spark, []).drop("record_id", *lineage_columns).dtypes
    )


def test_validation_dead_letters_each_invalid_payload_exactly_once(
    spark, queue, awkward_data, tmp_path
):
    headers = run_with_restart(
        tmp_path, lambda job: monitors.validate_envelopes(queue, job)
    )

    assert_matches_sql(headers, awkward_data, sql.STREAM_ENVELOPE_VALIDATION)
    invalid_df = headers.filter("verdict <> 'ok'").join(queue.read(), "queue_offset")
    dead_letters = spark.read.parquet(str(tmp_path / "dead_letters"))
    columns = ("queue_offset", "verdict", "payload")
    assert (
        collect_sorted_rows(dead_letters, *columns)
        == collect_sorted_rows(invalid_df, *columns)
        != []
    )


def test_receipts_match_late_arriving_messages(
    queue, file_by_file, awkward_data, tmp_path
):
    receipts = file_by_file("publish_receipts", schemas.RECEIPTS_SCHEMA)
    matches = run_with_restart(
        tmp_path, lambda job: monitors.match_receipts(receipts, queue, job)
    )
    assert_matches_sql(matches, awkward_data, sql.STREAM_RECEIPT_MATCHING)


def test_quality_monitor_matches_sql_after_restart(
    file_by_file, awkward_data, tmp_path
):
    lines = file_by_file("landed_lines", schemas.LINES_SCHEMA)
    monthly_metrics = run_with_restart(
        tmp_path, lambda job: monitors.follow_quality(lines, job)
    )
    assert_matches_sql(monthly_metrics, awkward_data, sql.STREAM_QUALITY_MONITOR)
