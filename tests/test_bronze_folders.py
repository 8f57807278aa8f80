"""Scores, the catalog and typed tables over bronze. Faulty lines are made up for the tests."""

import math
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farebox.plans.bronze_catalog import refresh_catalog
from farebox.plans.landed import compact_landed
from farebox.plans.typed_tables import profile_typed_tables, publish_typed_tables
from farebox.quality.report import run_bronze_quality_report
from farebox.quality.rules import score_files
from farebox.sources.landed import read_landed_lines
from farebox.streaming.job import StreamJob
from farebox.streaming.monitors import monitor_bronze_quality
from tests.builders import (
    envelope,
    messages,
    record,
    collect_sorted_rows,
    write_landed_file,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def bronze(tmp_path) -> Path:
    """Write two records and a newer empty file for January, and only an empty file for February."""
    bronze_dir = tmp_path / "my bronze"
    for day, (month, record_count) in enumerate(
        [("2025-01", 2), ("2025-01", 0), ("2025-02", 0)], 1
    ):
        os.utime(
            write_landed_file(bronze_dir, month, [record()] * record_count, day),
            (day * SECONDS_PER_DAY + 0.5,) * 2,
        )
    return bronze_dir


def test_freshness_and_file_scores_include_empty_files(spark, bronze):
    metrics_df = run_bronze_quality_report(spark, str(bronze)).metrics
    assert collect_sorted_rows(
        metrics_df.filter("name IN ('Row count', 'Data freshness')"), "current_value"
    ) == [
        ("0",),
        ("1970-01-03T00:00:00+00:00",),
        ("1970-01-04T00:00:00+00:00",),
        ("2",),
    ]
    file_scores_df = score_files(
        read_landed_lines(spark, str(bronze), with_empty_files=True)
    )
    assert collect_sorted_rows(file_scores_df, "records", "blank_lines") == [
        (0, 0),
        (0, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("level", ["", "yellow"])
def test_only_requested_months_are_listed_and_overwritten(
    spark, bronze, tmp_path, level
):
    source_path = str(bronze / level)
    table_path = str(tmp_path / "table")
    compact_landed(spark, source_path, table_path)
    for month in ("2025-01", "2025-03"):
        write_landed_file(bronze, month, [record()], batch_id=9)

    compacted_df = compact_landed(spark, source_path, table_path, months=["2025-03"])

    assert collect_sorted_rows(compacted_df, "source_month") == [
        ("2025-01",),
        ("2025-01",),
        ("2025-03",),
    ]
    assert (
        len(read_landed_lines(spark, source_path, months=["2025-03"]).inputFiles()) == 1
    )
    with pytest.raises(FileNotFoundError):
        run_bronze_quality_report(spark, source_path, months=["2025-04"])


def test_monitor_tracks_new_replaced_and_removed_files(spark, bronze, tmp_path):
    def get_january_metrics() -> tuple:
        monthly_df = monitor_bronze_quality(
            spark, str(bronze), StreamJob(str(tmp_path / "job"))
        )
        january, february = collect_sorted_rows(
            monthly_df, "source_month", "records", "broken_lines", "alert"
        )
        assert february == ("2025-02", 0, 0, True)
        return january[1:]

    assert get_january_metrics() == (2, 0, False)
    write_landed_file(bronze, "2025-01", ['{"VendorID": '], batch_id=7)
    assert get_january_metrics() == get_january_metrics() == (2, 1, True)
    replaced_file = write_landed_file(bronze, "2025-01", [record()] * 3, batch_id=7)
    replaced_file.write_bytes("\ufeff".encode() + replaced_file.read_bytes())
    assert get_january_metrics() == (5, 0, False)
    replaced_file.unlink()
    assert get_january_metrics() == (2, 0, False)


def test_running_monitor_detects_file_added_between_triggers(spark, bronze, tmp_path):
    def write_file_then_stop(batch_id: int) -> None:
        if batch_id:
            raise InterruptedError("a stop made up for the test")
        write_landed_file(bronze, "2025-01", [record()] * 4, batch_id=2)

    job = StreamJob(str(tmp_path / "job"), "1 second", after_write=write_file_then_stop)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        monitor_bronze_quality(spark, str(bronze), job, months=["2025-01"])
    assert collect_sorted_rows(spark.read.parquet(job.path("quality")), "records") == [
        (6,)
    ]


def test_catalog_refresh_updates_only_requested_months(spark, bronze, tmp_path):
    def refresh(*scope) -> list[tuple]:
        catalog_df = refresh_catalog(
            spark, str(bronze), str(tmp_path / "catalog"), *scope
        )
        return collect_sorted_rows(catalog_df.drop("dataset", "source_month"))

    january = ("yellow_tripdata_2025_01_bronze", 2, 1, 2, datetime(1970, 1, 3))
    february = ("yellow_tripdata_2025_02_bronze", 1, 1, 0, datetime(1970, 1, 4))
    assert refresh() == [(*january, False), (*february, True)]

    write_landed_file(bronze, "2025-02", [], batch_id=3).unlink()
    os.utime(
        write_landed_file(bronze, "2025-01", [record()] * 5),
        (SECONDS_PER_DAY, SECONDS_PER_DAY),
    )
    assert refresh("yellow", ["2025-02"]) == [(*january, True)]
    assert refresh("yellow")[0][1:4] == (2, 1, 5)


def test_schema_is_inferred_from_all_current_records(spark, tmp_path):
    iso_timestamp = "2025-03-09T02:30:00.000001"
    first = {
        "n": 1,
        "N": 1,
        "x": 1,
        "flag": True,
        "at": iso_timestamp,
        "day": iso_timestamp,
        "a.`b": math.nan,
    }
    second = {
        "n": math.nan,
        "N": "2",
        "x": 5.0,
        "at": None,
        "day": "2025-02-30T00:00:00",
    }
    envelopes = [
        envelope(1, [{"old": 1}]),
        envelope(1, [first, 7, "{}"]),
        envelope(2, [second, {}]),
    ]

    tables = publish_typed_tables(messages(spark, [*envelopes, None]), str(tmp_path))

    null_bounds = (None,) * 4
    timestamp = datetime.fromisoformat(iso_timestamp)
    assert collect_sorted_rows(profile_typed_tables(spark, tables).drop("dataset")) == [
        ("N", "string", 3, 2, *null_bounds),
        ("a.`b", "string", 3, 0, *null_bounds),
        ("at", "timestamp", 3, 1, None, None, timestamp, timestamp),
        ("day", "string", 3, 2, *null_bounds),
        ("flag", "boolean", 3, 1, *null_bounds),
        ("n", "bigint", 3, 1, 1.0, 1.0, None, None),
        ("x", "double", 3, 2, 1.0, 5.0, None, None),
    ]
    assert tables["yellow"].rows.columns == [
        "N",
        "a.`b",
        "at",
        "day",
        "flag",
        "n_",
        "x",
    ]
