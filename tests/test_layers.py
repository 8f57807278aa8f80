"""Tests for full rebuilds, the batch pipeline and incremental monthly loads."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators import marts
from farebox.plans import layers, monthly_loads
from farebox.sinks.layers import LayerFolders, scratch_tables
from farebox.sinks.partitions import PartitionedTable
from tests.builders import (
    MORNING,
    at,
    create_raw_trips,
    collect_sorted_rows,
    silver_trips,
    trip,
    zones,
)

# The last trip lasts 20 seconds but crosses a minute boundary, so only the table build keeps it.
JANUARY_TRIPS = [trip(), trip(fare_amount=-1.0), trip(at("11:00:50"), minutes=1 / 3)]
FEBRUARY_TRIPS = [trip(datetime(2025, 2, 3, 8))]


def test_latest_hours_view_reflects_table_updates(spark):
    tables = scratch_tables(spark)

    def write_zone_hours(*days: int) -> None:
        trips = silver_trips(spark, [trip(MORNING + timedelta(day)) for day in days])
        tables.replace(
            layers.GOLD_ZONE_HOURS, marts.zone_hourly_metrics(trips, zones(spark))
        )

    write_zone_hours(0, 7)
    assert layers.publish_latest_hours(tables).count() == 2
    write_zone_hours(0, 7, 400)
    assert tables.read(layers.GOLD_LATEST_HOURS).count() == 1


def test_rerun_overwrites_silver_and_quarantine(spark, tmp_path):
    folders = LayerFolders(spark, str(tmp_path))
    layers.quarantine_rejects(folders, create_raw_trips(spark, JANUARY_TRIPS))
    quarantine_df = layers.quarantine_rejects(
        folders, create_raw_trips(spark, [trip(source_month="2025-02")])
    )
    assert quarantine_df.isEmpty()
    assert spark.read.parquet(folders.path(layers.SILVER_TRIPS)).count() == 1


@pytest.fixture
def warehouse(spark, tmp_path) -> monthly_loads.MonthlyLayers:
    """Load January, plus a February file with a late January trip and an out-of-range trip."""
    mart = monthly_loads.zone_hour_mart(zones(spark))
    monthly_layers = monthly_loads.MonthlyLayers(
        LayerFolders(spark, str(tmp_path)), [mart]
    )
    late_trips = [
        trip(pickup, source_month="2025-02")
        for pickup in (MORNING, datetime(2011, 1, 1))
    ]
    monthly_layers.load(
        create_raw_trips(spark, [trip(), *late_trips]), ["2025-01", "2025-02"]
    )
    return monthly_layers


def test_reissue_updates_gold_without_rewriting_other_months(
    spark, warehouse, tmp_path
):
    january_files = sorted(tmp_path.rglob("source_month=2025-01/*"))
    reissued_df = create_raw_trips(spark, [trip(at("12:00"), source_month="2025-02")])

    for _ in range(2):
        gold_df = warehouse.load(reissued_df, ["2025-02"])[layers.GOLD_ZONE_HOURS]
        assert collect_sorted_rows(gold_df, "pickup_hour", "trips") == [
            (at("10:00"), 1),
            (at("12:00"), 1),
        ]

    assert sorted(tmp_path.rglob("source_month=2025-01/*")) == january_files
    assert spark.read.parquet(warehouse.folders.path(layers.BRONZE_TRIPS)).count() == 2


def test_load_scans_input_once_and_skips_unaffected_months(spark, warehouse, tmp_path):
    # Deliberately corrupt the existing files so that reading them would fail.
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"no Parquet")
    scan_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda fare: scan_count.add(1) or fare, "double"
    ).asNondeterministic()
    march_df = create_raw_trips(
        spark, [trip(datetime(2025, 3, 3), source_month="2025-03")]
    )
    without_bronze = replace(warehouse, keeps_bronze=False)

    without_bronze.load(
        march_df.withColumn("fare_amount", counting_udf("fare_amount")), ["2025-03"]
    )

    gold_df = spark.read.parquet(
        f"{warehouse.folders.path(layers.GOLD_ZONE_HOURS)}/month=2025-03"
    )
    assert (scan_count.value, collect_sorted_rows(gold_df, "trips")) == (1, [(1,)])


def test_retry_completes_load_interrupted_before_gold(spark, warehouse, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError("a stop made up for the test")

    empty_df = create_raw_trips(spark, [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", raise_interrupted)
        warehouse.load(empty_df, ["2025-02"])
    states = dict(collect_sorted_rows(warehouse.loads(), "source_month", "state"))
    gold_df = warehouse.load(empty_df, ["2025-02"])[layers.GOLD_ZONE_HOURS]

    assert states == {"2025-01": "loaded", "2025-02": "loading"}
    assert collect_sorted_rows(gold_df, "pickup_hour", "trips") == [(MORNING, 1)]
    assert collect_sorted_rows(warehouse.loads(), "state") == [("loaded",)] * 2


def test_monthly_load_fails_after_full_rebuild(spark, warehouse):
    raw_df = create_raw_trips(spark, [trip()])
    layers.build_silver_and_gold(warehouse.folders, raw_df, zones(spark))
    with pytest.raises(ValueError, match="full rebuild"):
        warehouse.load(raw_df, ["2025-01"])
