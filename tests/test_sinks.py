"""Tests for sink overwrites, upserts and recovery from interrupted writes."""

import json

import pytest

from farebox.sinks.folders import overwrite_json_lines, overwrite_parquet
from farebox.sinks.layers import LayerTables
from farebox.sinks.partitions import PartitionedTable
from tests.builders import at, create_dataframe, collect_sorted_rows
from tests.stops import stopping_in_mid_swap

SCHEMA = "key int, value int, part string"


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    target = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    target.upsert(
        create_dataframe(spark, SCHEMA, [(None, 0, "a"), (1, 0, "a"), (2, 0, "b/c=%")]),
        ["key"],
    )
    return target


def test_overwrite_parquet_ignores_session_partition_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for part in "ab":
        written_df = overwrite_parquet(
            create_dataframe(session, SCHEMA, [(1, 1, part)]), str(tmp_path), ["part"]
        )
    assert collect_sorted_rows(written_df) == [(1, 1, "b")]


def test_json_lines_preserve_nulls_and_microseconds(spark, tmp_path):
    df = create_dataframe(
        spark, "moment timestamp_ntz, note string", [(at("10:00:00.000001"), None)]
    )
    overwrite_json_lines(df, str(tmp_path))
    text = "".join(path.read_text() for path in tmp_path.glob("part-*.json"))
    assert json.loads(text) == {"moment": "2025-01-06T10:00:00.000001", "note": None}


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    files_before = table.read([("b/c=%",)]).inputFiles()
    table.upsert(
        create_dataframe(spark, SCHEMA, [(None, 5, "a"), (3, 5, "a")]), ["key"]
    )
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, 5),
        (1, 0),
        (2, 0),
        (3, 5),
    ]
    assert table.read([("b/c=%",)]).inputFiles() == files_before != []


def test_upsert_appends_new_keys_without_rewriting_partition(spark, table):
    files_before = set(table.read([("a",)]).inputFiles())
    table.upsert(
        create_dataframe(spark, SCHEMA, [(3, 5, "a"), (2, 5, "b/c=%"), (4, 5, None)]),
        ["key"],
    )
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, 0),
        (1, 0),
        (2, 5),
        (3, 5),
        (4, 5),
    ]
    assert set(table.read([("a",)]).inputFiles()) > files_before


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(
        create_dataframe(spark, SCHEMA, []),
        ["key"],
        keys=create_dataframe(spark, SCHEMA, [(2, 0, "b/c=%")]),
    )
    assert collect_sorted_rows(table.read(), "key") == [(None,), (1,)]


def test_upsert_recovers_from_interrupted_partition_swap(spark, table):
    updates_df = create_dataframe(spark, SCHEMA, [(3, 5, "a")])
    table.upsert(create_dataframe(spark, SCHEMA, [(3, 4, "a")]), ["key"])

    with stopping_in_mid_swap(), pytest.raises(InterruptedError):
        table.upsert(updates_df, ["key"])
    table.upsert(updates_df, ["key"])
    table.upsert(create_dataframe(spark, SCHEMA, [(1, 6, "a")]), ["key"])
    table.upsert(updates_df, ["key"])

    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, 0),
        (1, 6),
        (2, 0),
        (3, 5),
    ]


def test_schema_prefix_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        LayerTables(spark, str(tmp_path), "a; b")
