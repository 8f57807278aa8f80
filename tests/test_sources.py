"""Tests for reading monthly files, the zone CSV and landed JSON Lines."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from farebox.sources import landed
from farebox.sources.monthly_files import scan_months
from farebox.sources.parquet import spread
from tests.builders import collect_column, collect_sorted_rows, write_landed_file


def test_scan_handles_drift_in_column_presence_order_case_and_type_width(
    spark, tmp_path
):
    narrow_table = pa.table({"VendorID": pa.array([1], pa.int32()), "fee": [0.5]})
    wide_table = pa.table({"note": ["new"], "Fee": [1.5], "vendorid": [2**40]})
    pq.write_table(narrow_table, tmp_path / "fhv_tripdata_2025-01.parquet")
    pq.write_table(wide_table, tmp_path / "fhv_tripdata_2025-02.parquet")
    df = scan_months(spark, str(tmp_path), "fhv")
    assert collect_sorted_rows(df, "vendorid", "fee", "note") == [
        (1, 0.5, None),
        (2**40, 1.5, "new"),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 50, 2**20])
def test_line_numbers_match_for_whole_and_split_files(
    spark, tmp_path, whole_file_bytes
):
    input_lines = [
        f'{{"n": "é{number}"}}' if number % 7 else "" for number in range(300)
    ]
    write_landed_file(tmp_path, "2025-01", input_lines)
    small_file = write_landed_file(tmp_path, "2025-02", [])
    small_file.write_bytes(b"first\r\n\nlast")
    os.utime(small_file, (86400.5, 86400.5))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)

    lines = landed.read_landed_lines(session, str(tmp_path), whole_file_bytes)

    january_df, february_df = (
        lines.filter(f"source_month = '2025-0{month}'") for month in (1, 2)
    )
    assert collect_sorted_rows(january_df, "line_no", "line_text") == list(
        enumerate(input_lines, 1)
    )
    assert collect_column(february_df, "line_text", by="line_no") == [
        "first",
        "",
        "last",
    ]
    assert february_df.first().modified_at == datetime(1970, 1, 2, 0, 0, 0, 500000)


@pytest.mark.parametrize("name", ["", "absent", "absent.parquet"])
def test_raises_when_no_landed_files_exist(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        landed.read_landed_lines(spark, str(tmp_path / name))


def test_read_json_lines_skips_blank_lines_and_fails_on_malformed_records(
    spark, tmp_path
):
    write_landed_file(tmp_path, "2025-01", [{"a": 1}, "", {"b": "x"}])
    assert collect_sorted_rows(landed.read_json_lines(spark, str(tmp_path))) == [
        (None, "x"),
        (1, None),
    ]
    # The truncated line is synthetic test data.
    write_landed_file(tmp_path, "2025-01", ['{"a": '], batch_id=2)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        landed.read_json_lines(spark, str(tmp_path), "a bigint").collect()


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
def test_decoded_lines_match_for_whole_and_split_files(
    spark, tmp_path, whole_file_bytes
):
    # The invalid UTF-8 byte and the byte order marks (BOMs) are synthetic test data.
    bom = "\ufeff".encode()
    write_landed_file(tmp_path, "2025-01", []).write_bytes(
        bom + b"a\r\nb\rc\n" + bom + b"d\n\xffe"
    )
    lines = landed.read_landed_lines(spark, str(tmp_path), whole_file_bytes)
    assert collect_column(lines, "line_text", by="line_no") == [
        "a",
        "b\rc",
        "\ufeffd",
        "\ufffde",
    ]


def test_large_file_sets_are_listed_and_read_on_executors(spark, tmp_path):
    expected = [(f"2025-0{1 + number % 3}", 1, str(number)) for number in range(10_050)]
    for month, _, text in expected:
        write_landed_file(tmp_path, month, [text], int(text))
    lines = landed.read_landed_lines(spark, str(tmp_path))
    assert not any(path.endswith(".jsonl") for path in lines.inputFiles())
    assert collect_sorted_rows(lines, "source_month", "line_no", "line_text") == sorted(
        expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 20, 2**25])
def test_direct_executor_reads_match_file_scan(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    # The invalid UTF-8 byte, the BOM and the unusual paths are synthetic test data.
    contents = {
        "yellow/2025-01/batch_00001.jsonl": "\ufeffa\r\nb\rc\n\n".encode() + b"\xffe",
        "yellow/2025-01/batch_00002.jsonl": b"",
        "yellow/2025-01/é [a]{b}*%20+.json": b"a longer line\n" * 3,
        "yellow/2025-01/notes.md": b"not landed",
        "yellow/2025-01/.draft/batch_00003.jsonl": b"hidden",
        "yellow/2025-01/_batch_00004.jsonl": b"hidden",
        "_state/ledger/batch_00005.jsonl": b"hidden",
        "=/%5Fa%20b/batch_00006.jsonl": b"x" * 9 * 2**20,
        "old/green/source_month=2025-02/part-0.txt": b"1\n2\n",
    }
    bronze_dir = tmp_path / "my bronze"
    for name, content in contents.items():
        (bronze_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (bronze_dir / name).write_bytes(content)

    def read_schemas_and_rows() -> list[tuple]:
        dfs = [
            landed.read_landed_lines(
                spark, str(bronze_dir), whole_file_bytes, months, True
            )
            for months in (None, ["2025-01"])
        ]
        return [(df.dtypes, collect_sorted_rows(df)) for df in dfs]

    scan_results = read_schemas_and_rows()
    assert [len(rows) for _, rows in scan_results] == [11, 8]
    monkeypatch.setattr(landed, "_MOST_SCANNED_FILES", 0)
    assert read_schemas_and_rows() == scan_results


def test_executor_listing_raises_when_only_unsupported_files_exist(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "notes.md").write_text("not landed")
    monkeypatch.setattr(landed, "_MOST_SCANNED_FILES", 0)
    with pytest.raises(FileNotFoundError):
        landed.read_landed_lines(spark, str(tmp_path))


def test_spread_repartitions_only_when_most_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(9, numPartitions=cores)
    single_partition_df = spark.range(9, numPartitions=1)
    assert spread(parallel_df, "id") is parallel_df
    assert spread(single_partition_df, "id").rdd.getNumPartitions() * 2 >= cores
