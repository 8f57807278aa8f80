"""Quality rules, the report, the gate and the profiles. Faulty lines are made up for the tests."""

import math
from datetime import UTC, datetime

import pytest

from farebox.operators.records import MalformedLineError
from farebox.plans import landed, layers
from farebox.quality import gate, profiles, report, rules
from farebox.quality.rules import Thresholds
from farebox.schemas import PICKUP
from farebox.sinks.layers import LayerFolders
from farebox.sources.landed import read_json_lines
from tests.builders import (
    create_dataframe,
    lines,
    create_raw_trips,
    record,
    collect_sorted_rows,
    trip,
    write_landed_file,
    zones,
)

TRUNCATED_LINE = '{"VendorID": 1, "fare'

# Each case pairs overrides to the default record with the rules expected to fail.
VIOLATION_CASES = [
    ({}, set()),
    ({"VendorID": ""}, {"complete"}),
    ({"VendorID": " "}, set()),
    ({"fare_amount": 0}, set()),
    ({"fare_amount": -0.01}, {"valid_amount"}),
    ({"fare_amount": "5"}, {"valid_amount"}),
    ({"fare_amount": math.nan}, {"valid_amount"}),
    ({"total_amount": None}, {"complete", "valid_amount"}),
    ({"PULocationID": 265}, set()),
    ({"PULocationID": 266}, {"valid_zone"}),
    ({"DOLocationID": 5.0}, {"valid_zone"}),
    ({PICKUP: "2025-01-31T23:30:00-04:00"}, set()),
    ({PICKUP: "2025-02-01T00:00:00"}, {"in_month"}),
    ({PICKUP: "2025-01"}, {"in_month"}),
]


def test_rules_respect_json_types(spark):
    checked_df = rules.check_lines(
        lines(spark, [record(**overrides) for overrides, _ in VIOLATION_CASES])
    )
    rows = checked_df.orderBy("line_no").collect()
    failed_rules = [{rule for rule in rules.RULES if not row[rule]} for row in rows]
    assert failed_rules == [violations for _, violations in VIOLATION_CASES]


def test_thresholds_apply_to_rounded_percentages(spark):
    counts = create_dataframe(
        spark, "complete_rows int, records int", [(98_994, 10**5), (98_996, 10**5)]
    )
    assert collect_sorted_rows(
        counts.filter(Thresholds().reached("complete")), "complete_rows"
    ) == [(98_996,)]


def test_malformed_line_cancels_report_for_affected_month_only(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    output_dir = str(tmp_path / "report")
    write_landed_file(
        bronze_dir, "2025-01", [record(), "", record(), record(fare_amount=-1)]
    )
    write_landed_file(bronze_dir, "2025-02", [record(), TRUNCATED_LINE, TRUNCATED_LINE])
    write_landed_file(bronze_dir, "2025-03", [" "])

    for day in (1, 2):
        now = datetime(2025, 10, day, tzinfo=UTC)
        result = report.run_bronze_quality_report(
            spark, str(bronze_dir), output_dir, True, Thresholds(rows=3), now
        )

    metrics = collect_sorted_rows(
        result.metrics, "source_month", "name", "current_value", "status"
    )
    assert len(metrics) == 14
    assert set(metrics) > {
        ("2025-01", "Row count", "3", "pass"),
        ("2025-01", "Completeness of key columns", "100.0%", "pass"),
        ("2025-01", "Validity of amount and distance values", "66.67%", "fail"),
        (
            "2025-01",
            "Metrics generated at",
            "2025-10-02T00:00:00+00:00",
            "informational",
        ),
        ("2025-03", "Pickup month consistency", "0.0%", "fail"),
    }
    assert result.cancelled["2025-02"].endswith(
        "yellow/2025-02/batch_00001.jsonl, line 2"
    )


def test_failing_month_does_not_overwrite_published_data(spark, tmp_path):
    output_dir = str(tmp_path / "product")

    def publish(january_fare: float, february_fare: float, **thresholds) -> list[tuple]:
        february_trip = trip(
            datetime(2025, 2, 1), source_month="2025-02", fare_amount=february_fare
        )
        raw_df = create_raw_trips(
            spark, [trip(fare_amount=january_fare), february_trip]
        )
        gate.publish_passing_months(
            raw_df, output_dir, str(tmp_path / "scores"), Thresholds(**thresholds)
        )
        return collect_sorted_rows(read_json_lines(spark, output_dir), "fare_amount")

    assert publish(1.0, 2.0) == [(1.0,), (2.0,)]
    assert publish(-3.0, 4.0) == [(1.0,), (4.0,)]
    assert publish(-3.0, 4.0, valid_amount=0) == [(-3.0,), (4.0,)]


def test_payment_codes_are_sorted_by_descending_frequency(spark):
    codes = [2, None, 1, 2, "1", 2, 3]
    payment_mix = profiles.landed_payment_mix(
        lines(spark, [record(payment_type=code) for code in codes])
    )
    ranks = [(row.payment_type, row.trips_rank) for row in payment_mix.collect()]
    assert ranks == [(2, 1), (None, 2), (1, 3), (3, 3)]


@pytest.mark.parametrize(
    ("profile", "expected"),
    [(profiles.landed_overview, [(0, None, None)]), (profiles.landed_payment_mix, [])],
)
def test_profile_logs_malformed_lines_or_raises_in_strict_mode(
    spark, caplog, profile, expected
):
    malformed_df = lines(spark, ["", TRUNCATED_LINE])
    assert collect_sorted_rows(profile(malformed_df)) == expected
    assert "batch_00001.jsonl, line 2" in caplog.text
    with pytest.raises(MalformedLineError, match="line 2"):
        profile(malformed_df, strict=True)


def test_schema_conformance_reports_json_type_of_every_key(spark):
    template = '{"a": 5.0, "b": NaN, "c": "5", "d": [], "e": true, "f": 1, "f": null, "g": 1%s}'
    actual_df = profiles.check_schema_conformance(
        lines(spark, [template % ("0" * 40)]), declared=["a", "A"]
    )
    assert collect_sorted_rows(actual_df, "field_name", "json_kind", "declared") == [
        ("A", "missing", True),
        ("a", "float", True),
        ("b", "float", False),
        ("c", "text", False),
        ("d", "nested", False),
        ("e", "boolean", False),
        ("f", "null", False),
        ("g", "integer", False),
    ]


def test_strict_compaction_fails_before_writing(spark, tmp_path, caplog):
    bronze_dir = tmp_path / "bronze"
    table_dir = tmp_path / "table"
    write_landed_file(bronze_dir, "2025-01", [TRUNCATED_LINE, "", record()])

    with pytest.raises(MalformedLineError):
        landed.compact_landed(spark, str(bronze_dir), str(table_dir), strict=True)
    assert not table_dir.exists()

    assert collect_sorted_rows(
        landed.compact_landed(spark, str(bronze_dir), str(table_dir)), "line_no"
    ) == [(3,)]
    assert "line 1" in caplog.text


def test_refine_landed_quarantines_malformed_lines(spark, tmp_path):
    folders = LayerFolders(spark, str(tmp_path / "layers"))
    write_landed_file(tmp_path / "bronze", "2025-01", [record(), TRUNCATED_LINE])

    gold_tables = landed.refine_landed(folders, str(tmp_path / "bronze"), zones(spark))

    quarantine_df = spark.read.parquet(folders.path(landed.MALFORMED_LINES))
    assert collect_sorted_rows(quarantine_df, "line_no", "line_text") == [
        (2, TRUNCATED_LINE)
    ]
    assert collect_sorted_rows(
        gold_tables[layers.GOLD_PAYMENTS], "description", "revenue"
    ) == [("Credit Card", 15.25)]
