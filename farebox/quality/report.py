"""Data quality report with seven metrics per landed month, computed in a single scan."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators.records import first_malformed_line, count_lines_by_kind
from farebox.quality.rules import (
    LINE_COUNTS,
    Thresholds,
    check_lines,
    line_counts,
    passing_percent,
)
from farebox.schemas import ZONE_ID_RANGE
from farebox.session import checkpoint
from farebox.sinks.folders import overwrite_json_lines
from farebox.sources.landed import read_landed_lines

log = logging.getLogger(__name__)

# Maps each rule to its published metric name and definition.
_RULE_METRICS = {
    "complete": (
        "Completeness of key columns",
        "Share of records that give vendor, both times, both zones, distance, fare and total.",
    ),
    "valid_amount": (
        "Validity of amount and distance values",
        "Share of records whose distance, fare and total are numbers of at least 0.",
    ),
    "valid_zone": (
        "Validity of taxi zone IDs",
        "Share of records whose two zone ids are integers from {} to {}.".format(
            *ZONE_ID_RANGE
        ),
    ),
    "in_month": (
        "Pickup month consistency",
        "Share of records picked up in the month under which they are landed.",
    ),
}


class QualityReport(NamedTuple):
    """Metrics for the parseable months, and the first malformed line of each skipped month."""

    metrics: DataFrame
    cancelled: dict[str, str]


def _build_metric(
    name: str, definition: str, value: Column, expected: str, passed: Column | None
) -> Column:
    status = (
        F.lit("informational")
        if passed is None
        else F.when(passed, "pass").otherwise("fail")
    )
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(definition).alias("definition"),
        value.cast("string").alias("current_value"),
        F.lit(expected).alias("expected_threshold"),
        F.lit("After every ingest run").alias("update_cadence"),
        status.alias("status"),
    )


def _build_metrics(thresholds: Thresholds, generated_at: datetime) -> list[Column]:
    record_count = F.col("records")
    volume = _build_metric(
        "Row count",
        "Records landed for the month.",
        record_count,
        f">= {thresholds.rows:,}",
        record_count >= thresholds.rows,
    )
    pass_rates = [
        _build_metric(
            name,
            definition,
            F.format_string("%s%%", passing_percent(rule)),
            f">= {getattr(thresholds, rule):g}%",
            thresholds.reached(rule),
        )
        for rule, (name, definition) in _RULE_METRICS.items()
    ]
    last_modified = F.translate(
        clock.truncate("modified_at", clock.SECOND).cast("string"), " ", "T"
    )
    freshness = _build_metric(
        "Data freshness",
        "When a file of the month last changed, in UTC.",
        F.format_string("%s+00:00", last_modified),
        "Advances with every ingest run",
        None,
    )
    report_timestamp = _build_metric(
        "Metrics generated at",
        "When this report was made, in UTC.",
        F.lit(generated_at.astimezone(UTC).isoformat(timespec="seconds")),
        "N/A",
        None,
    )
    return [volume, *pass_rates, freshness, report_timestamp]


def _aggregate_monthly_counts(lines: DataFrame) -> DataFrame:
    last_modified = F.max("modified_at").alias("modified_at")
    return (
        count_lines_by_kind(
            check_lines(lines), ["source_month"], *line_counts(), last_modified
        )
        .groupBy("source_month")
        .agg(
            *(F.sum(name).alias(name) for name in LINE_COUNTS),
            last_modified,
            first_malformed_line(),
        )
    )


def build_quality_report(
    lines: DataFrame,
    thresholds: Thresholds = Thresholds(),
    generated_at: datetime | None = None,
) -> QualityReport:
    """Score landed lines by month, skipping any month that contains a malformed line."""
    monthly_counts = checkpoint(_aggregate_monthly_counts(lines))
    malformed = monthly_counts.filter("broken_lines > 0").select(
        "source_month", "first_broken"
    )
    metrics = F.array(*_build_metrics(thresholds, generated_at or datetime.now(UTC)))
    parseable = (
        monthly_counts.filter("broken_lines = 0")
        .coalesce(1)
        .sortWithinPartitions("source_month")
    )
    return QualityReport(
        parseable.select("source_month", F.inline(metrics)), dict(malformed.collect())
    )


def run_bronze_quality_report(
    spark: SparkSession,
    bronze_path: str,
    output_path: str | None = None,
    write: bool = False,
    thresholds: Thresholds = Thresholds(),
    generated_at: datetime | None = None,
    months: Sequence[str] | None = None,
) -> QualityReport:
    """Score ``bronze_path`` and print the report, or overwrite ``output_path`` if ``write`` is set.

    Threshold violations are reported without failing the job, but it fails if there are no input
    files. If ``months`` is given, only those directories are listed. Empty files count toward
    freshness.
    """
    if write and not output_path:
        raise ValueError("Writing the report needs an output path")
    lines = read_landed_lines(spark, bronze_path, months=months, with_empty_files=True)
    metrics, skipped_months = build_quality_report(lines, thresholds, generated_at)
    for month, location in sorted(skipped_months.items()):
        log.warning("No report for %s: not a JSON object at %s", month, location)
    if write:
        overwrite_json_lines(metrics, output_path)
        metrics = spark.read.json(output_path, schema=metrics.schema)
    else:
        for row in metrics.collect():
            print(
                f"{row.source_month}  {row.name:<40}{row.current_value:>26}  {row.status}"
            )
    return QualityReport(metrics, skipped_months)
