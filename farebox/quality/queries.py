"""Queries that run the quality scores, profiles and audits against a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farebox.data_folder import (
    landing_location,
    read_datasets,
    read_raw_trips,
    read_zones,
)
from farebox.operators.datasets import union_pickups
from farebox.quality import audits, gate, profiles, report, rules
from farebox.session import scratch_folder
from farebox.sources.landed import read_landed_lines


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_lines(spark, landing_location(data_dir))


def bronze_quality_report(
    spark: SparkSession,
    data_dir: str,
    generated_at: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Score each landed month against the quality thresholds and save the report."""
    bronze_path = landing_location(data_dir)
    output_path = scratch_folder(spark, "report")
    result = report.run_bronze_quality_report(
        spark, bronze_path, output_path, write=True, generated_at=generated_at
    )
    return result.metrics


def quality_by_landed_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line counts and rule pass counts for each landed file."""
    lines = read_landed_lines(spark, landing_location(data_dir), with_empty_files=True)
    return rules.score_files(lines)


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source month and publish those that pass to a new product directory."""
    output_dir = scratch_folder(spark, "gate")
    raw = read_raw_trips(spark, data_dir)
    return gate.publish_passing_months(
        raw, f"{output_dir}/product", f"{output_dir}/scores"
    )


def bronze_profile(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the count, mean distance and mean total amount of the raw landed trips."""
    return profiles.landed_overview(_read_lines(spark, data_dir), strict)


def bronze_payment_mix(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rank the payment codes of the raw landed trips by trip count."""
    return profiles.landed_payment_mix(_read_lines(spark, data_dir), strict)


def landed_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, undeclared keys and observed JSON types in landed records."""
    return profiles.check_schema_conformance(_read_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric trip column by month."""
    return profiles.profile_columns(read_raw_trips(spark, data_dir))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift between consecutive monthly files."""
    return profiles.measure_drift(read_raw_trips(spark, data_dir))


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of the duplicates and refunded trips that pass cleansing."""
    return audits.compute_overstated_revenue(read_raw_trips(spark, data_dir))


def rule_failures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each cleansing rule, per month and vendor."""
    return audits.count_rule_failures(read_raw_trips(spark, data_dir))


def minutes_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass the table build's duration rule but fail the folder build's."""
    return audits.find_duration_mismatches(read_raw_trips(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip counts across bronze, silver and the hourly zone metrics."""
    return audits.reconcile_layer_totals(
        read_raw_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone IDs whose trips a zone join would drop or duplicate."""
    return audits.find_zone_lookup_issues(
        read_raw_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def stray_pickup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of actual pickup months in each monthly file."""
    return audits.pickup_months_by_file(union_pickups(read_datasets(spark, data_dir)))


def reconcile_source_to_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus landed rows against the source files, per month."""
    raw = read_raw_trips(spark, data_dir)
    return audits.reconcile_source_with_landed(raw, _read_lines(spark, data_dir))
