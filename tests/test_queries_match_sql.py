"""Tests that each SQL-expressible query matches its reference SQL on clean and edge-case data."""

from importlib import import_module

import pytest

from farebox.catalog import get_queries_by_name
from farebox.plans import queries as plans
from farebox.plans.sql import SUMMARY_COUNTS
from farebox.quality import queries as quality
from farebox.quality.sql import REPORT_VALUES
from tests.compare import assert_matches_sql


def _get_queries_with_sql():
    """Yield queries paired with the same-named constant in their package's ``sql`` module."""
    for name, query in get_queries_by_name().items():
        package = query.__module__.removesuffix(".queries")
        if package != "farebox.models":
            sql = getattr(import_module(f"{package}.sql"), name.upper(), None)
            if sql:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_get_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_summary_matches_sql_excluding_timestamp(spark, data_dir):
    summary = plans.silver_data_quality_summary(spark, data_dir)
    assert_matches_sql(summary.drop("generated_at"), data_dir, SUMMARY_COUNTS)


def test_report_matches_sql_excluding_descriptive_columns(spark, data_dir):
    report = quality.bronze_quality_report(spark, data_dir)
    values = report.select("source_month", "name", "current_value", "status")
    assert_matches_sql(values, data_dir, REPORT_VALUES)
