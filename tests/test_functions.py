"""Test datetime and money column expressions against plain Python equivalents."""

import math
from datetime import datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st

from farebox.functions import clock, money
from tests.builders import collect_column, create_dataframe

TIMESTAMPS = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(TIMESTAMPS, TIMESTAMPS), min_size=30, max_size=60))
@example([(datetime(2025, 3, 9, 1, 59, 50), datetime(2025, 3, 9, 2, 30))])
@example([(datetime(1969, 12, 31, 23, 59, 59, 1), datetime(1970, 1, 1))])
def test_datetime_expressions_match_python(spark, pairs):
    result_df = create_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz", pairs
    ).select(
        "a",
        "b",
        clock.truncate("a", clock.HOUR),
        clock.day("a"),
        clock.month_label("a"),
        clock.hour_of_day("a"),
        clock.iso_weekday("a"),
        clock.boundary_minutes("a", "b"),
        clock.elapsed_minutes("a", "b"),
    )
    for start, end, *values in result_df.collect():
        elapsed_delta = end.replace(microsecond=0) - start.replace(microsecond=0)
        boundary_delta = end.replace(second=0, microsecond=0) - start.replace(
            second=0, microsecond=0
        )
        assert values == [
            start.replace(minute=0, second=0, microsecond=0),
            start.date(),
            f"{start:%Y-%m}",
            start.hour,
            start.isoweekday(),
            boundary_delta.total_seconds() / 60,
            elapsed_delta.total_seconds() / 60,
        ]


def test_percent_matches_python_rounding_including_ties(spark):
    total = 20_000
    percent_df = spark.range(total + 1).withColumn(
        "percent", money.percent("id", str(total))
    )
    expected = [round(part / total * 100, 2) for part in range(total + 1)]
    assert collect_column(percent_df, "percent", by="id") == expected


def test_percent_returns_zero_for_zero_denominator(spark):
    assert spark.range(1).select(money.percent("id", "id")).first()[0] == 0.0


def test_cents_rounds_half_away_from_zero_and_returns_null_for_invalid_amounts(spark):
    amounts = [0.125, -0.125, 17.88, 0.0, math.nan, math.inf, 1e300, None]
    amounts_df = create_dataframe(spark, "turn int, amount double", enumerate(amounts))
    cents = collect_column(
        amounts_df.withColumn("cents", money.cents("amount")), "cents", by="turn"
    )
    assert cents == [13, -13, 1788, 0, None, None, None, None]


def test_cents_rounds_ties_using_decimal_representation(spark):
    amounts_df = spark.range(-3000, 3000).selectExpr("id", "id / 1000 AS amount")
    expected = [
        int(math.copysign((abs(mills) + 5) // 10, mills))
        for mills in range(-3000, 3000)
    ]
    assert (
        collect_column(
            amounts_df.withColumn("cents", money.cents("amount")), "cents", "id"
        )
        == expected
    )
