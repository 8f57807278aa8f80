"""Bronze data quality rules, shared by typed trips and landed JSON Lines.

These are less strict than the cleansing rules: a zero fare is valid here but dropped in silver.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, money
from farebox.operators.records import parse_trip_lines
from farebox.schemas import DROPOFF, JSON_KEYS, PICKUP, ZONE_ID_RANGE

_ZONES = ("pulocationid", "dolocationid")
_AMOUNTS = ("trip_distance", "fare_amount", "total_amount")

# Columns required by the completeness check.
KEY_COLUMNS = ("vendorid", PICKUP, DROPOFF, *_ZONES, *_AMOUNTS)

RULES = ("complete", "valid_amount", "valid_zone", "in_month")

_LINE_KINDS = {"records": "record", "blank_lines": "blank", "broken_lines": "broken"}
LINE_COUNTS = (*_LINE_KINDS, *(f"{rule}_rows" for rule in RULES))


@dataclass(frozen=True)
class Thresholds:
    """Monthly quality thresholds: a minimum row count and a minimum pass percentage per rule."""

    rows: int = 3_500_000
    complete: float = 99
    valid_amount: float = 90
    valid_zone: float = 99
    in_month: float = 99

    def reached(self, rule: str) -> Column:
        """Return whether a rule's *rounded* pass rate meets its threshold (98.996 meets 99)."""
        return passing_percent(rule) >= getattr(self, rule)

    def all_reached(self) -> Column:
        """Return whether all four pass rates meet their thresholds, ignoring the row count."""
        return _all(map(self.reached, RULES))


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def _key_columns_not_null() -> Column:
    return _all(F.isnotnull(name) for name in KEY_COLUMNS)


def _with_rules(trips: DataFrame, is_complete: Column) -> DataFrame:
    return trips.withColumns(
        {
            "complete": is_complete,
            "valid_amount": _all(F.nanvl(name, F.lit(-1)) >= 0 for name in _AMOUNTS),
            "valid_zone": _all(F.col(name).between(*ZONE_ID_RANGE) for name in _ZONES),
            "in_month": clock.month_label(PICKUP) == F.col("source_month"),
        }
    )


def check_trips(raw: DataFrame) -> DataFrame:
    """Add a boolean column per rule to typed trips. Null counts as a failure."""
    return _with_rules(raw, _key_columns_not_null())


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` and a boolean column per rule to landed lines, using strict JSON types.

    A quoted number is present but not numeric, and ``5.0`` is numeric but not a valid zone ID.
    Typed parsing cannot distinguish these values from missing ones, so the few records with a
    null required column are reparsed with string fields.
    """
    keys = [JSON_KEYS[name] for name in KEY_COLUMNS]
    string_record = F.from_json("line_text", ", ".join(f"{key} string" for key in keys))
    all_present = F.forall(
        F.array(string_record), lambda record: _all(record[key] != "" for key in keys)
    )
    is_complete = F.when(_key_columns_not_null(), True).when(
        F.col("line_kind") == "record", all_present
    )
    return _with_rules(parse_trip_lines(lines, KEY_COLUMNS), is_complete)


def rule_counts() -> list[Column]:
    """Return a ``RULE_rows`` aggregate expression per rule that counts the passing rows."""
    return [F.expr(f"count_if({rule}) AS {rule}_rows") for rule in RULES]


def line_counts() -> list[Column]:
    """Return aggregate expressions counting checked lines by kind, followed by the rule counts."""
    line_kind = F.col("line_kind")
    counts = [
        F.count_if(line_kind == value).alias(name)
        for name, value in _LINE_KINDS.items()
    ]
    return counts + rule_counts()


def passing_percent(rule: str) -> Column:
    """Return a rule's pass count as a percentage of ``records``, rounded to two decimal places."""
    return money.percent(f"{rule}_rows", "records")


def score_files(lines: DataFrame) -> DataFrame:
    """Return line and rule counts per landed file, to identify files that lower a month's score."""
    last_modified = F.max("modified_at").alias("modified_at")
    return check_lines(lines).groupBy("file_path").agg(last_modified, *line_counts())
