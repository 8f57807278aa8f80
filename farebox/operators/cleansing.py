"""Raw-to-silver trip cleansing: derived measures and validation rules.

A rule is true, false, or unknown because an input is null. A trip is *clean* if all rules are
true and *invalid* if any is false. The rest are *undecided*: excluded from silver, but not counted
as invalid. Every job takes its predicates from :class:`TripRules` to keep validation consistent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import clock, money
from farebox.schemas import DROPOFF, LINEAGE_COLUMNS, PICKUP, TRIP_TYPES

_DURATION_FUNCTIONS = {
    "boundary": clock.boundary_minutes,
    "elapsed": clock.elapsed_minutes,
}


def _between_sql(column: str, low: int, high: int) -> str:
    return f"{column} >= {low} AND {column} <= {high}"


@dataclass(frozen=True)
class TripRules:
    """Validation rules for trips. Range bounds are inclusive.

    ``duration`` chooses how minutes are measured: by minute boundaries crossed, or by elapsed
    time. The two can classify trips differently if under a minute or just over the maximum.
    """

    duration: Literal["boundary", "elapsed"] = "boundary"
    passengers: tuple[int, int] = (1, 6)
    minutes: tuple[int, int] = (1, 240)

    def __post_init__(self) -> None:
        if self.duration not in _DURATION_FUNCTIONS:
            raise ValueError(
                f"duration must be one of {list(_DURATION_FUNCTIONS)}, got {self.duration!r}"
            )

    def trip_minutes(
        self, pickup_col: str = PICKUP, dropoff_col: str = DROPOFF
    ) -> Column:
        """Return the trip duration in minutes, using the configured method."""
        return _DURATION_FUNCTIONS[self.duration](pickup_col, dropoff_col)

    def conditions(self) -> dict[str, str]:
        """Map rule names to SQL predicates. The trips must have a ``trip_minutes`` column."""
        return {
            "distance": "trip_distance > 0",
            "fare": "fare_amount > 0",
            "passengers": _between_sql("passenger_count", *self.passengers),
            "minutes": _between_sql("trip_minutes", *self.minutes),
            "pickup_zone": "pulocationid IS NOT NULL",
            "dropoff_zone": "dolocationid IS NOT NULL",
        }

    def verdict(self) -> Column:
        """Return a column that is true for clean trips, false for invalid, null for undecided."""
        return F.expr(" AND ".join(self.conditions().values()))

    def is_invalid(self) -> Column:
        """Return a non-null flag that is true if any rule is false."""
        return self.verdict().eqNullSafe(False)

    def names_where(self, outcome: Literal["FALSE", "UNKNOWN"]) -> Column:
        """Return the comma-separated names of the rules that evaluate to ``outcome``."""
        name_exprs = [
            f"if(({condition}) IS {outcome}, '{name}', NULL)"
            for name, condition in self.conditions().items()
        ]
        return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


BOUNDARY_RULES = TripRules()
ELAPSED_RULES = TripRules(duration="elapsed")


def project_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select lineage columns, ``keep`` and the twenty trip columns, with silver timestamp names.

    Older files predate some fees, so missing columns are filled with null. Only
    ``cbd_congestion_fee`` defaults to zero.
    """
    column_exprs = {
        name: (
            name
            if name in map(str.lower, raw.columns)
            else f"CAST(NULL AS {data_type})"
        )
        for name, data_type in TRIP_TYPES.items()
    }
    column_exprs["cbd_congestion_fee"] = (
        f"coalesce({column_exprs['cbd_congestion_fee']}, 0D)"
    )
    aliases = {PICKUP: "pickup_ts", DROPOFF: "dropoff_ts"}
    return raw.selectExpr(
        *(name for name in LINEAGE_COLUMNS if name in raw.columns),
        *keep,
        *(
            f"{expr} AS {aliases.get(name, name)}"
            for name, expr in column_exprs.items()
        ),
    )


def derive_trips(
    raw: DataFrame, rules: TripRules = BOUNDARY_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive silver columns for every trip: duration, revenue, fare per mile and invalid flag."""
    measures = {
        "trip_minutes": rules.trip_minutes("pickup_ts", "dropoff_ts"),
        "gross_revenue": money.gross_revenue(),
        "fare_per_mile": money.fare_per_mile(),
    }
    trips = project_trips(raw, keep).withColumns(measures)
    return trips.withColumn("invalid_trip_flag", rules.is_invalid())


def clean_trips(
    raw: DataFrame, rules: TripRules = BOUNDARY_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the silver trips, which pass every rule. Duplicates are not removed."""
    return derive_trips(raw, rules, keep).filter(rules.verdict())


def get_rejected_trips(raw: DataFrame, rules: TripRules = BOUNDARY_RULES) -> DataFrame:
    """Return raw rows excluded from silver, with their verdict and failed or unknown rules."""
    return (
        raw.withColumn("trip_minutes", rules.trip_minutes())
        .filter(~rules.verdict().eqNullSafe(True))
        .withColumns(
            {
                "verdict": F.when(rules.is_invalid(), "invalid").otherwise("undecided"),
                "failed_rules": rules.names_where("FALSE"),
                "unknown_rules": rules.names_where("UNKNOWN"),
            }
        )
    )


def summarize_cleaning(raw: DataFrame, rules: TripRules = BOUNDARY_RULES) -> DataFrame:
    """Return one row of raw, invalid and clean trip counts, computed in a single scan.

    Undecided trips count as neither invalid nor clean. The invalid count is null for empty input.
    """
    return raw.withColumn("trip_minutes", rules.trip_minutes()).agg(
        F.current_timestamp().alias("generated_at"),
        F.count("*").alias("bronze_rows"),
        F.sum(rules.is_invalid().cast("int")).alias("invalid_bronze_rows"),
        F.count_if(rules.verdict()).alias("silver_rows"),
    )
