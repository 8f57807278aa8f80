"""Incrementally load, reload and reissue individual months without rebuilding the layers.

A monthly file can contain trips dated in other months, so a gold row can depend on several source
months. Each mart's partial aggregates (``shares``) are therefore stored per source month. A load
overwrites its own partial aggregates and recomputes the gold partitions affected by the old or new
version of the data. Lineage stored with the partial aggregates identifies those partitions, so a
load reads no other month's trips, and no partial aggregates or gold rows beyond those partitions.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.operators import marts
from farebox.operators.cleansing import BOUNDARY_RULES, TripRules, clean_trips
from farebox.plans.layers import (
    BRONZE_TRIPS,
    MONTH_PARTITION_COLUMNS,
    GOLD_PAYMENTS,
    GOLD_ZONE_HOURS,
    SILVER_TRIPS,
)
from farebox.session import run_concurrently
from farebox.sinks.layers import LayerFolders
from farebox.sinks.partitions import PartitionedTable, overwrite_partitions
from farebox.sources import filesystem
from farebox.sources.parquet import no_rows

_LOADS_SCHEMA = "source_month string, state string, changed_at timestamp"


@dataclass(frozen=True)
class Mart:
    """A gold table definition: its partial aggregates, their timestamp, and how to merge them."""

    relation: str
    shares: Callable[[DataFrame, Sequence[str]], DataFrame]
    share_time: Column
    combine: Callable[..., DataFrame]
    time_column: str


def payment_mart() -> Mart:
    """Return the mart definition for daily payment type metrics."""
    day = clock.period_start("day", clock.DAY)
    return Mart(
        GOLD_PAYMENTS, marts.payment_shares, day, marts.combine_payments, "service_day"
    )


def zone_hour_mart(zones: DataFrame) -> Mart:
    """Return the mart definition for hourly zone metrics, with zone names from ``zones``."""
    hour = clock.period_start("hour", clock.HOUR)
    combine = partial(marts.combine_zone_hours, zones=zones)
    return Mart(GOLD_ZONE_HOURS, marts.zone_hour_shares, hour, combine, "pickup_hour")


def list_source_months(raw_trips: DataFrame) -> list[str]:
    """Return the distinct source months in ascending order."""
    return sorted(
        row.source_month
        for row in raw_trips.select("source_month").distinct().collect()
    )


@dataclass(frozen=True)
class MonthlyLayers:
    """Layers maintained incrementally by month. Gold rows list their ``source_months``.

    If ``keeps_bronze`` is false, the monthly source files serve as the raw layer.
    """

    folders: LayerFolders
    marts: Sequence[Mart]
    rules: TripRules = BOUNDARY_RULES
    keeps_bronze: bool = True

    def load(self, raw_trips: DataFrame, months: Sequence[str]) -> dict[str, DataFrame]:
        """Overwrite ``months`` in every layer using the matching rows of ``raw_trips``.

        Every write is an overwrite, so reruns never double-count, even after an interrupted load.
        Returns the stored marts.
        """
        self._refuse_full_rebuild()
        raw_trips = raw_trips.filter(F.col("source_month").isin(list(months)))
        spark = self.folders.spark
        cleaned = clean_trips(raw_trips, self.rules)
        outputs = {SILVER_TRIPS: cleaned} | (
            {BRONZE_TRIPS: raw_trips} if self.keeps_bronze else {}
        )
        self._note(months, "loading")
        writes = (
            partial(self._replace_months, name, df, months)
            for name, df in outputs.items()
        )
        run_concurrently(spark, *writes)
        silver_table = PartitionedTable(
            spark,
            self.folders.path(SILVER_TRIPS),
            cleaned.schema,
            MONTH_PARTITION_COLUMNS,
        )
        silver = silver_table.read([(month,) for month in months])
        refreshes = (
            partial(self._refresh, mart, silver, months) for mart in self.marts
        )
        gold = run_concurrently(spark, *refreshes)
        self._note(months, "loaded")
        return {mart.relation: df for mart, df in zip(self.marts, gold)}

    def loads(self) -> DataFrame:
        """Return each month's ``state``: loaded, or loading if its last load did not finish."""
        spark = self.folders.spark
        folder = self.folders.path("loads")
        if not filesystem.exists(spark, folder):
            return no_rows(spark, _LOADS_SCHEMA)
        return spark.read.json(folder, schema=_LOADS_SCHEMA)

    def _refuse_full_rebuild(self) -> None:
        """Raise ``ValueError`` if a mart was written by a full rebuild.

        Full rebuilds store no partial aggregates, so an incremental load would lose other months.
        """
        for path in (self.folders.path(mart.relation) for mart in self.marts):
            if filesystem.glob(self.folders.spark, f"{path}/part-*"):
                raise ValueError(
                    f"{path} comes from a full rebuild; load into another target"
                )

    def _note(self, months: Sequence[str], state: str) -> None:
        now = datetime.now(UTC).isoformat()
        for month in months:
            entry = json.dumps(
                {"source_month": month, "state": state, "changed_at": now}
            )
            path = f"{self.folders.path('loads')}/month-{quote(month, safe='')}.json"
            filesystem.write_text(self.folders.spark, path, entry)

    def _replace_months(
        self, relation: str, df: DataFrame, months: Sequence[str]
    ) -> None:
        partitions = [(month,) for month in months]
        overwrite_partitions(
            df, self.folders.path(relation), MONTH_PARTITION_COLUMNS, partitions
        )

    def _refresh(
        self, mart: Mart, silver: DataFrame, months: Sequence[str]
    ) -> DataFrame:
        spark = self.folders.spark
        relation = f"{mart.relation}_shares"

        def merge_partials(partials: DataFrame) -> DataFrame:
            merged = mart.combine(
                partials, source_months=F.sort_array(F.collect_set("source_month"))
            )
            return merged.withColumn("month", clock.month_label(mart.time_column))

        new_partials = (
            mart.shares(silver, MONTH_PARTITION_COLUMNS)
            .withColumn("month", mart.share_time)
            .withColumn("month", clock.month_label("month"))
        )
        partials_table = PartitionedTable(
            spark,
            self.folders.path(relation),
            new_partials.schema,
            MONTH_PARTITION_COLUMNS,
        )
        gold_table = PartitionedTable(
            spark,
            self.folders.path(mart.relation),
            merge_partials(new_partials).schema,
            ["month"],
        )
        lineage = _MonthLineage(spark, f"{partials_table.path}/_reach")
        if not (old_lineage := lineage.read()):
            lineage.note(old_lineage := _MonthLineage.of(partials_table.read()))
        self._replace_months(relation, new_partials, months)

        loaded_partials = partials_table.read([(month,) for month in months])
        new_lineage = {month: set() for month in months} | _MonthLineage.of(
            loaded_partials
        )
        # Keep both old and new lineage until gold is updated, so an interrupted load can recover.
        combined_lineage = {
            month: new_lineage[month] | old_lineage.get(month, set())
            for month in months
        }
        lineage.note(combined_lineage)

        affected_months = set().union(*combined_lineage.values())
        source_partitions = [
            (month,)
            for month, gold_months in (old_lineage | new_lineage).items()
            if gold_months & affected_months
        ]
        affected_partials = partials_table.read(source_partitions).filter(
            F.col("month").isin(affected_months)
        )
        gold_table.replace(
            merge_partials(affected_partials).hint("rebalance", "month"),
            [(month,) for month in affected_months],
        )
        lineage.note(new_lineage)
        return gold_table.read().drop("month")


@dataclass(frozen=True)
class _MonthLineage:
    """A persisted mapping from each source month to the gold months it contributes to."""

    spark: SparkSession
    folder: str

    @staticmethod
    def of(partials: DataFrame) -> dict[str, set[str]]:
        rows = (
            partials.groupBy(*MONTH_PARTITION_COLUMNS)
            .agg(F.collect_set("month"))
            .collect()
        )
        return {month: set(gold_months) for month, gold_months in rows}

    def read(self) -> dict[str, set[str]]:
        paths = filesystem.glob(self.spark, f"{self.folder}/month-*.json")
        entries = (json.loads(filesystem.read_text(self.spark, path)) for path in paths)
        return {entry["source_month"]: set(entry["gold_months"]) for entry in entries}

    def note(self, lineage: dict[str, set[str]]) -> None:
        for month, gold_months in lineage.items():
            entry = json.dumps(
                {"source_month": month, "gold_months": sorted(gold_months)}
            )
            path = f"{self.folder}/month-{quote(month, safe='')}.json"
            filesystem.write_text(self.spark, path, entry)
