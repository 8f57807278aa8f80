"""Incrementally maintained totals over a detail table whose rows can be replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sinks.folders import overwrite_parquet
from farebox.sinks.partitions import Partition, PartitionedTable
from farebox.sources.parquet import read_parquet_or_empty
from farebox.streaming.job import StreamJob


class BlockTotals:
    """A job's ``totals`` table, aggregated from per-block subtotals of the detail table.

    Subtotals of changed blocks are recomputed from scratch. Nothing is subtracted, so replaced
    rows leave no residual rounding error and updates are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        key: dict[str, str],
        amounts: dict[str, str],
    ) -> None:
        """``key`` and ``amounts`` map column names to their types."""
        self._key = list(key)
        self._sums = [F.sum(name).alias(name) for name in amounts]
        self._schema = ", ".join(
            f"{name} {dtype}" for name, dtype in (key | amounts).items()
        )
        self._path = job.path("totals")
        self._subtotals = PartitionedTable(
            spark, job.path("subtotals"), f"{self._schema}, block string", ["block"]
        )

    def update(self, amounts: DataFrame, blocks: list[Partition]) -> None:
        """Overwrite the subtotals of ``blocks`` and recompute the totals.

        ``amounts`` must have a ``block`` column and contain all current rows of those blocks.
        """
        subtotals = amounts.groupBy(*self._key, "block").agg(*self._sums)
        self._subtotals.replace(subtotals.hint("rebalance", "block"), blocks)
        overwrite_parquet(
            self._subtotals.read().groupBy(*self._key).agg(*self._sums), self._path
        )

    def read(self) -> DataFrame:
        """Return the stored totals, or an empty DataFrame if none have been written."""
        return read_parquet_or_empty(self._subtotals.spark, self._path, self._schema)
