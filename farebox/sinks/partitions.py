"""Partition-level table updates, so write cost scales with the affected partitions."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources import filesystem
from farebox.sources.parquet import no_rows

Partition = tuple
"""The values of a table's partition columns, in order."""

# The characters that Spark percent-encodes in the name of a partition folder.
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(path: str, columns: Sequence[str], partition: Partition) -> str:
    for column, value in zip(columns, partition, strict=True):
        name = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
        path += f"/{column}=" + _CHARS_TO_ESCAPE.sub(
            lambda match: f"%{ord(match[0]):02X}", name
        )
    return path


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    partitions: Sequence[Partition],
    file_format: str = "parquet",
    **options: str | int,
) -> None:
    """Overwrite ``partitions`` with ``rows``, leaving other partitions unchanged.

    A dynamic overwrite skips partitions that receive no rows, so any that still contain their
    old files are then overwritten with an empty DataFrame.
    """
    spark = rows.sparkSession
    folders = [_folder(path, columns, partition) for partition in partitions]
    old_files_by_folder = {
        folder: filesystem.glob(spark, f"{folder}/part-*") for folder in folders
    }
    rows.write.partitionBy(*columns).save(
        path, file_format, "overwrite", partitionOverwriteMode="dynamic", **options
    )
    for folder, old_files in old_files_by_folder.items():
        if old_files and filesystem.exists(spark, old_files[0]):
            rows.drop(*columns).limit(0).write.save(
                folder, file_format, "overwrite", **options
            )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others.

        A missing table or partition is treated as empty.
        """
        return self._scan(self._existing(partitions))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        rebalanced_df = rows.hint("rebalance", *self.partition_by)
        rebalanced_df.write.partitionBy(*self.partition_by).mode("append").parquet(
            self.path
        )

    def replace(self, rows: DataFrame, partitions: Sequence[Partition]) -> None:
        """Overwrite ``partitions`` with ``rows``, which must not be read from this table."""
        overwrite_partitions(rows, self.path, self.partition_by, partitions)

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their existing rows.

        Swapping folders is not atomic, so the new rows are fully staged under ``_pending`` before
        existing rows are overwritten; the next call begins with :meth:`recover`.
        ``transform`` must be idempotent, because a retry after a failure applies it again.
        """
        self.recover()
        if not partitions:
            return
        folders = self._existing(partitions)
        rows = transform(self._scan(folders)).hint("rebalance", *self.partition_by)
        if not folders:
            self.replace(rows, [])
            return
        with filesystem.working_folder(
            self.spark, f"{self.path}/_pending"
        ) as staging_path:
            rows.write.parquet(staging_path)
            self.replace(
                self.spark.read.schema(self.schema).parquet(staging_path), partitions
            )

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], keys: DataFrame | None = None
    ) -> list[Partition]:
        """Upsert ``rows``, matching on ``key_columns`` with null-safe equality.

        Only partitions with a matching key are rewritten; the others are appended to. Pass
        ``keys``, with the key and partition columns, to also delete keys absent from ``rows``.
        Returns the affected partitions.
        """
        keys = rows if keys is None else keys
        incoming_keys = keys.selectExpr(
            *(f"{name} AS new_{name}" for name in key_columns)
        )

        def join_on_keys(df: DataFrame, how: str) -> DataFrame:
            conditions = [
                df[name].eqNullSafe(incoming_keys[f"new_{name}"])
                for name in key_columns
            ]
            return df.join(incoming_keys, conditions, how)

        self.recover()
        affected = self.partitions_of(keys)
        folders = self._existing(affected)
        matched = (
            self.partitions_of(join_on_keys(self._scan(folders), "left_semi"))
            if folders
            else []
        )
        updates_df = rows.filter(self._lies_in(matched))
        self.rewrite(
            matched, lambda df: join_on_keys(df, "left_anti").unionByName(updates_df)
        )
        if len(matched) < len(affected):
            self.append(rows.filter(~self._lies_in(matched)))
        return affected

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers must call this before relying on a read."""
        for marker in filesystem.glob(self.spark, f"{self.path}/_pending/*/_SUCCESS"):
            staging_path = marker.removesuffix("/_SUCCESS")
            if not filesystem.exists(self.spark, f"{staging_path}/_APPLIED"):
                self.replace(
                    self.spark.read.schema(self.schema).parquet(staging_path), []
                )
                filesystem.write_text(self.spark, f"{staging_path}/_APPLIED")

    def _lies_in(self, partitions: Sequence[Partition]) -> Column:
        def to_string_array(values: Iterable[Column]) -> Column:
            return F.array(*(value.cast("string") for value in values))

        row_partition = to_string_array(map(F.col, self.partition_by))
        return row_partition.isin(
            [to_string_array(map(F.lit, partition)) for partition in partitions]
        )

    def _existing(self, partitions: Sequence[Partition] | None) -> list[str]:
        if not filesystem.exists(self.spark, self.path):
            return []
        if partitions is None:
            return [self.path]
        folders = (
            _folder(self.path, self.partition_by, partition) for partition in partitions
        )
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
