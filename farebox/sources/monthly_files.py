"""Readers for monthly trip files, named ``DATASET_tripdata_YYYY-MM.parquet``.

A monthly file is a single Parquet file, or a folder of that name with part files ordered by name.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import DATASETS, TRIP_TYPES
from farebox.session import run_concurrently
from farebox.sources import filesystem
from farebox.sources.parquet import stream_parquet

_MONTH_PATTERN = re.compile(r"\d{4}-(0[1-9]|1[0-2])")


def monthly_file_name(dataset: str, month: str) -> str:
    """Return the published file name for a dataset and month."""
    return f"{dataset}_tripdata_{month}.parquet"


def validate_selection(dataset: str, months: Sequence[str]) -> None:
    """Reject unknown datasets and malformed months before they become part of a path."""
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}"
        )
    validate_months(months)


def validate_months(months: Sequence[str]) -> None:
    """Reject months that are not in ``YYYY-MM`` format."""
    malformed = [month for month in months if not _MONTH_PATTERN.fullmatch(month)]
    if malformed:
        raise ValueError(f"Months must be written YYYY-MM, got {malformed}")


def find_monthly_files(
    spark: SparkSession, folder: str, dataset: str, months: Sequence[str] | None = None
) -> dict[str, str]:
    """Map months to paths: the requested months in the order given, or all months in the folder.

    Raises ``FileNotFoundError`` if a requested file is missing or no files are selected.
    """
    validate_selection(dataset, months or [])
    pattern = f"{folder}/{monthly_file_name(dataset, '*')}"
    available = {
        path.rpartition("_tripdata_")[2].removesuffix(".parquet"): path
        for path in filesystem.glob(spark, pattern)
    }
    missing = [
        monthly_file_name(dataset, month)
        for month in months or []
        if month not in available
    ]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    selected = (
        available if months is None else {month: available[month] for month in months}
    )
    if not selected:
        raise FileNotFoundError(f"No monthly file selected from {pattern}")
    return selected


def _union_months(
    spark: SparkSession,
    files: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def read_month(month: str) -> DataFrame:
        return transform(spark.read.parquet(files[month])).withColumn(
            "source_month", F.lit(month)
        )

    dfs = run_concurrently(
        spark, *(partial(read_month, month) for month in sorted(files))
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_monthly_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read monthly files into one DataFrame, with ``source_month`` taken from the file names.

    Schemas drift over the years, so columns are matched by lowercase name. Missing columns are
    filled with nulls, and differing numeric types are promoted to the wider type.
    """
    return _union_months(spark, files, lambda df: df.toDF(*map(str.lower, df.columns)))


def read_with_source_columns(
    spark: SparkSession, files: Mapping[str, str]
) -> DataFrame:
    """Read files like :func:`read_monthly_files`, preserving the source column casing.

    Adds each row's physical position, as ``part_file`` and ``part_row``.
    """
    position_exprs = [
        "_metadata.file_name AS part_file",
        "_metadata.row_index AS part_row",
    ]
    return _union_months(spark, files, lambda df: df.selectExpr("*", *position_exprs))


def scan_months(
    spark: SparkSession, folder: str, dataset: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read the requested months of a dataset (all by default), tagged with dataset and month."""
    files = find_monthly_files(spark, folder, dataset, months)
    return read_monthly_files(spark, files).withColumn("dataset", F.lit(dataset))


def stream_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream yellow trip files as they arrive, processing each file once.

    Integer widths vary between files, so all integers are read as ``bigint``.
    """
    fields = [
        f"{name} {'bigint' if dtype == 'int' else dtype}"
        for name, dtype in TRIP_TYPES.items()
    ]
    return stream_parquet(
        spark, f"{folder}/{monthly_file_name('yellow', '*')}", ", ".join(fields)
    )
