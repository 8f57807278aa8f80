"""Catalog the file counts, row counts and freshness of a bronze folder by dataset and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.session import materialize
from farebox.sinks.batch_files import dataset_of
from farebox.sinks.folders import overwrite_parquet
from farebox.sources.landed import list_landed_files, read_landed_lines
from farebox.sources.monthly_files import validate_selection
from farebox.sources.parquet import read_parquet_or_empty

_CATALOG_SCHEMA = (
    "dataset string, source_month string, product_name string, files bigint, empty_files bigint, "
    "row_count bigint, updated_at timestamp_ntz"
)


def refresh_catalog(
    spark: SparkSession,
    bronze_path: str,
    catalog_path: str,
    dataset: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the catalog using only the bronze files, and return the stored result.

    If ``dataset`` or ``months`` is given, only those folders are listed and read; other entries
    are preserved. Empty files count toward file totals and freshness. ``is_current`` flags the
    latest month of each dataset.
    """
    scan_path, in_scope = bronze_path, F.lit(True)
    if dataset is not None:
        validate_selection(dataset, [])
        scan_path = f"{bronze_path}/{dataset}"
        in_scope = F.col("dataset") == dataset
    if months is not None:
        in_scope &= F.col("source_month").isin(list(months))

    unchanged_entries = read_parquet_or_empty(
        spark, catalog_path, _CATALOG_SCHEMA
    ).filter(~in_scope)
    latest_month = F.max("source_month").over(Window.partitionBy("dataset"))
    entries = unchanged_entries.unionByName(
        _compute_month_stats(spark, scan_path, months)
    )
    entries = entries.withColumn("is_current", F.col("source_month") == latest_month)
    return overwrite_parquet(materialize(entries), catalog_path)


def _compute_month_stats(
    spark: SparkSession, path: str, months: Sequence[str] | None
) -> DataFrame:
    file_stats = materialize(list_landed_files(spark, path, months))
    if not file_stats.isEmpty():
        lines = read_landed_lines(spark, path, months=months)
        line_counts = lines.groupBy("file_path", "source_month").agg(
            F.count("*").alias("lines")
        )
        file_stats = file_stats.unionByName(line_counts, allowMissingColumns=True)
    else:
        file_stats = file_stats.withColumn("lines", F.lit(0))
    product_name = (
        "concat(dataset, '_tripdata_', replace(source_month, '-', '_'), '_bronze')"
    )
    return (
        file_stats.withColumn("dataset", dataset_of("file_path"))
        .groupBy("dataset", "source_month", F.expr(product_name).alias("product_name"))
        .agg(
            F.count("bytes").alias("files"),
            F.count_if(F.col("bytes") == 0).alias("empty_files"),
            F.zeroifnull(F.sum("lines")).alias("row_count"),
            F.max(clock.truncate("modified_at", clock.SECOND)).alias("updated_at"),
        )
    )
