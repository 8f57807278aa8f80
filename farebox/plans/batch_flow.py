"""The scheduled batch job: stage the source files, build the tables, then build the folders."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.layers import GOLD_PAYMENTS, build_folders, build_tables
from farebox.plans.retry import Retry
from farebox.session import run_concurrently
from farebox.sinks.folders import overwrite_writer
from farebox.sinks.layers import LayerFolders, LayerTables
from farebox.sources import filesystem
from farebox.sources.monthly_files import (
    validate_selection,
    find_monthly_files,
    monthly_file_name,
)
from farebox.sources.zone_csv import CSV_OPTIONS, ZONE_FILE_NAME, read_csv


def _is_staged(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file (assumed complete) or has a ``_SUCCESS`` marker."""
    return filesystem.is_file(spark, path) or filesystem.exists(
        spark, f"{path}/_SUCCESS"
    )


def stage_files(
    spark: SparkSession, source: str, staging: str, dataset: str, months: Sequence[str]
) -> None:
    """Copy the given monthly files and the zone CSV to ``staging``, skipping any already staged.

    Copies run on the executors. Incomplete copies from earlier attempts are overwritten.
    """

    def stage_zones() -> None:
        target_path = f"{staging}/{ZONE_FILE_NAME}"
        if not _is_staged(spark, target_path):
            zones = read_csv(spark, f"{source}/{ZONE_FILE_NAME}")
            overwrite_writer(zones).options(**CSV_OPTIONS).csv(target_path)

    def stage_month(month: str) -> None:
        target_path = f"{staging}/{monthly_file_name(dataset, month)}"
        if not _is_staged(spark, target_path):
            source_path = find_monthly_files(spark, source, dataset, [month])[month]
            overwrite_writer(spark.read.parquet(source_path)).parquet(target_path)

    run_concurrently(
        spark, stage_zones, *(partial(stage_month, month) for month in set(months))
    )


def run_batch_flow(
    spark: SparkSession,
    source: str,
    target: str,
    dataset: str = "yellow",
    months: Sequence[str] | None = None,
    refresh: bool = False,
    with_folders: bool = True,
    schema_prefix: str = "",
    retry: Retry = Retry(retries=1, pause_seconds=30),
) -> DataFrame:
    """Stage ``months`` (default: all in ``source``) and rebuild from every staged yellow file.

    Writes ``staging``, ``tables`` and ``folders`` under ``target``. A failed step is retried
    without rerunning completed steps. Returns the stored payment metrics for each ``build``.
    """
    validate_selection(dataset, months or [])
    if months is None:
        months = list(find_monthly_files(spark, source, dataset))
    staging = f"{target}/staging"
    input_paths = (staging, f"{staging}/{ZONE_FILE_NAME}")
    tables = LayerTables(spark, f"{target}/tables", schema_prefix)
    folders = LayerFolders(spark, f"{target}/folders")
    builds = {"tables": partial(build_tables, tables, *input_paths, refresh)}
    if with_folders:
        builds["folders"] = partial(build_folders, folders, *input_paths)

    retry.run("staging", partial(stage_files, spark, source, staging, dataset, months))
    payments = [
        retry.run(name, build)[GOLD_PAYMENTS].select(F.lit(name).alias("build"), "*")
        for name, build in builds.items()
    ]
    return reduce(DataFrame.unionByName, payments)
