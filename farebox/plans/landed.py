"""Jobs that process landed JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators import records
from farebox.plans.layers import MONTH_PARTITION_COLUMNS, build_silver_and_gold
from farebox.schemas import TRIP_COLUMNS
from farebox.session import run_concurrently
from farebox.sinks.folders import overwrite_parquet
from farebox.sinks.layers import LayerFolders
from farebox.sinks.partitions import overwrite_partitions
from farebox.sources.landed import read_landed_lines
from farebox.sources.parquet import read_parquet_or_empty

PARSED_LINES = "bronze.landed_lines_parsed"
MALFORMED_LINES = "bronze.landed_lines_broken"


def compact_landed(
    spark: SparkSession,
    bronze_path: str,
    table_path: str,
    strict: bool = False,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compact small JSON Lines files into a typed Parquet table partitioned by month.

    Malformed lines are dropped and logged; with ``strict``, they fail the job before any write.
    If ``months`` is given, only those months are listed, read and overwritten.
    """
    lines = read_landed_lines(spark, bronze_path, months=months)
    if strict:
        records.aggregate_records(
            records.parse_trip_lines(lines, columns=()), [], strict=True
        )
    observation = Observation()
    malformed_count = F.expr("count_if(line_kind = 'broken') AS broken")
    trips = (
        records.parse_trip_lines(lines)
        .observe(observation, malformed_count, records.first_malformed_line())
        .filter("line_kind = 'record'")
        .select("file_path", "line_no", "source_month", *TRIP_COLUMNS)
    )
    if months is None:
        stored = overwrite_parquet(trips, table_path, MONTH_PARTITION_COLUMNS)
    else:
        overwrite_partitions(
            trips, table_path, MONTH_PARTITION_COLUMNS, [(month,) for month in months]
        )
        stored = read_parquet_or_empty(spark, table_path, trips.schema).select(
            trips.columns
        )
    records.report_malformed_lines(**observation.get)
    return stored


def refine_landed(
    layers: LayerFolders, bronze_path: str, zones: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild silver and gold from landed JSON Lines and return the two stored marts.

    Lines are parsed once and written to Parquet. Malformed lines are quarantined in a separate
    table with their file path, line number and text.
    """
    parsed = records.parse_trip_lines(read_landed_lines(layers.spark, bronze_path))
    parsed = parsed.withColumn(
        "line_text", F.expr("if(line_kind = 'broken', line_text, NULL)")
    )
    stored = layers.replace(PARSED_LINES, parsed)
    malformed = stored.filter("line_kind = 'broken'").select(
        "file_path", "line_no", "line_text"
    )
    gold, _ = run_concurrently(
        layers.spark,
        lambda: build_silver_and_gold(
            layers, stored.filter("line_kind = 'record'"), zones
        ),
        lambda: layers.replace(MALFORMED_LINES, malformed),
    )
    return gold
