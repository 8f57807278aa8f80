"""Writers that overwrite an entire output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from farebox.functions import json_values

# About 25 MB of trip records, so each JSON Lines file can be read without splitting.
LINES_PER_FILE = 50_000


def overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a full-overwrite writer, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet folder with ``df`` and read the result back."""
    overwrite_writer(df, partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(
        *(f"`{name.replace('`', '``')}`" for name in df.columns)
    )


def overwrite_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a folder with UTF-8 JSON Lines, keeping null fields and microsecond precision."""
    writer = overwrite_writer(df, partition_by)
    writer.options(maxRecordsPerFile=LINES_PER_FILE, **json_values.WRITE_OPTIONS).json(
        path
    )
