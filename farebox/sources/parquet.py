"""Batch and streaming readers for Parquet directories that grow over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.sources import filesystem

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int | None = None,
    megabytes_per_core: int = 128,
    recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, which may be a glob pattern.

    A backlog is split into micro-batches sized in proportion to the cluster's core count, unless
    ``files_per_trigger`` is set.
    """
    if not filesystem.glob(spark, path):
        raise FileNotFoundError(f"Nothing to stream at {path}")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=recursive, **_NO_FILE_AGE_LIMIT
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * megabytes_per_core * 2**20
        )
    if filesystem.is_file(spark, path):
        # A file stream accepts a directory or a glob pattern, but not the path of a single file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def spread(
    df: DataFrame, *key_columns: str, judged_by: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores by a unique key if its scan would leave most cores idle.

    JSON compresses so well that a file too small to be split can still be slow to parse. Larger
    inputs are never shuffled. For a stream, pass a batch scan of its current files as ``judged_by``
    to estimate the partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if judged_by is None else judged_by).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, *key_columns)
        if num_partitions * 2 < num_cores
        else df
    )
