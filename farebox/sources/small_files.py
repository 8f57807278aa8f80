"""Distributed listing and reading of large numbers of small files using ``pyarrow.fs``.

Spark's file sources collect the full listing on the driver before any task starts, and spend more
time opening a small file than parsing it. Here the listing is an ordinary DataFrame.
"""

import os
from collections.abc import Callable, Sequence
from functools import cache
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources import filesystem

# Number of directory levels to distribute across tasks, e.g. datasets and then their months.
_DISTRIBUTED_LISTING_DEPTH = 2

# Limits on how much a task buffers in memory at once.
_CHUNK_ENTRIES = 10_000
_CHUNK_BYTES = 8 * 2**20

# Target input size per task, and the estimated cost of opening a file, in bytes.
_TASK_BYTES = 128 * 2**20
_FILE_OPEN_COST_BYTES = 4096


def _make_walker() -> Callable:
    """Build a directory walker, defined locally so that executors need not import this package.

    The walker yields the relative path, size and modification time of each non-hidden entry.
    Directories have a size of ``None``.
    """

    def scan_directory(arrow_fs: fs.FileSystem, directory: str):
        # Arrow returns the whole listing at once, whereas a local directory can be scanned lazily.
        if arrow_fs.type_name != "local":
            for entry in arrow_fs.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            ):
                yield entry.base_name, entry.size, entry.mtime_ns
        elif os.path.exists(directory):
            with os.scandir(directory) as entries:
                for entry in entries:
                    if entry.is_dir():
                        yield entry.name, None, None
                    elif entry.is_file() and not entry.name.startswith(("_", ".")):
                        try:
                            file_stat = entry.stat()
                        except FileNotFoundError:
                            continue
                        yield entry.name, file_stat.st_size, file_stat.st_mtime_ns

    def walk(uri: str, recursive: bool):
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        pending_dirs = [""]
        while pending_dirs:
            directory = pending_dirs.pop()
            for name, size, mtime_ns in scan_directory(arrow_fs, base_path + directory):
                if name.startswith(("_", ".")):
                    continue
                if recursive and size is None:
                    pending_dirs.append(f"{directory}/{name}")
                else:
                    yield f"{directory}/{name}", size, mtime_ns

    return walk


def exceeds_file_count(
    spark: SparkSession, directories: Sequence[str], max_files: int
) -> bool:
    """Return whether Arrow can list ``directories`` and finds more than ``max_files`` files.

    Listing stops as soon as the limit is exceeded.
    """
    uris = [filesystem.arrow_uri(spark, directory) for directory in directories]
    walk = _make_walker()
    try:
        return any(
            islice(
                (entry for uri in uris for entry in walk(uri, True)), max_files, None
            )
        )
    except (pa.ArrowException, OSError):
        return False


def list_files(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Recursively list each file's ``file_path``, ``uri``, ``bytes`` and mtime (``nanos``)."""
    walk = _make_walker()

    def list_entries(batches, recursive: bool):
        for batch in batches:
            yield batch.filter(batch["bytes"].is_valid())
            pending_dirs = batch.filter(batch["bytes"].is_null()).to_pydict()
            for path, uri in zip(pending_dirs["file_path"], pending_dirs["uri"]):
                entries = (
                    (path + relative_path, uri + quote(relative_path), size, mtime_ns)
                    for relative_path, size, mtime_ns in walk(uri, recursive)
                )
                while chunk := list(islice(entries, _CHUNK_ENTRIES)):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(chunk, pa.struct(batch.schema))
                    )

    uris = [filesystem.arrow_uri(spark, directory) for directory in directories]
    listing = spark.createDataFrame(pa.table({"file_path": directories, "uri": uris}))
    listing = listing.withColumns(
        dict.fromkeys(["bytes", "nanos"], F.lit(None).cast("bigint"))
    )
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        listing = listing.mapInArrow(
            lambda batches: list_entries(batches, False), listing.schema
        )
        listing = listing.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    listing = listing.mapInArrow(
        lambda batches: list_entries(batches, True), listing.schema
    )
    return listing.filter("bytes IS NOT NULL")


def with_content(files: DataFrame) -> DataFrame:
    """Add each listed file's ``content``, balancing files across tasks regardless of directory.

    ``files`` is evaluated twice, so it should be materialized.
    """

    def read_contents(batches):
        resolve_filesystem = cache(fs.FileSystem.from_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, uri in enumerate(batch["uri"].to_pylist(), 1):
                parent_uri, _, file_name = uri.rpartition("/")
                arrow_fs, base_path = resolve_filesystem(parent_uri)
                with arrow_fs.open_input_file(
                    f"{base_path}/{unquote(file_name)}"
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CHUNK_BYTES or end == len(batch):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_cores = files.sparkSession.sparkContext.defaultParallelism
    cost_bytes = (
        files.agg(F.sum(F.col("bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    repartitioned = files.repartition(
        num_cores * (1 + cost_bytes // (num_cores * _TASK_BYTES)), "uri"
    )
    return repartitioned.mapInArrow(
        read_contents, StructType(list(files.schema)).add("content", "binary")
    )
