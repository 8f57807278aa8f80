"""Path operations for any file system available through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that tasks can open with ``pyarrow.fs``."""
    return quote(qualify_path(spark, path), safe=":/@").replace("s3a://", "s3://", 1)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def stat_parts(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of a file, or of each entry in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small marker file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small marker file, creating its folder if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent``, deleted on success and kept on failure.

    ``_SUCCESS`` is deleted first, so a partially deleted folder never looks like a completed write.
    """
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    for path in (f"{folder}/_SUCCESS", folder):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
