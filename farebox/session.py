"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from farebox.sources.filesystem import working_folder

_MAX_CONCURRENT_ACTIONS = 8

# Tracks the folders created in the innermost ``temporary_tables`` block for cleanup.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("temporary", default=None)


def get_or_create_session(
    app_name: str = "farebox", config: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. Sizing is left to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (config or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/farebox/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back to give Spark accurate size statistics.

    Use it for the derived side of a join with a large table. Spark then broadcasts that side if
    its measured size is within ``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling
    the large table, and falls back to a shuffle join otherwise.
    """
    return _write_and_reload(df, _new_temp_table_path(df.sparkSession))


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables created by :func:`materialize` in a ``with`` block on successful exit.

    Any data needed afterwards must be written elsewhere before the block ends.
    """
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = _new_temp_table_path(spark)
    with temporary_tables():
        return _write_and_reload(compute(), path)


def _new_temp_table_path(spark: SparkSession) -> str:
    if stack := _cleanup_stack.get():
        return stack.enter_context(
            working_folder(spark, f"{shared_folder(spark)}/farebox")
        )
    return scratch_folder(spark, "rows")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised, so a failed call leaves no write running.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
