"""Run streaming queries with checkpointing."""

import json
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.session import temporary_tables
from farebox.sinks.folders import overwrite_writer
from farebox.sources import filesystem
from farebox.sources.parquet import read_parquet_or_empty

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@contextmanager
def _inherit_aqe_setting(
    parent_session: SparkSession, batch_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the parent session's AQE setting to the micro-batch session.

    Stateful streams disable adaptive query execution, but the sink's batch jobs still need it.
    """
    original_value = batch_session.conf.get(_AQE_ENABLED_KEY)
    batch_session.conf.set(_AQE_ENABLED_KEY, parent_session.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        batch_session.conf.set(_AQE_ENABLED_KEY, original_value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint and table location, trigger and stop condition.

    Rerunning a job with the same ``folder`` resumes it. Without a trigger ``interval``, such as
    ``"30 seconds"``, it stops after processing all available data. With one, it runs indefinitely
    or until ``idle_seconds`` pass without input. ``after_write`` is called with each micro-batch's
    epoch ID, after its output is written and before it is committed to the checkpoint.
    """

    folder: str
    interval: str | None = None
    idle_seconds: float | None = None
    after_write: Callable[[int], None] | None = None

    def pin(self, spark: SparkSession, **settings) -> None:
        """Persist the settings that the job's progress depends on, and raise if they later change."""
        path = self.path("settings.json")
        requested = json.dumps(settings, sort_keys=True)
        if not (saved := filesystem.read_text(spark, path)):
            filesystem.write_text(spark, path, requested)
        elif saved != requested:
            raise ValueError(
                f"{self.folder} holds the progress of {saved}, not of {requested}"
            )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the job's directory."""
        return f"{self.folder}/{name}"

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read a job table with the schema of ``like``, returning no rows if it does not exist yet."""
        return read_parquet_or_empty(
            like.sparkSession, self.path(name), like.schema
        ).select(like.columns)

    def append(self, name: str, df: DataFrame, epoch_id: int) -> None:
        """Add a micro-batch to an append-only table. A replay overwrites the previous attempt."""
        overwrite_writer(df).parquet(f"{self.path(name)}/epoch={epoch_id}")

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], bool | None],
        output_mode: str = "append",
    ) -> None:
        """Call ``write_batch(batch_df, epoch_id)`` per micro-batch, stopping if it returns true.

        An uncommitted micro-batch is replayed after a restart, so ``write_batch`` must be
        idempotent. Any temporary tables it materializes are dropped when it returns.
        """
        stop_event, last_input_time = threading.Event(), time.monotonic()

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            nonlocal last_input_time
            with _inherit_aqe_setting(
                stream.sparkSession, batch_df.sparkSession
            ), temporary_tables():
                should_stop = write_batch(batch_df, epoch_id)
            if self.after_write:
                self.after_write(epoch_id)
            last_input_time = time.monotonic()
            if should_stop:
                stop_event.set()

        def idle_timeout_expired() -> bool:
            status = query.status
            is_waiting = (
                status["message"].startswith("Waiting")
                and not status["isDataAvailable"]
            )
            timeout = self.idle_seconds
            return (
                is_waiting
                and timeout is not None
                and time.monotonic() - last_input_time > timeout
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
        try:
            while (
                not query.awaitTermination(1)
                and not stop_event.is_set()
                and not idle_timeout_expired()
            ):
                continue
        finally:
            query.stop()
