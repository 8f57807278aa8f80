"""Fault injection helpers for testing job recovery."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farebox.sinks.partitions import PartitionedTable
from farebox.streaming.job import StreamJob


def run_with_restart[Result](
    job_dir: Path, run_job: Callable[[StreamJob], Result]
) -> Result:
    """Fail after the second of three micro-batches is written but not committed, then restart."""
    written_batch_ids = []

    def fail_once(batch_id: int) -> None:
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise InterruptedError("a stop made up for the test")

    job = StreamJob(str(job_dir), after_write=fail_once)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_job(job)
    result = run_job(job)
    assert written_batch_ids == [0, 1, 1, 2]
    return result


@contextmanager
def stopping_in_mid_swap() -> Iterator[None]:
    """Make partition overwrites fail after deleting the old rows but before writing new ones."""
    original_replace = PartitionedTable.replace

    def clear_and_fail(table, df, partitions):
        original_replace(table, df.limit(0), partitions)
        raise InterruptedError("a stop made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "replace", clear_and_fail)
        yield
