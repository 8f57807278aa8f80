"""Tests for storing intermediate results in the shared directory and running concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from farebox import session
from farebox.sources import filesystem
from farebox.sources.parquet import stream_parquet
from farebox.streaming.job import StreamJob


def list_scratch_tables(spark) -> set[str]:
    return set(filesystem.glob(spark, f"{session.shared_folder(spark)}/farebox/*"))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = filesystem.glob(spark, f"{checkpoint_dir}/*/rdd-*")

    assert session.checkpoint(spark.range(3)).count() == 3
    assert (
        len(
            set(filesystem.glob(spark, f"{checkpoint_dir}/*/rdd-*"))
            - set(checkpoints_before)
        )
        == 1
    )
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(3)).inputFiles()
    )


def test_materialize_result_drops_only_its_intermediate_tables(spark):
    existing_df = session.materialize(spark.range(5))
    tables_before = list_scratch_tables(spark)

    def compute():
        filtered_df = existing_df.filter("id % 2 = 1")
        (odd_df,) = session.run_concurrently(
            spark, lambda: session.materialize(filtered_df)
        )
        return session.materialize_result(
            spark, lambda: odd_df.selectExpr("id * 10 AS id")
        )

    result = session.materialize_result(spark, compute)
    assert sorted(row.id for row in result.collect()) == [10, 30]
    assert (
        tables_before <= list_scratch_tables(spark)
        and len(list_scratch_tables(spark) - tables_before) == 1
    )


def test_temporary_tables_are_retained_on_error(spark):
    with pytest.raises(KeyError), session.temporary_tables():
        materialized_df = session.materialize(spark.range(3))
        raise KeyError
    assert materialized_df.count() == 3


def test_micro_batches_clean_up_scratch_tables(spark, tmp_path):
    spark.range(4, numPartitions=2).write.parquet(str(tmp_path / "input"))
    stream = stream_parquet(
        spark, str(tmp_path / "input"), "id long", files_per_trigger=1
    )
    tables_before = list_scratch_tables(spark)
    counts = []
    job = StreamJob(str(tmp_path / "state"))
    job.run(
        stream, lambda batch_df, _: counts.append(session.materialize(batch_df).count())
    )
    assert counts == [2, 2] and list_scratch_tables(spark) == tables_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2))
        )
    assert finished
