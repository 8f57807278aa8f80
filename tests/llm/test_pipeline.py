"""Test that each pipeline stage applies its decisions to injected bad records and edge cases."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from farebox.data_folder import read_table, table_path
from farebox.session import shared_folder
from farebox.sources.filesystem import glob
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    words,
)
from tests.plans import get_query_plan

STAGES = dict(corpus_pipeline.STAGES)


def count_stage_output_rows(spark, stage_name: str) -> Counter:
    docs_df = create_edge_case_documents(spark)
    output_df = STAGES[stage_name](spark, docs_df, "")
    assert output_df.dtypes == docs_df.dtypes
    rows = output_df.collect()
    assert all(set(row[4:]) == {"extra"} for row in rows)
    return Counter(row[:4] for row in rows)


def count_edge_case_rows(*indices: int) -> Counter:
    return Counter(EDGE_CASE_ROWS[i] for i in indices)


def test_pipeline_drops_bad_records_and_applies_source_weights(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "north", "ab"[n % 2]) for n in range(60)]
    bad_rows = [
        (100, generate_text(1, 100, "east"), None, "b"),
        (101, "0123 4567", "north", "b"),
        (-1, generate_text(1, 100).upper(), "north", "b"),
        (102, generate_text(3, 100) + " And more.", "north", "b"),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    scratch_glob = f"{shared_folder(spark)}/farebox/*/_SUCCESS"
    initial_table_count = len(glob(spark, scratch_glob))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(glob(spark, scratch_glob)) == initial_table_count + 1

    copies = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert copies.keys() <= set(range(60))
    assert Counter(copies[n] for n in range(0, 60, 2)) == {0: 10, 1: 20}
    assert Counter(copies[n] for n in range(1, 60, 2)) == {1: 20, 2: 10}
    total_tokens = sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert sum(piece.length for piece in pieces) == total_tokens


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join", "mixing"])
def test_stage_shuffles_documents_once(spark, sample_data, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    output_df = STAGES[name](
        session, read_table(session, sample_data, "documents"), sample_data
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*document#", get_query_plan(output_df)))
        == 1
    )


def test_language_id_stage_handles_edge_case_rows(spark):
    actual = count_stage_output_rows(spark, "language_id")
    assert (
        count_edge_case_rows(0, 1, 2, 3, 4, 8, 12)
        <= actual
        <= count_edge_case_rows(0, 1, 2, 3, 4, 8, 9, 10, 12)
    )


def test_exact_dedup_stage_handles_edge_case_rows(spark):
    assert count_stage_output_rows(spark, "exact_dedup") == count_edge_case_rows(
        2, 4, 6, 7, 8, 9, 10, 11, 12
    )


def test_near_dedup_stage_handles_edge_case_rows(spark):
    assert count_stage_output_rows(spark, "jaccard_join") == count_edge_case_rows(
        0, 2, 4, 5, 6, 7, 8, 9, 10, 11, 13
    )


def test_mixing_stage_handles_edge_case_rows(spark):
    # The long book dominates the corpus, so the other sources are upsampled to the epoch limit.
    actual = count_stage_output_rows(spark, "mixing")
    upsampled = Counter(
        row for row in EDGE_CASE_ROWS * 3 if row[3] != "books" and words(row[1])
    )
    assert (
        upsampled + count_edge_case_rows(8)
        <= actual
        <= upsampled + count_edge_case_rows(3, 8, 11)
    )


def test_packing_stage_handles_edge_case_rows(spark):
    first_pieces = (
        STAGES["packing"](spark, create_edge_case_documents(spark), "")
        .filter("start = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input_produces_no_sequences(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
