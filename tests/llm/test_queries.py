"""Test named queries on sample documents for SQL parity, held-out accuracy and plan shape."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.data_folder import read_table
from farebox.llm import queries, recipe, sql
from farebox.llm.bounded import seeded_sample
from farebox.llm.tokenizing import ID_TYPE, tokenizer_file
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents
from tests.plans import get_query_plan, count_plan_nodes

# Maps each query to its reference SQL and the columns that the SQL does not produce.
SQL_BY_QUERY = {
    queries.source_mix: (sql.SOURCE_SIZES, ["target", "taken", "source", "copies"]),
    queries.near_copy_components: (sql.NEAR_DUPLICATE_COMPONENTS, []),
    queries.exact_copies: (sql.EXACT_DUPLICATES, []),
    queries.secret_spans: (sql.SECRET_COUNTS, ["base_sha256", "spans"]),
    queries.text_likelihoods: (sql.WORD_COUNT_SCORES, ["score"]),
}


def assert_one_pass_without_shuffle(df):
    plan = get_query_plan(df)
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "(ArrowEvalPython|MapInArrow)"),
    ) == (0, 1)
    assert plan.count("by_slice(") <= 1


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_data, query):
    reference_sql, excluded_columns = SQL_BY_QUERY[query]
    assert_matches_sql(
        query(spark, sample_data).drop(*excluded_columns), sample_data, reference_sql
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.secret_spans])
def test_texts_stay_in_the_jvm_and_are_not_shuffled(spark, sample_data, query):
    plan = get_query_plan(query(spark, sample_data))
    assert not re.search(
        r"Python|Pandas|Arrow|\) Exchange\nInput .*(text|document)#", plan
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("😀 Token = 'abcdef'", (1, 0, 0), "assign:2:17"),
        ("password = abcde", (0, 0, 0), ""),
        (f"secret:{'0' * 24}", (1, 0, 1), "assign:0:31,hex:7:31"),
        (f"token=abc é api_key=AKIA{'X7' * 8}", (1, 1, 0), "assign:12:40,access:20:40"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_every_source_is_within_half_a_document_of_its_target(spark, sample_data):
    by_source = queries.source_mix(spark, sample_data).groupBy("source", "target")
    rows = (
        by_source.agg(F.sum("taken"), F.max("size"), F.sum("size"))
        .orderBy("source")
        .collect()
    )
    weights = [1 + i % 3 for i in range(len(rows))]
    size_per_weight = sum(row[-1] for row in rows) / sum(weights)
    assert [row.target for row in rows] == pytest.approx(
        [size_per_weight * weight for weight in weights]
    )
    assert all(
        abs(sampled - target) <= max_size / 2 + 1
        for _, target, sampled, max_size, _ in rows
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_data):
    predictions_df = queries.predicted_languages(spark, sample_data)
    assert_one_pass_without_shuffle(predictions_df)
    rows = predictions_df.join(
        read_table(spark, sample_data, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_quality_accuracy_on_held_out_documents(spark, sample_data):
    scored_df = queries.quality_scores(spark, sample_data)
    assert_one_pass_without_shuffle(scored_df)
    rows = scored_df.join(read_table(spark, sample_data, "labels"), "doc_id").collect()
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )


def test_packed_pieces_match_tokenizer_ids_with_little_padding(spark, sample_data):
    tokenizer = Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER))
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], ID_TYPE
        )
        for doc_id, text, *_ in read_table(spark, sample_data, "documents").collect()
    }
    pieces_df = queries.packed_pieces(spark, sample_data)
    sequence_lengths = Counter()
    assert_one_pass_without_shuffle(pieces_df)
    for piece in pieces_df.collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 4096 * len(sequence_lengths)
    )


def test_seeded_sample_limits_each_group_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id DIV 2 AS number", "id < 6 AS rare")
    first, second = (
        sorted(seeded_sample(input_df, 20, seed=3, per=F.col("rare")).collect())
        for input_df in (df, df.repartition(3))
    )
    assert first == second and Counter(row.rare for row in first) == {
        True: 3,
        False: 20,
    }
