"""Tests for event log folding and lossless chat template round trips. All chats are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from farebox.llm.chat import ChatTemplate, fold_events, render_messages
from farebox.session import materialize
from tests.plans import get_query_plan

EVENT_SCHEMA = "conv_id int, seq int, turn int, message_id string, kind string, role string, text string"

EVENT_ROWS = [
    (1, 1, 0, "q1", "message", "user", "Helo"),
    (1, 2, 0, "q1", "edit", None, "Hello"),
    (1, 3, 1, "a1", "message", "assistant", ""),
    (1, 4, 1, "a1", "delta", None, "Go away"),
    (1, 5, 2, "q2", "message", "user", "Rude!"),
    (1, 6, 3, "a2", "message", "assistant", "Sor"),
    (1, 7, 1, "a1", "regenerate", None, ""),
    (1, 8, 3, "a2", "delta", None, "ry"),
    (1, 9, 1, "a1", "delta", None, "Good "),
    (1, 9, 1, "a1", "delta", None, "Good "),
    (1, 10, 1, "a1", "delta", None, "day 😀"),
    (1, 11, 2, "q3", "message", "user", "Oops"),
    (1, 12, 2, "q3", "delete", None, None),
    (1, 13, 2, "q4", "message", "user", "Bye"),
    (1, 14, 3, "a3", "message", "assistant", "</s>"),
    (2, 1, 5, "q1", "message", "user", "Alone"),
]


def create_events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(3)


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_applies_deltas_edits_and_regenerations_regardless_of_row_order(
    spark, turns_per_part
):
    shuffled = random.Random(turns_per_part).sample(EVENT_ROWS, len(EVENT_ROWS))
    messages = fold_events(create_events(spark, shuffled), turns_per_part)
    assert sorted(messages.drop("part").collect()) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Good day 😀"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", "</s>"),
        (2, 5, "user", "Alone"),
    ]
    parts = sorted(render_messages(messages).where("conv_id = 1").collect())
    assert "".join(part.formatted for part in parts) == (
        "<|turn|>user<|text|>Hello</s><|turn|>assistant<|text|>Good day 😀</s>"
        "<|turn|>user<|text|>Bye</s><|turn|>assistant<|text|><\\/s></s>"
    )
    masked = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert masked == ["Good day 😀", "<\\/s>"]


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark):
    plan = get_query_plan(
        render_messages(fold_events(materialize(create_events(spark, EVENT_ROWS))))
    )
    assert len(re.findall(r"\) Exchange\nInput .*(text|step|buf)#", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_control_token_combinations_round_trip(spark):
    fragments = ["<", "\\", "/s>", "</s>", "[INST]", "<|turn|>", "<|text|>", "$1\n"]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    turns = [(text if i % 2 else "assistant", text) for i, text in enumerate(texts)]
    events = [(i // 64, 0, i, "m", "message", *turn) for i, turn in enumerate(turns)]
    template = ChatTemplate()
    result = render_messages(fold_events(create_events(spark, events))).select(
        "conv_id",
        "formatted",
        template.read_turns("formatted"),
        template.read_masked(F.col("formatted"), "loss_spans"),
    )
    for conv_id, formatted, parsed_turns, masked in result.collect():
        expected_turns = turns[conv_id * 64 : conv_id * 64 + 64]
        assert parsed_turns == expected_turns and masked == "".join(
            text for _, text in expected_turns[::2]
        )
        assert formatted.count("</s>") == formatted.count("<|turn|>") == 64
        assert "[INST]" not in formatted


def test_ordinary_text_is_not_escaped(spark):
    text = r"if a < b and c[0] \ d: print('<b>\n')"
    assert spark.range(1).select(ChatTemplate().escape(F.lit(text))).first()[0] == text


@pytest.mark.parametrize("control", ["", "#", "<<SYS>>", "\\n"])
def test_rejects_ambiguous_control_tokens(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, None, "delta", None, "last"),
        (None, 1, None, None, "delta", None, "the "),
        (None, 1, 0, "a", "delta", "user", "then"),
        (None, 1, 0, "a", "message", "user", "first, "),
        (None, 1, 0, "b", "message", "user", None),
        (None, 2, 0, "a", None, "user", "no kind"),
        (None, 3, 0, "a", "typing", "user", "unknown kind"),
        *((None, i, -4, "c", "delta", "assistant", f"{i:0500}") for i in range(2000)),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "step", "turns", "written", "formatted"], F.lit("extra")
    )
    parts = render_messages(
        fold_events(create_events(spark, events).withColumns(conflicting_columns))
    )
    result = sorted(
        parts.select("part", ChatTemplate().read_turns("formatted")).collect()
    )
    assert [turn for _, turns in result for turn in turns] == [
        ("assistant", "".join(f"{i:0500}" for i in range(2000))),
        ("user", ""),
        ("user", "first, then"),
        ("", "the last"),
    ]


def test_empty_event_log_returns_no_conversations(spark):
    assert render_messages(fold_events(create_events(spark, []))).collect() == []
