"""Convert a chat service's event log into training texts with a loss mask.

Each event has a ``conv_id``, a ``seq`` that orders events within the conversation, the ``turn``
and ``message_id`` of its target message, a ``role``, a ``text`` and a ``kind``:

- ``message`` creates a message with its initial text, and ``edit`` replaces the text.
- ``delta`` appends streamed text.
- ``regenerate`` restarts the message and discards any later turns written before this event.
- ``delete`` removes the message.

The log is shuffled once, by conversation. Long conversations are split into parts of consecutive
turns, which are folded and rendered independently to limit task and row size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.expressions import let, null_to_empty, running_sums

_EVENT_KINDS = ("message", "edit", "delta", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text, plus other reserved tokens that must be escaped.

    A control token is escaped by inserting a backslash after its first character, even if it
    already has backslashes there. Escaping is lossless and leaves all other text unchanged.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        reserved_chars = {"\\", *(token[:1] for token in self._controls)}
        for control in self._controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
            ):
                raise ValueError(f"{control!r} cannot be escaped without ambiguity")

    def escape(self, text: Column | str) -> Column:
        """Escape all control tokens in the text."""
        return F.regexp_replace(text, self._before_backslashes("{}"), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return F.regexp_replace(text, self._before_backslashes(r"\\(?<={}\\)"), "")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a rendered text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            fields = F.split(
                turn, f"{re.escape(self.turn_start)}|{re.escape(self.role_end)}"
            )
            role = self.unescape(fields[1])
            text = self.unescape(fields[2])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column | str) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""

        def extract_spans(text: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: self.unescape(
                    text.substr(span.start + 1, span.end - span.start)
                ),
            )

        return F.array_join(let(formatted, extract_spans), "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _before_backslashes(self, prefix_template: str) -> str:
        return "|".join(
            prefix_template.format(re.escape(control[0]))
            + rf"(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )


def fold_events(events_df: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Fold events into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order, and duplicate deliveries are applied once. Events with an
    unknown or null kind are ignored. A null ``seq`` or ``turn`` sorts last, and null ids are
    treated as regular keys. Ties on ``seq`` put deltas last, then sort by kind and text. Each
    message takes its latest non-null role. A missing role or null text becomes an empty string.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG))
    log_df = events_df.filter(F.col("kind").isin(*_EVENT_KINDS)).select(
        "conv_id",
        F.call_function("div", turn, F.lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        "message_id",
        F.coalesce(F.col("seq").cast("long"), F.lit(_MAX_LONG)).alias("seq"),
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    log_df = log_df.unionByName(
        _carry_forward_regenerations(log_df), allowMissingColumns=True
    )
    prior_turns = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _fold_messages(log_df.repartition(*_PART_KEY))
        .withColumn(
            "abandoned", F.col("written") < F.max("regenerated").over(prior_turns)
        )
        .filter("turn IS NOT NULL AND NOT deleted AND abandoned IS NOT TRUE")
        .select(*_PART_KEY, "turn", "role", "text")
    )


def render_messages(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render folded messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Messages are sorted by turn, role and text. Loss spans cover the texts of ``loss_roles`` as
    zero-based, end-exclusive code point offsets. Concatenating a conversation's parts in order
    gives the full rendered conversation.
    """
    turn_start, role_end, turn_end = map(
        F.lit, (template.turn_start, template.role_end, template.turn_end)
    )
    turn_struct = F.struct(
        "turn",
        "role",
        "text",
        F.concat(turn_start, template.escape("role"), role_end).alias("head"),
        template.escape("text").alias("body"),
    )
    parts_df = messages_df.groupBy(*_PART_KEY).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        end_offset = end_offset - len(template.turn_end)
        span = F.struct(
            (end_offset - F.length(turn.body)).alias("start"), end_offset.alias("end")
        )
        return F.when(turn.role.isin(list(loss_roles)), span)

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, turn_end)
    )
    end_offsets = running_sums(F.transform(rendered_turns, lambda text: F.length(text)))
    return parts_df.select(
        *_PART_KEY,
        F.array_join(rendered_turns, "").alias("formatted"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _carry_forward_regenerations(log_df: DataFrame) -> DataFrame:
    """Emit a synthetic event per part, with no turn, for the latest regeneration in prior parts."""
    latest_seq = F.max(F.when(F.col("kind") == "regenerate", F.col("seq")))
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    prior_seq = F.max("seq").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = (
        log_df.groupBy(*_PART_KEY)
        .agg(latest_seq.alias("seq"))
        .withColumn("seq", prior_seq)
    )
    return parts_df.dropna(subset="seq").withColumn("kind", F.lit("regenerate"))


def _fold_messages(log_df: DataFrame) -> DataFrame:
    """Rebuild each message's text from its latest non-delta event and all subsequent deltas."""
    message_key = (*_PART_KEY, "turn", "message_id")
    message_window = Window.partitionBy(*message_key)
    kind = F.col("kind")
    step = F.struct("seq", (kind == "delta").alias("appends"), "kind", "text")
    role_update = F.when(F.col("role").isNotNull(), F.struct("seq", "role"))
    steps_df = log_df.select(
        *message_key,
        step.alias("step"),
        F.max(F.when(kind != "delta", step)).over(message_window).alias("replacement"),
        F.max(F.when(kind == "regenerate", F.col("seq")))
        .over(message_window)
        .alias("regenerated"),
        null_to_empty(F.max(role_update).over(message_window).role).alias("role"),
    )
    sorted_steps = F.sort_array(F.collect_set("step"))
    return (
        steps_df.filter("replacement IS NULL OR step >= replacement")
        .groupBy(*message_key, "role", "regenerated")
        .agg(
            F.array_join(sorted_steps.text, "").alias("text"),
            F.min("step.seq").alias("written"),
            F.bool_or(F.col("step.kind") == "delete").alias("deleted"),
        )
    )
