"""Convert conversations to training examples: one per assistant turn, with all preceding turns.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a
backslash between every ``<`` and ``|``, even if backslashes already separate them. This prevents
injection of any special token of the form ``<|...|>``, and removing one backslash reverses it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillroll.llm.arrays import cumulative_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Roles also need newlines escaped, to keep the turn header on one line.
_ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _turn_header(role: Column) -> Column:
    for plain, escaped in _ROLE_ESCAPES:
        role = replace(role, lit(plain), lit(escaped))
    return concat(lit(TURN_START), role, lit("\n"))


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted example back into its original turns (``role``, ``text``)."""

    def parse_turn(turn: Column) -> Column:
        parts = split(left(turn, length(turn) - len(TURN_END)), "\n", 2)
        role = parts[0]
        for plain, escaped in reversed(_ROLE_ESCAPES):
            role = replace(role, lit(escaped), lit(plain))
        return struct(role.alias("role"), unescape(parts[1]).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def expand_conversations(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` through the end of that turn,
    and a loss mask over code points ``[loss_start, loss_end)``. The mask covers only the reply; to
    train on the end marker too, extend it to the end of the text. ``is_whole`` flags the example
    that contains the full conversation. With ``keep_unanswered``, a conversation that does not end
    with an assistant turn also gets a full example, with an empty mask, so no turn is lost.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id``
    form one conversation. Nothing is truncated, so a full conversation must fit in a single row.
    Each turn is shuffled once; examples are then sliced out one at a time. Other columns are
    dropped.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))

    def format_turn(turn: Column) -> Column:
        body = escape(turn["text"])
        return struct(
            concat(_turn_header(turn["role"]), body, lit(TURN_END)).alias("text"),
            when(turn["role"] == ASSISTANT, length(body)).alias("reply_chars"),
        )

    conversations = turns.groupBy("conv_id").agg(
        transform(sorted_turns, format_turn).alias("turns")
    )
    end_offsets = cumulative_sums(transform("turns", lambda turn: length(turn["text"])))
    prefixes = conversations.select(
        "conv_id",
        array_join("turns.text", "").alias("whole"),
        col("turns.reply_chars").alias("replies"),
        end_offsets.alias("ends"),
    ).select(
        "conv_id", "whole", "replies", posexplode_outer("ends").alias("number", "end")
    )

    reply_chars = get("replies", "number")
    is_last_turn = col("number") == size("replies") - 1
    loss_end = col("end") - len(TURN_END)
    return prefixes.filter(
        reply_chars.isNotNull() | (is_last_turn & keep_unanswered)
    ).select(
        "conv_id",
        (col("number") + 1).cast("bigint").alias("n_turns"),
        left("whole", col("end").cast("int")).alias("text"),
        (loss_end - coalesce(reply_chars, lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_last_turn.alias("is_whole"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples into one row of checksums per conversation, to verify that no data was lost.

    ``n_turns`` and ``turns_sha256`` (over each turn's role and text, each followed by a newline)
    come from parsing the ``is_whole`` example, and are null if there is none. ``loss_chars`` and
    ``loss_sha256`` cover all text under the loss masks, in order. ``formatted_chars`` and
    ``n_examples`` measure the output size.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed = examples.select(
        "conv_id",
        struct("n_turns", extract_loss_text().alias("text")).alias("reply"),
        when(col("is_whole"), parse_turns("text")).alias("turns"),
        length("text").alias("chars"),
    )
    transcript = array_join(transform("turns", serialize_turn), "")
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
