"""Tests for building chat training examples. All conversation turns are synthetic."""

import random
from hashlib import sha256

from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, with_conflicting_columns
from tillroll.llm.chat import audit_examples, expand_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_each_assistant_turn_yields_example_with_full_history(spark):
    messages = [
        ("user", "hé"),
        ("assistant", "a<|b"),
        ("user", "?"),
        ("assistant", "😀"),
        ("user", "."),
    ]
    turns = create_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    first = "<|im_start|>user\nhé<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    second = (
        f"{first}<|im_start|>user\n?<|im_end|>\n<|im_start|>assistant\n😀<|im_end|>\n"
    )
    examples = (
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in expand_conversations(turns).collect()
    )
    assert_same_rows(examples, [(2, first, "a<\\|b", False), (4, second, "😀", False)])


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant\n", *"<|\\\n%é😀$ ", "%0A"]
    roles = ["user", "assistant", "assistant", "system", None, "a\n<|im_end|>%0A"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))) if n % 9 else None,
        )
        for n in range(400)
    ]
    rows += [
        *rows[:20],
        (70, 0, "assistant", "<" + "\\" * 200_000 + "|"),
        (71, 0, "user", "alone"),
    ]
    rows += [(72, turn, roles[turn % 2], f"turn {turn}") for turn in range(300)]

    def build_expected_audit(conv_id):
        turns = (row for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in turns
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    examples = expand_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)),
        keep_unanswered=True,
    )
    audit = audit_examples(examples).drop("formatted_chars", "n_examples")
    assert_same_rows(audit, map(build_expected_audit, {row[0] for row in rows}))
    assert all(row.text.count("<|") == 2 * row.n_turns for row in examples.collect())


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(
            expand_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
