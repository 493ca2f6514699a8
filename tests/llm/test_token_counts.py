"""Tests that prefix token counts match encoding each prefix independently."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm.token_counts import (
    PrefixCounter,
    longest_prefix,
    prefix_counts,
    tokens_in_prefix,
)
from tillroll.llm.tokens import get_tokenizer_path

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
EDGE_CASE_FRAGMENTS = [*"aeth \n\r.,!#=-1é▁日😀", "ing", "    ", "<s>", "tion"]


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text))


def test_prefix_counts_match_sentencepiece():
    counter = PrefixCounter(MODEL_PATH)

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check(texts):
        deltas, offsets = counter.steps(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            expected = [count(text[: i + 1]) for i in range(len(text))]
            assert deltas[start:end].cumsum().tolist() == expected

    check()
    check.hypothesis.inner_test(
        [*EDGE_CASE_TEXTS[1:-1], generate_prose(1, 120), "x" * 200, " " * 70, "=" * 90]
    )


def test_total_byte_and_token_counts_for_edge_case_rows(spark):
    counts = prefix_counts(
        create_documents_df(spark, make_edge_case_rows()), MODEL_PATH
    ).drop("steps")
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert_same_rows(
        counts, [(doc_id, len(text.encode()), count(text)) for doc_id, text in texts]
    )
    assert prefix_counts(create_documents_df(spark, []), MODEL_PATH).collect() == []


def test_token_budget_queries_match_sentencepiece(spark):
    texts = ["", "international understanding", generate_prose(2, 30), "😀🦩 x"]
    actual = prefix_counts(
        create_documents_df(spark, enumerate(texts)), MODEL_PATH
    ).select(
        "doc_id",
        tokens_in_prefix("steps", 11),
        longest_prefix("steps", 1),
        longest_prefix("steps", 9),
        longest_prefix("steps", -1),
    )

    def max_prefix_length(text, budget):
        return max(
            length for length in range(len(text) + 1) if count(text[:length]) <= budget
        )

    expected = [
        (count(text[:11]), max_prefix_length(text, 1), max_prefix_length(text, 9), None)
        for text in texts
    ]
    assert_same_rows(actual, [(doc_id, *row) for doc_id, row in enumerate(expected)])
