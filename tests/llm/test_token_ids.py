"""Tests for word-level tokenization, the range coder, and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import ID_TYPE, WordCache, encode_texts, get_tokenizer_path

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *"ab Z\n\t.,!'#1é×Σ\u0301\u00a0\u0085日",
    "'s",
    "'ll",
    "<|endoftext|>",
    "  ",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encode_texts(pa.array(texts), get_tokenizer_path(name), end_id=7)
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == [*tokenizer.encode(text).ids, 7]

    assert_ids_match()
    assert_ids_match.hypothesis.inner_test(EDGE_CASE_TEXTS[1:])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    ids, _ = encode_texts(pa.array(["one, two.\nthree"]), path, end_id=0)
    assert ids.tolist() == [*tokenizer.encode("one, two.\nthree").ids, 0]


def test_word_cache_eviction_does_not_change_results():
    cache_misses = []

    def get_word_lengths(words):
        cache_misses.extend(words)
        return [[len(word)] for word in words]

    cache = WordCache(get_word_lengths, np.int32, limit_bytes=200)
    texts = pa.array([generate_prose(1, 100)])
    first_result = cache(texts)[0].tolist()
    assert cache(texts)[0].tolist() == first_result
    assert len(cache_misses) > len(set(cache_misses))


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [MAX_ID],
        [5] * 5000,
        range(513),
        np.random.default_rng(1).integers(0, MAX_ID, 200_000),
        np.random.default_rng(2).zipf(1.3, 300_001) % 50_000,
    ],
)
def test_block_encoding_round_trips(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == list(ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(ids)) / len(ids)

    rng = np.random.default_rng(3)
    assert bits_per_id(rng.choice(256, 100_000, p=[0.9, *[0.1 / 255] * 255])) < 2.2
    assert bits_per_id(np.tile(rng.permutation(251), 400)) < 1
    # Each of the 31 IDs is followed by all the others, so predicting the next needs order-2 context.
    assert (
        bits_per_id(np.tile(np.repeat(np.arange(1, 31), 31).cumsum() % 31, 100)) < 1.5
    )


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(2000) % 37)
    # These blocks are deliberately corrupted for the test.
    flipped = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (*flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((99 - n, generate_prose(n, 80)) for n in range(40)),
    ]
    path = str(tmp_path / "ids")
    write_token_files(
        create_documents_df(spark, rows), path, BYTE_BPE, end_id=0, block_ids=700
    )

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    expected_ids = [[*tokenizer.encode(text or "").ids, 0] for _, text in sorted_rows]
    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [row[0] for row in sorted_rows]
    assert [
        np.frombuffer(row.ids, ID_TYPE).tolist() for row in stored_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )

    filtered_rows = read_token_files(spark, path, between=(70, 72)).collect()
    assert sorted(filtered_rows) == [
        row for row in stored_rows if row.doc_id in (70, 71, 72)
    ]


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "ids"), BYTE_BPE, end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
