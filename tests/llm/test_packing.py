"""Tests that packing preserves all tokens, respects the sequence length and wastes little space."""

import math
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm import packing
from tillroll.llm.tokens import ID_TYPE, get_tokenizer_path

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")


def test_each_placement_minimizes_sum_of_squares():
    lengths = random.Random(1).choices(range(1, 21), k=400)
    gaps = {}

    def sum_of_squares(sequence_id, length):
        new_gaps = {**gaps, sequence_id: gaps[sequence_id] - length}
        return sum(count**2 for gap, count in Counter(new_gaps.values()).items() if gap)

    for length, sequence_id, offset in zip(
        lengths, *packing.place_by_sum_of_squares(lengths, 20)
    ):
        costs = [
            sum_of_squares(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        if costs:
            assert sum_of_squares(sequence_id, length) == min(costs)
        assert gaps.get(sequence_id, 20) == 20 - offset >= length
        gaps[sequence_id] = 20 - offset - length


def test_sequences_preserve_all_token_ids_for_edge_case_rows(spark):
    rows, expected = [
        *make_edge_case_rows(),
        *((50 + n, generate_prose(n, n)) for n in range(60)),
    ], []
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], ID_TYPE)
        starts = enumerate(range(0, len(ids), 128))
        expected += [
            (doc_id, piece, start, ids[start : start + 128].tobytes())
            for piece, start in starts
        ]

    packed = packing.pack_pieces(
        packing.tokenize_and_split(create_documents_df(spark, rows), WORD_BPE, 1, 128),
        128,
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in expected)
    actual = (
        (
            *row[:3],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed.collect()
    )
    assert_same_rows(actual, expected)


def test_overhead_is_at_most_one_sequence_per_shard_with_many_duplicates(spark):
    lengths = [*random.Random(2).choices(range(1, 1500), k=2000), *[700] * 1000]
    pieces = create_df(
        spark, [(n, -1) for n in (*lengths, None, 0, 5000)], "length int, offset int"
    )
    packed = packing.pack_pieces(pieces, shard_pieces=1001).collect()
    assert {row.length for row in packed if row.offset is None} == {None, 0, 5000}
    sequence_ids = {row.sequence_id for row in packed} - {None}
    assert len(sequence_ids) <= math.ceil(sum(lengths) / 4096) + 3
    assert (
        max(
            Counter(row.sequence_id % 3 for row in packed if row.length == 700).values()
        )
        < 400
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(create_documents_df(spark, []), WORD_BPE, 1)
        ).count()
        == 0
    )
