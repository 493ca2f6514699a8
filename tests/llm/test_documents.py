"""Tests that broadcast and shuffle joins on integer keys both match null-safe join results."""

from dataclasses import replace

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import create_df
from tillroll.llm.documents import join_on_integer_key
from tillroll.operators.joins import BROADCAST_LIMIT_BYTES, build_lookup

LEAST, GREATEST = -(2**63), 2**63 - 1
MATCHED_ROWS = [
    ("a", 0, "zero"),
    ("a", 0, "zero"),
    ("b", LEAST, "least"),
    ("c", GREATEST, "greatest"),
]
UNMATCHED_ROWS = [("d", 7, None), ("e", None, None)]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", MATCHED_ROWS),
        ("left", MATCHED_ROWS + UNMATCHED_ROWS),
        ("left_semi", [row[:2] for row in MATCHED_ROWS]),
    ],
)
def test_broadcast_and_shuffle_joins_return_same_rows(spark, how, expected):
    df = create_df(
        spark,
        [row[:2] for row in MATCHED_ROWS + UNMATCHED_ROWS],
        "name string, id bigint",
    )
    small_lookup = build_lookup(
        create_df(spark, {row[1:] for row in MATCHED_ROWS}, "id bigint, word string")
    )
    for lookup in (
        small_lookup,
        replace(small_lookup, size_bytes=BROADCAST_LIMIT_BYTES + 1),
    ):
        assert_same_rows(join_on_integer_key(df, lookup, "id", how), expected)
