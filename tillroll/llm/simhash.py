"""Spark SQL expressions for 63-bit SimHash fingerprints of word windows.

A fingerprint bit is set if it is set in more than half of the window's word hashes. The 63 bit
counts are packed into 7 integers (lanes), each with 9 fields of 7 bits, so one addition updates
9 counters. Bit counts are additive: they are computed once per chunk of a few words, then summed
over the consecutive chunks that make up a window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

FINGERPRINT_BITS = 63
MAX_CHUNKS = 6
MAX_CHUNK_WORDS = 16

_LANES = range(7)
_LANE_MASK = sum(1 << position for position in range(0, FINGERPRINT_BITS, len(_LANES)))
_FIELD_HIGH_BIT = len(_LANES) - 1


def _bit_counts_struct(lanes: Iterable[str]) -> str:
    # Non-nullable fields keep the generated code small enough for the JVM to compile.
    fields = (f"coalesce({lane}, 0L) AS lane_{i}" for i, lane in enumerate(lanes))
    return f"struct({', '.join(fields)})"


def _extract_lane_bits(word_hash: str, lane: int) -> str:
    return f"(shiftright({word_hash}, {lane}) & {_LANE_MASK}L)"


def _sum_bit_counts(bit_counts: Sequence[str]) -> list[str]:
    return [
        " + ".join(f"{counts}.lane_{lane}" for counts in bit_counts) for lane in _LANES
    ]


def _majority_fingerprint(lanes: Sequence[str], n_words: str) -> str:
    """Build a fingerprint from bit counts, biased so each field's high bit marks a majority."""
    bias = f"({2**_FIELD_HIGH_BIT - 1} - shiftright({n_words}, 1)) * {_LANE_MASK}L"
    return " | ".join(
        f"shiftright(({lanes[lane]} + {bias}) & {_LANE_MASK << _FIELD_HIGH_BIT}L, {_FIELD_HIGH_BIT - lane})"
        for lane in _LANES
    )


def _chunk_array(array: str, size: int, element_func: str = "") -> str:
    """Split an array into structs of ``size`` fields (``col1``, ...), dropping any remainder."""
    fields = ", ".join(
        f"{element_func}(get(items, at * {size} + {i}))" for i in range(size)
    )
    chunks = f"transform(sequence(0, int(size(items) div {size}) - 1), at -> struct({fields}))"
    return f"transform(array({array}), items -> if(size(items) < {size}, array(), {chunks}))[0]"


def fingerprint(words: str) -> str:
    """Return the fingerprint expression for an array of up to 127 words."""
    lanes = [
        f"aggregate({words}, 0L, (votes, word) -> votes + {_extract_lane_bits('xxhash64(word)', lane)})"
        for lane in _LANES
    ]
    return _majority_fingerprint(lanes, f"size({words})")


def chunk_bit_counts(words: str, chunk_size: int) -> str:
    """Compute the bit counts of each consecutive, complete chunk of ``chunk_size`` words."""
    hashes = [f"chunk.col{i + 1}" for i in range(chunk_size)]
    bit_counts = _bit_counts_struct(
        " + ".join(_extract_lane_bits(word_hash, lane) for word_hash in hashes)
        for lane in _LANES
    )
    return f"transform({_chunk_array(words, chunk_size, 'xxhash64')}, chunk -> {bit_counts})"


def merge_adjacent_chunks(bit_counts: str) -> str:
    """Sum the bit counts of adjacent chunk pairs, doubling the chunk size."""
    merged_counts = _bit_counts_struct(_sum_bit_counts(["pair.col1", "pair.col2"]))
    return f"transform({_chunk_array(bit_counts, 2)}, pair -> {merged_counts})"


def window_chunks(bit_counts: str, start: str, n_chunks: str) -> list[str]:
    """Return the bit counts of a window's ``n_chunks`` chunks, zero-padded to ``MAX_CHUNKS``."""
    zero_counts = _bit_counts_struct("0L" for _ in _LANES)
    return [
        f"coalesce(if({n_chunks} > {i}, get({bit_counts}, {start} + {i}), NULL), {zero_counts})"
        for i in range(MAX_CHUNKS)
    ]


def window_fingerprint(chunks: Sequence[str], n_words: str) -> str:
    """Compute the fingerprint of a window of ``n_words`` words from its ``window_chunks``."""
    return _majority_fingerprint(_sum_bit_counts(chunks), n_words)


def block_keys(fingerprint_expr: str, group: str, blocks: int) -> str:
    """Split a fingerprint into ``blocks`` bit ranges, each a join key namespaced by ``group``."""
    width = -(-FINGERPRINT_BITS // blocks)
    keys = (
        f"shiftleft(bigint({group}) * {blocks} + {block}, {width})"
        f" | (shiftright({fingerprint_expr}, {block * width}) & {2**width - 1}L)"
        for block in range(blocks)
    )
    return f"array({', '.join(keys)})"


def block_flip_masks(radius: int, blocks: int) -> list[int]:
    """Return the XOR masks for indexing a block so that every match within ``radius`` is found.

    Two fingerprints that differ in at most ``radius`` bits have a block that differs in at most
    ``radius // blocks`` (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing").
    """
    bits = [1 << position for position in range(-(-FINGERPRINT_BITS // blocks))]
    bit_flips = (
        itertools.combinations(bits, count) for count in range(radius // blocks + 1)
    )
    return list(map(sum, itertools.chain.from_iterable(bit_flips)))
