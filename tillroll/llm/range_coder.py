"""An adaptive, context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own coder and all lanes share one
model, so each step codes one id per lane in a few vectorized operations. The model is reset for
each block and uses only integer arithmetic, so blocks decode independently on any platform.

    header     magic, number of ids, alphabet size in bytes, CRC-32 of the ids
    alphabet   a deflated bitmap of the ids present
    lengths    16 bits per lane: its number of code words
    words      the lanes' 32-bit code words
    trailer    CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tillroll.errors import TillrollError
from tillroll.llm.tokens import ID_TYPE

MAX_ID = 2**19 - 2

_MAGIC = b"TRC1"
_HEADER = struct.Struct("<4sQII")
_TRAILER = struct.Struct("<I")
_IDS_PER_LANE = 512
_WEIGHT_BITS = 8
_ORDER_2_SLOTS = 1 << 18
_REFRESH_STEPS = 64
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(2**32 - 1)
_FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlockError(TillrollError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Predicts the next symbol of every lane as a weighted mixture of three models.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the symbol that
    recently followed the same one- or two-symbol context, with a confidence from 0 to 3. Mixing
    weights track each model's hit rate for every combination of confidences and agreement.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._scale = 1 << max(16, alphabet_size.bit_length() + 3)
        self.total_bits = np.uint64(self._scale.bit_length() - 1 + _WEIGHT_BITS)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.tile([8, 1, 1, 0], (32, 1))
        self._memory = np.zeros(_ORDER_2_SLOTS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._contexts[0] = _ORDER_2_SLOTS
        self._unread: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``points``."""
        predictions, bonus = self._guesses, self._bonus
        bonus_starts = self._starts[predictions.astype(np.intp)] * self._base
        bonus_starts[0] += bonus[1] * (predictions[1] < predictions[0])
        bonus_starts[1] += bonus[0] * (predictions[0] <= predictions[1])
        bonus_below = np.minimum(np.maximum(points - bonus_starts, 0), bonus)
        base_points = (points - bonus_below[0] - bonus_below[1]).view(np.uint32)
        return self._symbol_at[
            (base_points // self._base.view(np.uint32)).astype(np.intp)
        ]

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and width, and update the model with ``symbols``."""
        hits = self._guesses == symbols
        bonus_below = self._bonus * (self._guesses < symbols)
        hit_bonus = self._bonus * hits
        indices = symbols.astype(np.intp)
        start = self._starts[indices] * self._base + bonus_below[0] + bonus_below[1]
        width = self._widths[indices] * self._base + hit_bonus[0] + hit_bonus[1]
        self._learn(symbols, indices, hits.view(np.int8))
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._memory[self._contexts]
        self._guesses, self._trust = entries >> 2, entries.astype(np.int8) & 3
        agreement = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._states = agreement * 16 + self._trust[0] * 4 + self._trust[1]
        states = self._states.astype(np.intp)
        weights = np.array([order_weights[states] for order_weights in self._shares])
        self._base = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonus = weights * self._scale

    def _learn(
        self, symbols: np.ndarray, indices: np.ndarray, hits: np.ndarray
    ) -> None:
        # A miss decrements the confidence, or replaces the prediction if it is already zero.
        # When several lanes update the same slot, the last write wins.
        predictions = symbols + (self._guesses - symbols) * (self._trust > 0)
        confidence = (
            self._trust + (hits & (self._trust < 3)) - ((self._trust > 0) > hits)
        )
        self._memory[self._contexts] = predictions * 4 + confidence
        self._contexts[1] = (self._contexts[0] * 40503 ^ indices) & (_ORDER_2_SLOTS - 1)
        self._contexts[0] = indices + _ORDER_2_SLOTS

        self._unread.append((indices, self._states * 4 + hits[1] * 2 + hits[0]))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            observed, outcomes = map(np.concatenate, zip(*self._unread))
            self._counts += np.bincount(observed, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unread.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Rebuild intervals and weights from the counts, with a minimum width of 1 per symbol."""
        counts = 4 * self._counts + 1
        remaining_width = self._scale - len(self._counts)
        self._widths = (1 + counts * remaining_width // counts.sum()).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._symbol_at = np.repeat(
            np.arange(len(counts), dtype=np.int32), self._widths
        )
        _, order1_hits, order2_hits, joint_hits = self._outcomes.T
        scaled_hits = np.array([order1_hits, order2_hits + joint_hits]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        self._shares = (scaled_hits // self._outcomes.sum(axis=1)).astype(np.int32)


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``n_ids`` ids."""
    return -(-n_ids // _IDS_PER_LANE), min(n_ids, _IDS_PER_LANE)


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each column of ``symbols`` as a lane; return per-lane word counts and code words."""
    n_lanes = symbols.shape[1]
    capacity = len(symbols) + 2
    model = _ContextMixer(alphabet_size, n_lanes)
    low, last_low = np.zeros((2, n_lanes), np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros(n_lanes * capacity, np.uint64)
    lane_starts = np.arange(n_lanes) * capacity
    cursors = lane_starts.copy()

    def renormalize(lanes: np.ndarray) -> None:
        # If low overflowed, store the carry in the word's 33rd bit to be propagated later.
        value, positions = low[lanes], cursors[lanes]
        carry = (value < last_low[lanes]).astype(np.uint64)
        words[positions] = value >> _WORD_BITS | carry << _WORD_BITS
        low[lanes] = last_low[lanes] = value << _WORD_BITS
        range_size[lanes] <<= _WORD_BITS
        cursors[lanes] = positions + 1

    for step_symbols in symbols:
        start, width = model.advance(step_symbols)
        range_size >>= model.total_bits
        low += range_size * start
        range_size *= width
        renormalize(np.flatnonzero(range_size <= _WORD_MASK))
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    lengths = cursors - lane_starts
    encoded = words.reshape(n_lanes, capacity)[np.arange(capacity) < lengths[:, None]]
    while (carries := encoded >> _WORD_BITS).any():
        encoded &= _WORD_MASK
        encoded[:-1] += carries[1:]
    return lengths, encoded


def _decode_lanes(
    lengths: np.ndarray, words: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    model = _ContextMixer(alphabet_size, len(lengths))
    cursors = np.cumsum(lengths) - lengths + 2
    offset = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    range_size = np.full(len(lengths), _FULL_RANGE)
    symbols = np.empty((n_steps, len(lengths)), np.int32)
    for step_symbols in symbols:
        range_size >>= model.total_bits
        step_symbols[:] = model.symbols_at((offset // range_size).astype(np.int32))
        start, width = model.advance(step_symbols)
        offset -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size <= _WORD_MASK)
        positions = cursors[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words[positions]
        range_size[renorm_lanes] <<= _WORD_BITS
        cursors[renorm_lanes] = positions + 1
    return symbols


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids in the range 0 to ``MAX_ID``."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if not len(ids) or ids.max() > MAX_ID:
        raise ValueError(f"a block holds one or more ids from 0 to {MAX_ID}")
    is_present = np.bincount(ids) > 0
    n_lanes, n_steps = _block_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    lengths, words = _encode_lanes(
        symbols.reshape(n_lanes, n_steps).T.copy(), int(is_present.sum())
    )

    alphabet = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(_MAGIC, len(ids), len(alphabet), zlib.crc32(ids))
    block = b"".join([header, alphabet, lengths.astype("<u2"), words.astype("<u4")])
    return block + _TRAILER.pack(zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block, verifying the checksums of both its bytes and the decoded ids."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or _TRAILER.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlockError("a block of token ids is damaged")
    _, n_ids, alphabet_bytes, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _block_shape(n_ids)
    lengths_offset = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(
        zlib.decompress(body[_HEADER.size : lengths_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(ID_TYPE)
    lengths = np.frombuffer(body, "<u2", n_lanes, lengths_offset).astype(np.intp)
    words = np.frombuffer(body, "<u4", offset=lengths_offset + 2 * n_lanes).astype(
        np.uint64
    )

    ids = alphabet[
        _decode_lanes(lengths, words, n_steps, len(alphabet)).T.ravel()[:n_ids]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block decodes to other ids than were written")
    return ids
