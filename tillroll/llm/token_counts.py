"""Exact token counts for every prefix of every text, for truncation and token budgeting.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the offsets of
the full encoding. However, a sequence of pieces is a valid BPE encoding if and only if every
adjacent pair is the encoding of its concatenated text. Of the pieces ending at a given position,
exactly one is therefore compatible with the preceding piece, and ``count[end] = count[start] + 1``.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, lit, when
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillroll.llm.batches import LOOKUP_CHUNK_BYTES, map_texts, pack, unpack_values
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.tokens import WordCache, are_single_words

_SPACE_MARKER = "▁"
_PAIR_CACHE_SIZE = 200_000


def _read_model(path: str) -> ModelProto:
    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type != TrainerSpec.BPE
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            f"{path} is not a plain BPE model with byte fallback and no normalizing"
        )
    return model


class PrefixCounter:
    """Computes prefix token counts for a SentencePiece model using dynamic programming."""

    def __init__(self, path: str):
        model = _read_model(path)
        self._lead = " " if model.normalizer_spec.add_dummy_prefix else ""
        model.normalizer_spec.add_dummy_prefix = False
        self._encode = SentencePieceProcessor(
            model_proto=model.SerializeToString()
        ).encode
        self._ids = {
            piece.piece.replace(_SPACE_MARKER, " "): [token_id]
            for token_id, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self._merged_pieces = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._merged_pieces.add_word(piece, (piece, len(piece)))
        self._merged_pieces.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = WordCache(
            lambda words: list(map(self._word_steps, words)),
            np.int8,
            wordwise=are_single_words(list(self._ids)),
        )

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta per code point, and each text's offsets into that array."""
        prefix = pa.scalar(self._lead, texts.type)
        separator = pa.scalar("", texts.type)
        deltas, offsets = self._memo(
            pc.binary_join_element_wise(prefix, texts, separator)
        )
        if not self._lead:
            return deltas, offsets
        # Add the delta of the model's dummy prefix space to the first character, if there is one.
        deltas = deltas.copy()
        starts = offsets[:-1][np.diff(offsets) > 1]
        deltas[starts + 1] += deltas[starts]
        return np.delete(deltas, offsets[:-1]), offsets - np.arange(len(offsets))

    def _stay_apart(self, left: str, right: str) -> bool:
        piece_ids = [
            self._ids.get(piece) or self._encode(piece) for piece in (left, right)
        ]
        return self._encode(left + right) == piece_ids[0] + piece_ids[1]

    def _word_steps(self, word: str) -> list[int]:
        word = word.replace(_SPACE_MARKER, " ")
        # A prefix's last piece defaults to its last character, unless a longer piece is compatible.
        last_pieces, resolved_end = ["", *word], -1
        for end, (piece, length) in self._merged_pieces.iter(word):
            if end != resolved_end and self._fits(last_pieces[end + 1 - length], piece):
                last_pieces[end + 1], resolved_end = piece, end

        counts, deltas = [0], []
        for piece in last_pieces[1:]:
            count = counts[-len(piece)] + (
                1 if piece in self._ids else len(piece.encode())
            )
            deltas.append(count - counts[-1])
            counts.append(count)
        return deltas


@lru_cache(maxsize=1)
def _get_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` for each input row.

    ``steps`` holds one signed-byte delta per code point; the first k sum to the SentencePiece token
    count of the first k code points. It can be stored and queried later with ``tokens_in_prefix``
    and ``longest_prefix``. Null or empty texts have no tokens, and long texts are not truncated.
    Null and duplicate ids are passed through. No shuffle is required.
    """
    _read_model(model_path)

    def count_tokens(chunk: pa.RecordBatch) -> list:
        deltas, offsets = _get_counter(model_path).steps(chunk["text"])
        n_tokens = [
            int(text_deltas.sum()) for text_deltas in np.split(deltas, offsets[1:-1])
        ]
        return [pc.binary_length(chunk["text"]), n_tokens, pack(deltas, offsets)]

    texts = docs.select(doc_id(), sanitized_text())
    schema = "n_bytes bigint, n_tokens bigint, steps binary"
    return map_texts(texts, count_tokens, schema, LOOKUP_CHUNK_BYTES)


def _query_prefix_counts(
    query_func, steps: Column | str, limit: Column | int
) -> Column:
    """Apply ``query_func(counts, limit)`` to each text's prefix token counts, which start with the
    empty prefix."""

    @arrow_udf("bigint")
    def evaluate_query(packed_deltas: pa.Array, limits: pa.Array) -> pa.Array:
        deltas, offsets = unpack_values(packed_deltas, np.int8)
        rows = zip(np.split(deltas, offsets[1:-1]), limits.to_pylist())
        results = [
            (
                None
                if row_limit is None
                else query_func(np.concatenate([[0], row_deltas]).cumsum(), row_limit)
            )
            for row_deltas, row_limit in rows
        ]
        return pa.array(results, pa.int64())

    limit = lit(limit).cast("bigint")
    return evaluate_query(steps, when(isnotnull(steps) & (limit >= 0), limit))


def tokens_in_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """Count tokens in the first ``n_chars`` code points; null for a null or negative length."""
    return _query_prefix_counts(
        lambda counts, limit: counts[min(limit, len(counts) - 1)], steps, n_chars
    )


def longest_prefix(steps: Column | str, max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens.

    Returns null if ``max_tokens`` is null or negative. Token counts are not monotonic in prefix
    length, so the result may extend past the first prefix that exceeds the limit.
    """
    return _query_prefix_counts(
        lambda counts, limit: np.flatnonzero(counts <= limit)[-1], steps, max_tokens
    )
