"""Tokenize texts with a word-level cache, so that repeated words are tokenized only once.

A BPE tokenizer never merges across certain boundaries, so a text's token ids are the concatenated
ids of its words. Most words repeat, and a cache lookup is many times cheaper than BPE merging.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.batches import lengths_to_offsets, pack, unpack_values

# Token ids are serialized as binary arrays of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 4096
_MAX_CHUNKS = 256

# Tokenizer pipeline steps that are known not to cross the boundaries from ``word_bounds``.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BLANK, _MARK = 1, 2


def get_tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path under ``TOKENIZER_DIR``, which must exist on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _build_boundary_tables() -> tuple[bytes, bytes]:
    """Build two lookup tables: the word types each byte can start, and those that can follow it."""
    starts, allowed_next = np.zeros((2, 256), np.uint8)
    starts[list(b" \n")] = _BLANK
    starts[list(b".,!?;:#$%&*")] = _MARK
    allowed_next[ord("!") : ord("~") + 1] = _BLANK
    allowed_next[list(string.ascii_letters.encode())] = _BLANK | _MARK
    return starts.tobytes(), allowed_next.tobytes()


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets in UTF-8 texts, splitting before whitespace after a visible character and
    between an ASCII letter and punctuation. No byte is dropped: words keep leading whitespace.
    """
    raw = data.tobytes()
    starts, allowed_next = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in _build_boundary_tables()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts[1:] & allowed_next[:-1]
    # None of the two-byte characters from U+00C0 to U+07FF is whitespace.
    is_boundary[2:-1] |= (
        (starts[2:] == _BLANK) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def are_single_words(texts: Sequence[str]) -> bool:
    """Return whether ``word_bounds`` treats each of these non-empty texts as a single word."""
    return (
        len(word_bounds(*unpack_values(pa.array(texts, pa.string())))) == len(texts) + 1
    )


class WordCache:
    """LRU cache that encodes texts word by word, using ``compute`` to map words to number lists.

    It holds at most ``limit_bytes`` between calls. Evicted entries are recomputed on demand.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list[Sequence[int]]],
        dtype: Any,
        wordwise: bool = True,
        limit_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute, self._dtype = compute, dtype
        self._wordwise = wordwise
        self._limit_bytes = limit_bytes
        self._words = self._values = pa.chunked_array([], pa.binary())
        self._last_use = np.zeros(0, np.int32)
        self._calls = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for all texts as one flat array, and each text's offsets into it."""
        data, text_offsets = unpack_values(texts)
        word_offsets = (
            word_bounds(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        words = pack(data, word_offsets).cast(pa.binary()).dictionary_encode()
        values, offsets = unpack_values(
            self._look_up(words.dictionary).take(words.indices), self._dtype
        )
        return values, offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Hash the few requested words and probe with the many cached ones to minimize memory use.
        matches = pc.index_in(self._words, words)
        is_hit = matches.is_valid()
        hits = matches.drop_null().to_numpy()
        indices = np.full(len(words), -1)
        indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = np.arange(len(hits), len(words))

        self._calls += 1
        self._last_use[is_hit.to_numpy()] = self._calls
        values = self._values.filter(is_hit).chunks
        values = pa.concat_arrays([*values, self._learn(words.take(misses))]).take(
            indices
        )
        while self._words.nbytes + self._values.nbytes > self._limit_bytes:
            self._forget_oldest()
        return values

    def _learn(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).cast(pa.string())
            results = self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            flat_values = np.fromiter(chain.from_iterable(results), self._dtype)
            chunks.append(
                pack(flat_values, lengths_to_offsets(list(map(len, results)))).cast(
                    pa.binary()
                )
            )
        values = pa.concat_arrays(chunks)
        self._words, self._values = _append_chunk(self._words, words), _append_chunk(
            self._values, values
        )
        self._last_use = np.pad(
            self._last_use, (0, len(words)), constant_values=self._calls
        )
        return values

    def _forget_oldest(self) -> None:
        keep_mask = np.ones(len(self._words), bool)
        keep_mask[
            np.argsort(self._last_use, kind="stable")[: len(keep_mask) // 4 + 1]
        ] = False
        self._words, self._values = self._words.filter(keep_mask), self._values.filter(
            keep_mask
        )
        self._last_use = self._last_use[keep_mask]


def _append_chunk(array: pa.ChunkedArray, chunk: pa.Array) -> pa.ChunkedArray:
    """Append a chunk. Existing data is copied only when it is compacted at ``_MAX_CHUNKS``."""
    array = array.combine_chunks() if array.num_chunks >= _MAX_CHUNKS else array
    return pa.chunked_array([*array.chunks, chunk])


def _is_wordwise_tokenizer(tokenizer: Tokenizer) -> bool:
    def get_steps(component: Any, steps_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {steps_key: []}
        )
        return config.get(steps_key, [config])

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    other_steps = [step for step in pre_tokenizers if step != _WORDWISE_SPLIT]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and any(
            step == _WORDWISE_SPLIT or step["use_regex"] for step in pre_tokenizers[:1]
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens
        )
        and are_single_words([token.content for token in added_tokens])
    )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> WordCache:
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    min_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
    return WordCache(encode, min_dtype, _is_wordwise_tokenizer(tokenizer))


def encode_texts(
    texts: pa.Array, path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, append ``end_id`` to each, and return the flat ids and per-text offsets.

    ``path`` is a ``tokenizers`` library file. If any of its steps might cross word boundaries,
    texts are tokenized whole.
    """
    ids, offsets = _get_encoder(path)(texts)
    return np.insert(ids.astype(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )
