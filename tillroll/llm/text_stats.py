"""Vectorized character, word and repetition counts for a batch of texts."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import unpack_values

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "mark",
    "symbol",
    "other",
)
SPACE = CHARACTER_CLASSES.index("space")
SYMBOL = CHARACTER_CLASSES.index("symbol")

# Word delimiters, and characters typical of markup and spam.
WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Maps a Unicode category, or its first letter as a fallback, to a character class.
_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "mark",
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _build_char_class_table() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        name = _CATEGORY_TO_CLASS.get(category) or _CATEGORY_TO_CLASS.get(
            category[0], "other"
        )
        return CHARACTER_CLASSES.index(name)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    table[list(map(ord, WHITESPACE))] = SPACE
    table[list(map(ord, SYMBOLS))] = SYMBOL
    return table


def histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count each (row, bin) index pair, returning one histogram per row."""
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's code points in each of the ``CHARACTER_CLASSES``."""
    code_points = np.frombuffer(
        str(unpack_values(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    class_ids = _build_char_class_table()[code_points]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy())
    n_classes = len(CHARACTER_CLASSES)
    return np.array(
        [
            np.bincount(ids, minlength=n_classes)
            for ids in np.split(class_ids, ends[:-1])
        ]
    )


@dataclass(frozen=True)
class TextSegments:
    """The non-empty words or lines of a batch of texts, dictionary-encoded in original order."""

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    texts: int

    @classmethod
    def of(cls, segments: pa.ListArray) -> TextSegments:
        encoded = segments.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(segments)), segments.value_lengths().to_numpy()
        )
        non_empty = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            codes[non_empty], text_indices[non_empty], encoded.dictionary, len(segments)
        )

    def per_text(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected segments in each text."""
        return np.bincount(self.owners[selection], minlength=self.texts)

    def distinct_per_text(
        self, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        keys = np.sort(self.owners[selection] << 32 | self.codes[selection])
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] >> 32, minlength=self.texts
        )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ``WHITESPACE``."""
    return TextSegments.of(pc.ascii_split_whitespace(texts))


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = TextSegments.of(pc.split_pattern(texts, "\n"))
    non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    return lines.per_text(non_blank) - lines.distinct_per_text(non_blank)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` unsigned values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def count_repeated_ngram_words(words: TextSegments, width: int) -> np.ndarray:
    """Count the words in each text covered by ``width``-word n-grams that repeat within it.

    Hashes only select candidates, which are then compared exactly to rule out collisions.
    """
    word_keys = (words.owners << 32 | words.codes).astype(np.uint64)
    hashes = window_hashes(word_keys, width)
    sorted_hashes = np.sort(hashes)
    duplicates = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts = np.flatnonzero(
        pc.is_in(pa.array(hashes), duplicates).to_numpy(zero_copy_only=False)
    )

    # Keys include the text index, so an n-gram that spans a text boundary is never a duplicate.
    positions = starts[:, None] + np.arange(width)
    buffers = [None, pa.py_buffer(word_keys[positions].ravel())]
    ngrams = pa.Array.from_buffers(pa.binary(8 * width), len(starts), buffers)
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_keys), bool)
    is_repeated[positions[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return words.per_text(is_repeated)
