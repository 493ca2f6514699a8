"""Build word shingle sets from texts and compute their exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import lengths_to_offsets, pairs_in_runs, run_starts
from tillroll.llm.text_stats import split_words, window_hashes

# Shingles that appear in more sets than this are counted by column-blocked matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8
_BLOCK_COLUMNS = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words, including an empty one, forms a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)

    word_counts = words.per_text()
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = hashes[words.codes]
    shingles = window_hashes(padded, width)

    def deduplicate_shingles(start: int, n_words: int) -> np.ndarray:
        text_shingles = np.sort(shingles[start : start + max(n_words - width + 1, 1)])
        return text_shingles[run_starts(text_shingles)]

    return list(map(deduplicate_shingles, offsets.tolist(), word_counts.tolist()))


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix whose entry (i, j), for i < j, is the intersection size of sets i and j."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    doc_freqs = np.diff(run_starts(shingles), append=len(shingles))
    is_rare = np.repeat(doc_freqs <= _RARE_SHINGLE_THRESHOLD, doc_freqs)

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    rare_set_ids = set_ids[is_rare]
    for left, right in pairs_in_runs(shingles[is_rare]):
        np.add.at(
            overlaps.ravel(), rare_set_ids[left] * len(sets) + rare_set_ids[right], 1
        )

    set_ids = set_ids[~is_rare]
    doc_freqs = doc_freqs[doc_freqs > _RARE_SHINGLE_THRESHOLD]
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _BLOCK_COLUMNS):
        block_freqs = doc_freqs[start : start + _BLOCK_COLUMNS]
        columns = np.repeat(np.arange(len(block_freqs)), block_freqs)
        incidence = np.zeros((len(sets), len(block_freqs)), np.float32)
        incidence[set_ids[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return np.triu(overlaps, 1)
