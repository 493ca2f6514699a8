"""Quality filters that reject short, repetitive, or statistically atypical text.

Each language has a reference profile of two histograms built from all its documents: character
classes, and the most frequent words plus one bin for all other words. Prose is close to both
distributions, while markup, all-caps text, tables and keyword lists are not. The difference is
measured with the Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tillroll.llm import text_stats
from tillroll.llm.batches import (
    LOOKUP_CHUNK_BYTES,
    Batches,
    map_batches,
    map_texts,
    chunk_by_text_size,
)
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.runtime.scratch import Scratch

REPEAT_WINDOW = 8

_MAX_LANGUAGES = 10_000
_NUM_SALTS = 256
_SHARE_BINS = 2000
_WORD, _ALL_WORDS = -1, -2
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Median character class shares, and counts of the top ``words`` followed by an "other" bin."""

    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_counts: tuple[int, ...]


def js_distance(counts: np.ndarray, reference: tuple[float, ...]) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and a reference."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.array(reference) / sum(reference)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def _count_by_language(batches: Batches) -> Iterator[list]:
    """Yield partial word counts, word totals and character class share histograms per language."""
    for chunk in chunk_by_text_size(batches, LOOKUP_CHUNK_BYTES):
        for lang in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            words = text_stats.split_words(texts)
            normalized_vocab = _normalize_words(words.vocabulary).dictionary_encode()
            word_counts = np.bincount(normalized_vocab.indices.to_numpy()[words.codes])
            histograms = {
                _WORD: (normalized_vocab.dictionary[: len(word_counts)], word_counts),
                _ALL_WORDS: (["all"], [len(words.codes)]),
            }
            class_counts = text_stats.count_character_classes(texts)[
                words.per_text() > 0
            ]
            for i, shares in enumerate(
                class_counts.T * _SHARE_BINS // class_counts.sum(axis=1)
            ):
                share_bins, n_texts = np.unique(shares, return_counts=True)
                histograms[i] = (share_bins.astype(str), n_texts)
            for kind, (bins, counts) in histograms.items():
                yield [
                    pa.repeat(lang, len(bins)),
                    np.full(len(bins), kind),
                    bins,
                    counts,
                ]


def build_language_profiles(
    docs: DataFrame, common_words: int = 20, min_words: int = 2000
) -> dict[str, LanguageProfile]:
    """Build a profile from all documents of each ``lang`` with at least ``min_words`` words.

    Character class shares are medians across documents, so the unfiltered corpus is a valid input
    as long as it is mostly prose. Word frequency ties are broken lexicographically. Rows with a
    null ``lang`` are ignored.
    """

    def get_top_words(df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols).orderBy(desc("n"), "bin")
        ranked = df.withColumn("rank", row_number().over(window))
        return ranked.filter(col("rank") <= common_words)

    def collect_sorted(*columns: str) -> Column:
        return sort_array(collect_list(struct(*columns)))

    texts = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitized_text()
    )
    counts = map_batches(
        texts, _count_by_language, "lang string, kind int, bin string, n bigint"
    )
    counts = (
        counts.filter("bin != ''")
        .groupBy("lang", "kind", "bin")
        .agg(F.sum("n").alias("n"))
    )
    with Scratch(docs.sparkSession) as scratch:
        counts, kind = scratch.keep(counts), col("kind")
        eligible_langs = counts.filter(
            (kind == _ALL_WORDS) & (col("n") >= max(min_words, 1))
        )
        # Rank within salted partitions first so no task sorts a language's entire vocabulary.
        words = get_top_words(
            counts.filter(kind == _WORD), pmod(xxhash64("bin"), lit(_NUM_SALTS))
        )
        words = (
            get_top_words(words)
            .groupBy("lang")
            .agg(collect_sorted("rank", "bin", "n").alias("words"))
        )
        classes = counts.filter(kind >= 0).groupBy("lang", "kind")
        classes = classes.agg(expr("percentile(int(bin), 0.5, n)").alias("share"))
        classes = classes.groupBy("lang").agg(
            collect_sorted("kind", "share").alias("classes")
        )
        profiles = eligible_langs.join(words, "lang").join(classes, "lang")
        rows = profiles.orderBy("lang").limit(_MAX_LANGUAGES + 1).collect()
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it does not name languages"
        )
    return {
        row.lang: LanguageProfile(
            tuple(char_class.share / _SHARE_BINS for char_class in row.classes),
            tuple(word.bin for word in row.words),
            (
                *(word.n for word in row.words),
                row.n - sum(word.n for word in row.words),
            ),
        )
        for row in rows
    }


def _profile_distances(
    langs: pa.Array,
    class_counts: np.ndarray,
    words: text_stats.TextSegments,
    references: Mapping[str, LanguageProfile],
) -> np.ndarray:
    """Return each text's character and word distances to its language profile.

    Texts whose language has no profile fall back to the nearest one.
    """
    profile_idx = (
        pc.index_in(langs, pa.array(list(references), langs.type))
        .fill_null(-1)
        .to_numpy()
    )
    vocab = _normalize_words(words.vocabulary)
    nearest = np.full((2, len(langs)), np.inf)
    for i, profile in enumerate(references.values()):
        eligible = (profile_idx == i) | (profile_idx < 0)
        if not eligible.any():
            continue
        oov_bin = len(profile.words)
        bins = (
            pc.index_in(vocab, pa.array(profile.words, vocab.type))
            .fill_null(oov_bin)
            .to_numpy()
        )
        word_counts = text_stats.histograms(
            words.owners, bins[words.codes], (len(langs), oov_bin + 1)
        )
        distances = np.array(
            [
                js_distance(class_counts, profile.class_shares),
                js_distance(word_counts, profile.word_counts),
            ]
        )
        nearest = np.where(
            eligible & (distances.sum(axis=0) < nearest.sum(axis=0)), distances, nearest
        )
    return nearest


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents by quality.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated 8-grams. It is also rejected if either
    distance exceeds its threshold.

    Sampling noise inflates the distances of short texts. The character and word distances therefore
    require at least ``chars_to_measure`` characters and ``words_to_measure`` words, respectively,
    and a squared distance may exceed its squared threshold by ``chance`` divided by the word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.3
    chars_to_measure: int = 80
    words_to_measure: int = 50
    chance: tuple[float, float] = (1.5, 4.0)

    def judge(
        self, docs: DataFrame, references: Mapping[str, LanguageProfile]
    ) -> DataFrame:
        """Return ``doc_id``, quality metrics, ``base_failed`` and ``kept`` for each input row.

        The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
        ``char_distance`` and ``word_distance``. If ``lang`` is null, missing or has no profile, the
        nearest profile is used. Unmeasured distances are null and never cause a rejection. Null or
        empty texts have zero words and fail; long texts are not truncated. Null and duplicate IDs
        are passed through. No shuffle is required.
        """

        def compute_metrics(chunk: pa.RecordBatch) -> list:
            words = text_stats.split_words(chunk["text"])
            class_counts = text_stats.count_character_classes(chunk["text"])
            n_words = words.per_text()
            n_chars = class_counts.sum(axis=1)
            char_dist, word_dist = _profile_distances(
                chunk["lang"], class_counts, words, references
            )
            return [
                n_words,
                n_chars - class_counts[:, text_stats.SPACE],
                class_counts[:, text_stats.SYMBOL],
                text_stats.count_duplicate_lines(chunk["text"]),
                text_stats.count_repeated_ngram_words(words, REPEAT_WINDOW),
                pa.array(
                    char_dist,
                    mask=np.isinf(char_dist) | (n_chars < self.chars_to_measure),
                ),
                pa.array(
                    word_dist,
                    mask=np.isinf(word_dist) | (n_words < self.words_to_measure),
                ),
            ]

        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | is_repetitive
        is_outlier = lit(False)
        limits = {
            "char_distance": self.max_char_distance,
            "word_distance": self.max_word_distance,
        }
        for (name, limit), tolerance in zip(limits.items(), self.chance):
            is_outlier |= (
                col(name) ** 2 > limit**2 + try_divide(lit(tolerance), n_words)
            ).eqNullSafe(True)

        lang = col("lang") if "lang" in docs.columns else lit(None)
        texts = docs.select(
            doc_id(), lang.cast("string").alias("lang"), sanitized_text()
        )
        metrics = map_texts(texts, compute_metrics, _METRICS_SCHEMA).drop("lang")
        base_cols = [name for name in metrics.columns if name not in limits]
        flag_cols = base_failed.alias("base_failed"), (
            ~base_failed & ~is_outlier
        ).alias("kept")
        return metrics.select(*base_cols, *flag_cols, *limits)
