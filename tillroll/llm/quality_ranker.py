"""Document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, a is preferred to b with probability sigmoid(s(a) - s(b)). The strength
s is linear in the text features, so fitting reduces to logistic regression on feature differences.
Preferences only determine strengths up to an additive constant, so the cutoff between kept and
rejected documents is a quantile of the strengths across the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillroll.llm import text_stats
from tillroll.llm.batches import map_texts
from tillroll.llm.documents import (
    ROW_KEY,
    doc_id,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.runtime.scratch import Workspace
from tillroll.runtime.storage import unique_name

KEEP_THRESHOLD = 0.7

_LONGEST_WORD_BIN = 4
FEATURES = (
    *(f"{name}_characters" for name in text_stats.CHARACTER_CLASSES),
    *(f"words_from_{2**power}_characters" for power in range(_LONGEST_WORD_BIN + 1)),
    "distinct_words",
    "doubled_words",
    "repeated_words",
    "duplicate_lines",
    "log_words",
    "no_words",
)

# Strengths are binned on this grid, which keeps quantiles exact and the histogram small.
_GRID, _GRID_END = 1 / 64, 256
_TOLERANCE = 1e-10


def _extract_chunk_features(chunk: pa.RecordBatch) -> list:
    words = text_stats.split_words(chunk["text"])
    char_counts = text_stats.count_character_classes(chunk["text"])
    n_words = words.per_text()
    lengths = np.maximum(pc.utf8_length(words.vocabulary).to_numpy(), 1)
    length_bins = np.minimum(np.log2(lengths).astype(int), _LONGEST_WORD_BIN)[
        words.codes
    ]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    word_stats = np.column_stack(
        [
            text_stats.histograms(
                words.owners, length_bins, (len(chunk), _LONGEST_WORD_BIN + 1)
            ),
            words.distinct_per_text(),
            words.per_text(repeats_previous),
            text_stats.count_repeated_ngram_words(words, 8),
            text_stats.count_duplicate_lines(chunk["text"]),
        ]
    )
    # The square root stabilizes the variance of the proportions, even for very small values.
    matrix = np.column_stack(
        [
            np.sqrt(
                char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.sqrt(word_stats / np.maximum(n_words, 1)[:, None]),
            np.log1p(n_words) / 10,
            n_words == 0,
        ]
    )
    return [
        pa.FixedSizeListArray.from_arrays(
            matrix.astype(np.float32).ravel(), len(FEATURES)
        )
    ]


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize each row's key and ``features``. Features are derived only from
    ``text``."""
    texts = docs.select(doc_id(), text_hash(), sanitized_text())
    features = map_texts(texts, _extract_chunk_features, "features array<float>")
    return Workspace(docs.sparkSession, unique_name()).keep(features)


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().astype(float).reshape(-1, len(FEATURES))


def fit_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss on winner-minus-loser feature differences."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / n_pairs
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(n_features)
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(n_features), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per entry in ``FEATURES`` and a minimum strength, ``cut``."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self) -> Column:
        return sum(
            get("features", index) * weight for index, weight in enumerate(self.weights)
        )

    def scores(self, features: DataFrame) -> DataFrame:
        """Return each row's key, ``score`` in [0, 1] and ``predicted`` label.

        ``predicted`` is 1 if the score is at least ``KEEP_THRESHOLD``. The score is the probability
        of being preferred to a reference document slightly below the cutoff, chosen so that a
        document at the cutoff scores exactly ``KEEP_THRESHOLD``.
        """
        logit = (
            self.strength() - self.cut + math.log(KEEP_THRESHOLD / (1 - KEEP_THRESHOLD))
        )
        scored = features.select(
            *ROW_KEY, F.round(1 / (1 + exp(-logit)), 12).alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= KEEP_THRESHOLD).cast("int")
        )

    def quantiles(self, features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return one cutoff per non-empty bin, ascending, and the fraction of rows below each."""
        clipped = least(greatest(self.strength(), lit(-_GRID_END)), lit(_GRID_END))
        histogram = sorted(
            features.groupBy(floor(clipped / _GRID)).count().collect()
        ) or [(0, 1)]
        bin_indices, counts = np.array(histogram).T
        return bin_indices * _GRID, (np.cumsum(counts) - counts) / counts.sum()

    def rejecting(self, reject_share: float, features: DataFrame) -> QualityModel:
        """Return a model that rejects at most ``reject_share`` of the rows, without splitting ties."""
        cutoffs, fractions_below = self.quantiles(features)
        return QualityModel(
            self.weights, float(cutoffs[fractions_below <= reject_share][-1])
        )


@dataclass(frozen=True)
class QualityRanker:
    """Fits a ``QualityModel`` on at most ``max_examples`` labeled rows or preference pairs.

    Training examples are sampled by id hash; features, quantiles and scores cover all rows. Null,
    empty and very long texts are scored normally, and identical texts get identical scores. Null
    and duplicate ids pass through, but labels and preferences with a null or unknown id are
    ignored. Without usable training data, all documents get the same score and are kept.
    """

    max_examples: int = 20_000
    rivals: int = 4
    penalty: float = 1e-4

    def fit_preferences(
        self, features: DataFrame, preferences: DataFrame, reject_share: float
    ) -> QualityModel:
        """Fit on (``winner_id``, ``loser_id``) pairs and reject the bottom ``reject_share``."""
        pairs = preferences.select("winner_id", "loser_id").dropna()
        pairs = pairs.orderBy(xxhash64(*pairs.columns)).limit(self.max_examples)
        ids = build_lookup(pairs.select(explode(array(*pairs.columns)).alias("doc_id")))
        examples = self._examples(join_lookup(features, ids, how="left_semi")).toArrow()
        winners, losers = (
            pc.index_in(column, examples["doc_id"])
            for column in pairs.toArrow().columns
        )
        valid_pairs = pa.table({"w": winners, "l": losers}).drop_null()
        matrix = _to_feature_matrix(examples["features"])
        differences = (
            matrix[valid_pairs["w"].to_numpy()] - matrix[valid_pairs["l"].to_numpy()]
        )
        weights = fit_weights(differences, self.penalty)
        return QualityModel(tuple(weights.tolist())).rejecting(reject_share, features)

    def fit_labels(self, features: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on binary ``quality`` labels keyed by ``doc_id``, where 1 is preferred to 0.

        Each document is paired with at least ``rivals`` examples of the opposite label. The cutoff
        is the corpus quantile with the fewest misclassifications, or the middle one if several tie.
        """
        valid_labels = labels.select(doc_id(), col("quality").cast("int")).filter(
            "quality IN (0, 1)"
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").alias("quality")
        )
        sample = self._examples(features.join(valid_labels, "doc_id"), "quality")
        sample = sample.orderBy(xxhash64("doc_id")).limit(self.max_examples).toArrow()
        matrix = _to_feature_matrix(sample["features"])
        is_positive = sample["quality"].to_numpy() == 1
        positives = matrix[is_positive]
        negatives = matrix[~is_positive]
        if not (len(positives) and len(negatives)):
            return QualityModel((0.0,) * len(FEATURES))

        indices = np.arange(max(len(positives), len(negatives)))
        differences = [
            positives[indices % len(positives)]
            - negatives[(indices + shift) % len(negatives)]
            for shift in range(self.rivals)
        ]
        weights = fit_weights(np.vstack(differences), self.penalty)
        cutoffs, _ = QualityModel(tuple(weights.tolist())).quantiles(features)
        false_negatives, true_negatives = (
            np.sort(subset @ weights).searchsorted(cutoffs)
            for subset in (positives, negatives)
        )
        errors = false_negatives - true_negatives
        best_indices = np.flatnonzero(errors == errors.min())
        # No strengths fall between the end of the previous non-empty bin and the first optimal cutoff.
        gap_start = (
            cutoffs[best_indices[0] - 1] + _GRID if best_indices[0] else cutoffs[0]
        )
        cutoff = cutoffs[
            best_indices[
                np.searchsorted(
                    cutoffs[best_indices], (gap_start + cutoffs[best_indices[-1]]) / 2
                )
            ]
        ]
        return QualityModel(tuple(weights.tolist()), float(cutoff))

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``score`` and ``predicted`` for each input row."""
        features = extract_text_features(docs)
        return self.fit_labels(features, labels).scores(features)

    def drop_rejected(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that meet the quality cutoff, unchanged."""
        return exclude_documents(docs, self.score(docs, labels).filter("predicted = 0"))

    @staticmethod
    def _examples(features: DataFrame, *extra_keys: str) -> DataFrame:
        """Deduplicate feature rows by ``doc_id`` and any ``extra_keys``."""
        return features.groupBy("doc_id", *extra_keys).agg(
            F.min("features").alias("features")
        )
