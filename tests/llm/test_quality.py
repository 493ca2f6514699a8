"""Tests for the quality rules against reference counts, and for the ranker on held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COMMON_WORDS,
    create_documents_df,
    create_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm.quality_ranker import (
    QualityRanker,
    fit_weights,
    extract_text_features,
)
from tillroll.llm.quality_rules import (
    QualityRules,
    js_distance,
    build_language_profiles,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
MIXED_QUALITY_DOCS = [
    (
        n,
        (
            generate_low_quality_text(n // 5, 200)
            if n % 5 == 0
            else generate_prose(n, n - 70)
        ),
    )
    for n in range(100, 400)
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(1), ["a ", "a ", "a ", "b\n", "#é ", " \n", "\t"]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=n % 90))) for n in range(300)
    ] + make_edge_case_rows()
    verdicts = QualityRules().judge(create_documents_df(spark, rows), references={})
    expected = [
        (doc_id, *reference_counts(text or ""), None, None) for doc_id, text in rows
    ]
    assert_same_rows(verdicts, expected)


def test_js_distance_for_equal_disjoint_and_overlapping_histograms():
    distances = js_distance(np.array([[7, 0], [0, 3], [2, 2]]), (1, 0))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_rejects_low_quality_docs_even_when_included_in_language_profile(spark):
    rows = [
        (doc_id, text, None if doc_id % 7 == 0 else "xx")
        for doc_id, text in MIXED_QUALITY_DOCS
    ]
    rows += [(1, generate_prose(1, 40), "rare"), (5, None, "xx"), (10, "", "empty")]
    docs = create_df(spark, rows, "doc_id bigint, text string, lang string")
    profiles = build_language_profiles(docs, common_words=12)
    assert list(profiles) == ["xx"] and set(profiles["xx"].words) == set(COMMON_WORDS)
    verdicts = {
        row.doc_id: row for row in QualityRules().judge(docs, profiles).collect()
    }
    assert all(row.kept == (doc_id % 5 != 0) for doc_id, row in verdicts.items())
    assert verdicts[1].char_distance < 0.1 and verdicts[1].word_distance is None


def test_empty_input_returns_no_verdicts_or_scores(spark):
    docs = create_documents_df(spark, []).selectExpr("*", "'xx' AS lang")
    assert QualityRules().judge(docs, build_language_profiles(docs)).collect() == []
    assert (
        QualityRanker()
        .score(docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
        .collect()
        == []
    )


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_weights(
        np.where(wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_rejects_unlabelled_low_quality_docs_and_scores_edge_case_rows(spark):
    label_rows = [(doc_id, int(doc_id % 5 != 0)) for doc_id in range(100, 250)]
    labels = create_df(
        spark,
        [*label_rows, *label_rows[:9], (None, 0), (3, None), (9999, 0)],
        LABELS_SCHEMA,
    )
    scores = QualityRanker(max_examples=120).score(
        create_documents_df(spark, MIXED_QUALITY_DOCS + make_edge_case_rows()), labels
    )
    scores = scores.collect()
    assert len(scores) == len(MIXED_QUALITY_DOCS + make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    held_out = [row for row in scores if (row.doc_id or 0) >= 250]
    assert sum(row.predicted != (row.doc_id % 5 != 0) for row in held_out) <= 1


def test_fit_preferences_rejects_requested_fraction(spark):
    features = extract_text_features(create_documents_df(spark, MIXED_QUALITY_DOCS))
    pairs = [*((n + 1, n) for n in range(100, 250, 5)), (None, 100), (101, 9999)]
    preferences = create_df(spark, pairs, "winner_id bigint, loser_id bigint")
    model = QualityRanker().fit_preferences(features, preferences, reject_share=0.2)
    rejected = model.scores(features).filter("predicted = 0").select("doc_id")
    assert_same_rows(rejected, [(n,) for n in range(100, 400, 5)])


def test_keeps_all_rows_when_labels_have_one_class(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    assert_same_rows(
        QualityRanker().drop_rejected(docs, create_df(spark, [(3, 0)], LABELS_SCHEMA)),
        docs,
    )
