"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    create_df,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm.chosen_path import required_repetitions
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.operators import joins


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    edges = [
        (left, right)
        for left, right in combinations(range(len(shingles)), 2)
        if 5 * len(shingles[left] & shingles[right])
        >= 4 * len(shingles[left] | shingles[right])
    ]
    clusters = reference_components(range(len(shingles)), edges)
    return [
        (doc_id, root, sum(doc_id in edge for edge in edges))
        for doc_id, root in clusters.items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the threshold, exact duplicates, a chain and a shared prefix."""
    rng = random.Random(1)
    original = generate_prose(1, 200)
    chain = generate_prose(2, 400).split()
    texts = [
        replace_words(original, *rng.sample(range(200), rng.randint(0, 6)))
        for _ in range(90)
    ]
    texts += [generate_prose(3, 50), generate_prose(3, 50).upper()] * 40
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_prose(4, 80)} {generate_prose(100 + n, 2 * n)}" for n in range(40)
    ]
    texts += [
        generate_prose(5, 54),
        generate_prose(5, 44),
        generate_prose(6, 54),
        generate_prose(6, 43),
    ]
    return rng.sample(texts, len(texts))


def test_clusters_and_edge_counts_match_brute_force(spark, texts):
    assert_same_rows(
        JaccardJoin().classes(create_documents_df(spark, enumerate(texts))),
        brute_force_clusters(texts),
    )


def test_small_blocks_and_shuffle_joins_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    join = JaccardJoin(small_bucket=4, depth=2, block_sets=16)
    assert_same_rows(
        join.classes(create_documents_df(spark, enumerate(texts))),
        brute_force_clusters(texts),
    )


def test_drop_duplicates_keeps_one_row_per_cluster(spark, texts):
    extra_rows = [(900, "twice over"), (900, "twice over"), (None, texts[0])]
    docs = create_documents_df(spark, [*enumerate(texts), *extra_rows])
    deduplicated = JaccardJoin(depth=2, block_sets=16).drop_duplicates(docs)
    roots = {(root, texts[root]) for _, root, _ in brute_force_clusters(texts)}
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), [*roots, *extra_rows[1:]])


def test_clusters_pairs_at_exact_threshold_and_edge_case_rows(spark):
    pairs = [
        (100 + 2 * n + side, generate_prose(n + 1, 54 - 10 * side))
        for n in range(400)
        for side in (0, 1)
    ]
    expected = [(doc_id, doc_id - doc_id % 2, 1) for doc_id, _ in pairs]
    expected += [(doc_id, 0, 2) for doc_id in range(3)] + [
        (doc_id, doc_id, 0) for doc_id in range(3, 9)
    ]
    expected += [(20, 20, 1), (20, 20, 1), (21, 21, 0), (21, 21, 0), (None, None, 0)]
    assert_same_rows(
        JaccardJoin().classes(
            create_documents_df(spark, [*make_edge_case_rows(), *pairs])
        ),
        expected,
    )


def test_compares_every_text_for_duplicate_doc_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 200) for seed in (1, 2, 3))
    rows = [
        (1, text_a),
        (1, text_b),
        (2, replace_words(text_a, 9)),
        (3, replace_words(text_b, 9)),
    ]
    rows += [(4, text_c), (4, replace_words(text_c, 9))]
    expected = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 4, 1), (4, 4, 1)]
    assert_same_rows(JaccardJoin().classes(create_documents_df(spark, rows)), expected)


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).collect() == []


def test_required_repetitions_increase_with_recall_and_depth():
    assert (
        required_repetitions(0.8, 6, 0.1)
        < required_repetitions(0.8, 6, 1e-4)
        < required_repetitions(0.8, 12, 1e-4)
    )
    assert required_repetitions(1.0, 6, 1e-4) == 1


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (path[1], path[0]),
    ]
    actual = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        actual,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )
