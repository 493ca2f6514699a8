"""Tests that decontamination detects benchmark items at any offset, with no false positives."""

import math
import random
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    create_df,
    make_edge_case_rows,
    generate_prose,
)
from tillroll.llm import simhash
from tillroll.llm.decontamination import Decontaminator
from tillroll.operators import joins

BENCHMARK_ITEMS = {
    n_words: generate_prose(1000 + n_words, n_words)
    for n_words in (8, 14, 15, 22, 30, 31, 59, 63, 200)
}
BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(texts, items, threshold=0.5):
    """Return the best span by weighted Jaccard similarity for each matching text-item pair."""

    def tokenize(text):
        return text.upper().replace(".", "").split()

    def make_shingles(words):
        return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]

    def sum_weights(shingles):
        return len(shingles - shared) * weights[1] + sum(
            weights[item_freq[s]] for s in shingles & shared
        )

    shingles_by_item = {
        item_id: set(make_shingles(tokenize(item))) for item_id, item in items.items()
    }
    item_freq = Counter(s for shingles in shingles_by_item.values() for s in shingles)
    matches = []
    shared = {s for s in item_freq if item_freq[s] > 1}
    weights = {
        n: math.ceil(1000 * math.log1p(len(items) / n))
        for n in (1, *item_freq.values())
    }
    for doc_id, words in enumerate(map(tokenize, texts)):
        doc_shingles = make_shingles(words)
        for item_id, item_shingles in shingles_by_item.items():
            if item_shingles.isdisjoint(doc_shingles):
                continue
            window_size = len(tokenize(items[item_id])) - 4
            spans = []
            for start in range(1 - window_size, len(doc_shingles)):
                window = set(doc_shingles[max(start, 0) : start + window_size])
                spans.append(
                    (
                        max(start, 0),
                        sum_weights(window & item_shingles)
                        / sum_weights(window | item_shingles),
                    )
                )
            matches.append((doc_id, item_id, *max(spans, key=lambda span: span[1])))
    return [match for match in matches if match[-1] >= threshold]


def assert_equals_brute_force(spark, texts, items, **settings):
    decontaminator = Decontaminator(**settings)
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = create_df(spark, items.items(), BENCHMARK_SCHEMA)
    expected = brute_force_matches(texts, items, decontaminator.threshold)
    assert len(expected) > len(texts) / 3
    assert_same_rows(
        decontaminator.matches(docs, benchmark).drop("text_hash"), expected
    )


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    merged_counts = simhash.merge_adjacent_chunks(simhash.chunk_bit_counts("words", 4))
    chunks = simhash.window_chunks("tallies", "1", "5")
    hashes, text_simhash, window_simhash = (
        create_df(spark, [(generate_prose(1, 127).split(),)], "words array<string>")
        .selectExpr("*", f"{merged_counts} AS tallies")
        .selectExpr(
            "transform(words, word -> xxhash64(word))",
            simhash.fingerprint("words"),
            simhash.window_fingerprint(chunks, "40"),
        )
        .first()
    )

    def bitwise_majority(values):
        return sum(
            (2 * sum(h >> bit & 1 for h in values) > len(values)) << bit
            for bit in range(63)
        )

    assert (text_simhash, window_simhash) == (
        bitwise_majority(hashes),
        bitwise_majority(hashes[8:48]),
    )


def test_block_flip_masks_cover_hamming_radius():
    rng = random.Random(1)
    flip_masks = set(simhash.block_flip_masks(radius=5, blocks=3))
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(63), 5))
        assert any(
            diff_mask >> 21 * block & 2**21 - 1 in flip_masks for block in range(3)
        )


def test_detects_every_item_at_every_offset(spark):
    insertions = [
        (item_id, offset) for item_id in BENCHMARK_ITEMS for offset in range(17)
    ]
    texts = [
        f"{generate_prose(n, n)} {BENCHMARK_ITEMS[item_id]} {generate_prose(n + 50, n % 3)}"
        for item_id, n in insertions
    ]
    clean = [
        *make_edge_case_rows(),
        *((30 + n, generate_prose(n + 100, 300)) for n in range(20)),
    ]
    items = [
        *BENCHMARK_ITEMS.items(),
        (900, BENCHMARK_ITEMS[30]),
        (901, None),
        (902, ""),
        (903, "twice over"),
    ]
    report = Decontaminator().report(
        create_documents_df(spark, [*clean, *enumerate(texts, 100)]),
        create_df(spark, items, BENCHMARK_SCHEMA),
    )
    expected = [
        (doc_id, True, 1, *insertion, 1.0)
        for doc_id, insertion in enumerate(insertions, 100)
    ]
    expected += [(doc_id, False, 0, None, None, None) for doc_id, _ in clean]
    assert_same_rows(report, expected)


def test_drops_modified_copies_without_false_positives(spark):
    instruction = generate_prose(7, 30)
    items = [
        *BENCHMARK_ITEMS.items(),
        *((500 + n, f"{instruction} {generate_prose(n + 8, 9)}") for n in range(30)),
    ]
    contaminated = [
        (1, BENCHMARK_ITEMS[30].upper().replace(" ", "!!\n")),
        (2, replace_words(BENCHMARK_ITEMS[59], 29)),
        (3, f"{generate_prose(2, 9000)} {BENCHMARK_ITEMS[22]}"),
        (4, " ".join(BENCHMARK_ITEMS[200].split()[60:])),
        (None, BENCHMARK_ITEMS[15]),
        *[(5, BENCHMARK_ITEMS[31])] * 2,
    ]
    clean = [
        (6, " ".join(reversed(BENCHMARK_ITEMS[59].split()))),
        (7, f"{instruction} {generate_prose(99, 9)}"),
        (5, "same id, other text"),
        (None, None),
    ]
    docs = create_documents_df(spark, [*contaminated, *clean])
    sharded_decontaminator = Decontaminator(index_bytes=1_000_000)
    result = sharded_decontaminator.drop_contaminated(
        docs, create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), clean)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    report = Decontaminator().report(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[30])]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_same_rows(report, [(1, False, 0, None, None, None)])
    benchmark = create_df(spark, BENCHMARK_ITEMS.items(), BENCHMARK_SCHEMA)
    assert (
        Decontaminator().report(create_documents_df(spark, []), benchmark).collect()
        == []
    )


def test_edited_copies_match_brute_force_across_lengths_and_offsets(spark):
    # The benchmark items and their deliberately edited copies are synthetic.
    rng = random.Random(1)
    items = {n: generate_prose(2000 + n, n) for n in (*range(8, 65), 127, 200)}
    texts = [
        f"{generate_prose(n, n)} {replace_words(item, *rng.sample(range(n_words), n_edits))} {generate_prose(n + 50, n % 7)}"
        for n_words, item in items.items()
        for n_edits in (1, 2, 3)
        for n in range(16)
    ]
    assert_equals_brute_force(spark, texts, items)


def test_repeated_and_shared_shingles_with_sharded_index_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(2)
    items = {
        n_words: " ".join(rng.choices("ab", k=n_words)) for n_words in range(8, 30, 2)
    }
    texts = [" ".join(rng.choices("ab", k=n_words)) for n_words in range(0, 120, 3)]
    assert_equals_brute_force(spark, texts, items, threshold=0.4, index_bytes=2000)


def test_truncated_copies_match_brute_force_at_every_offset(spark):
    # The benchmark items and their deliberately truncated copies are synthetic.
    texts = [
        f"{generate_prose(n, n)} {' '.join(fragment)} {generate_prose(n + 50, n_trailing)}"
        for n_words, item in BENCHMARK_ITEMS.items()
        for fragment_length in (
            n_words * percent // 100 for percent in (60, 70, 75, 80, 90)
        )
        for fragment in (
            item.split()[:fragment_length],
            item.split()[-fragment_length:],
        )
        for n in range(16)
        for n_trailing in (0, 20)
    ]
    assert_equals_brute_force(spark, texts, BENCHMARK_ITEMS)


def test_detects_short_and_unsegmented_items_and_reports_skipped_items(spark, caplog):
    # The questions and surrounding texts are synthetic.
    space_delimited = [
        *(generate_prose(3000 + n, n) for n in (5, 6, 7)),
        "Define photosynthesis briefly",
        "ACGT" * 9,
    ]
    unsegmented = [
        "小明有三个苹果又买了五个现在一共有几个",
        "แมวสามตัวกินปลาห้าตัวเหลือปลากี่ตัว",
    ]
    texts = [f"one two {item} three" for item in space_delimited] + [
        f"请问{item}谢谢" for item in unsegmented
    ]
    clean = [
        (20, "twice over"),
        (21, "define photosynthesis fully"),
        (22, "小明有三个朋友都在北京"),
    ]
    items = [
        *enumerate([*space_delimited, *unsegmented]),
        (30, "twice over"),
        (31, None),
    ]
    decontaminator = Decontaminator()
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    report = decontaminator.report(
        create_documents_df(spark, [*enumerate(texts), *clean]), benchmark
    )
    assert_same_rows(
        report.filter("contaminated"), [(n, True, 1, n, 2, 1.0) for n in range(7)]
    )
    assert_same_rows(
        decontaminator.skipped_items(benchmark), [(30, "twice over"), (31, "")]
    )
    assert "2 benchmark items are too short" in caplog.text
