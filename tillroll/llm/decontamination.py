"""Detect benchmark contamination in documents using only built-in Spark functions.

A span that matches an item shares at least the threshold fraction of the item's weight. It must
therefore contain one of the item's highest-weight shingles, provided enough are indexed that the
rest fall below that fraction (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Every
document shingle is looked up in this index, and every item-sized span around a hit is verified
exactly. The result is equivalent to comparing all spans with all items, regardless of where a copy
appears or how it was edited or truncated.

The corpus itself is only scanned: just the shingles around hits are shuffled.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import let, index_range
from tillroll.llm.documents import (
    ROW_KEY,
    doc_id,
    join_on_integer_key,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from tillroll.operators.frames import union_all
from tillroll.operators.joins import (
    Lookup,
    build_lookup,
    join_lookup,
    build_lookup_with_metrics,
)
from tillroll.runtime.scratch import pin, checkpoint_with_metrics

log = logging.getLogger(__name__)

_INDEX_ROW_BYTES = 48
_CANDIDATES_SCHEMA = (
    "text_hash bigint, item bigint, width int, length int, first int, last int"
)
_CANDIDATE_SPAN_KEY = (*ROW_KEY, "item", "first")

# Scripts without spaces: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, kana, Han and Yi.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}"
    r"\x{A980}-\x{A9FF}\x{3005}-\x{312F}\x{31A0}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}"
    r"\x{20000}-\x{3FFFF}"
)
# A run of letters and digits, or one letter of a script without spaces. The explicit ASCII ranges
# speed up matching.
_WORD_PATTERN = (
    r"[A-Z0-9[\p{L}\p{M}\p{N}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]]]+|[\p{L}\p{N}]\p{M}*"
)
# Uppercasing normalizes more spellings than lowercasing, such as ß and SS.
_WORDS_SQL = f"regexp_extract_all(upper(text), r'{_WORD_PATTERN}', 0)"


def _hash_shingles(words: Column, width: int) -> Column:
    """Hash the ``width``-word shingle starting at each position."""

    def hash_ngrams(bound_words: Column) -> Column:
        return transform(
            index_range(size(bound_words) - width + 1),
            lambda start: xxhash64(
                *(bound_words[start + offset] for offset in range(width))
            ),
        )

    return let(words, hash_ngrams)


def _hash_shingles_by_width(words: Column, width: Column, widths: list[int]) -> Column:
    """Apply ``_hash_shingles`` with a per-row ``width``, which must be one of ``widths``."""
    return coalesce(*(when(width == n, _hash_shingles(words, n)) for n in widths))


def _with_shingle_weights(
    shingles: DataFrame, shingle_counts: Lookup, n_items: int
) -> DataFrame:
    """Add an IDF ``weight`` per ``shingle``. ``shingle_counts`` covers those in multiple items."""
    weight = ceil(1000 * log1p(n_items / coalesce("count", lit(1))))
    with_counts = join_on_integer_key(shingles, shingle_counts, "shingle", "left")
    return with_counts.withColumn("weight", weight).drop("count")


@dataclass(frozen=True)
class Decontaminator:
    """Finds benchmark items (``item_id``, ``text``) in documents, ignoring case and punctuation.

    A span has as many words as the item, or fewer at document boundaries. It matches if the
    weighted Jaccard similarity of the item's and the span's ``shingle_words``-word shingles reaches
    ``threshold``; there are no false negatives. Shingles are weighted by inverse item frequency, so
    a shared instruction alone does not produce a match.

    In scripts without spaces, each letter counts as a word. An item shorter than a shingle must
    match word for word. Items with fewer than ``min_words`` words and also fewer than
    ``min_letters`` letters and digits, including null and empty ones, would match by chance. They
    are skipped: a warning reports their count, and ``skipped_items`` lists them.

    Items with the same words are deduplicated, keeping the smallest id. The index is broadcast in
    shards of about ``index_bytes``, with one corpus scan per shard.

    Null or empty documents match nothing, and long documents are searched in full. Null and
    duplicate ids are passed through.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    min_words: int = 5
    min_letters: int = 16
    index_bytes: int = 128 * 1024 * 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.min_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], shingle_words and min_words positive"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best span (earliest on ties) for each distinct matching document-item pair:
        ``doc_id``, ``text_hash``, ``item_id``, ``start_word`` (0-based) and ``similarity``.
        """
        width = least(size("words"), lit(self.shingle_words))
        items, widths, n_skipped = checkpoint_with_metrics(
            self._items(benchmark).drop("text"),
            collect_set(when(col("searched"), width)),
            count_if(~col("searched")),
        )
        if n_skipped:
            log.warning("%d benchmark items are too short to be searched", n_skipped)
        widths = sorted(widths) or [self.shingle_words]
        items = (
            items.filter("searched")
            .groupBy("words")
            .agg(F.min("item_id").alias("item_id"))
            .select(
                "item_id",
                xxhash64("words").alias("item"),
                width.alias("width"),
                (size("words") - width + 1).alias("length"),
                array_distinct(
                    _hash_shingles_by_width(col("words"), width, widths)
                ).alias("wanted"),
            )
        )
        items, n_items = checkpoint_with_metrics(items, count("*"))
        shingles = items.select(
            "item", "width", "length", explode("wanted").alias("shingle")
        )
        shingle_counts = build_lookup(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        shingles, n_indexed = build_lookup_with_metrics(
            self._ranked(_with_shingle_weights(shingles, shingle_counts, n_items)),
            count_if("indexed"),
        )
        item_stats = shingles.rows.groupBy("item").agg(
            F.sum("weight").alias("item_weight"), count_if("needed").alias("fewest")
        )
        texts = docs.select(doc_id(), text_hash(), sanitized_text())
        candidates = self._candidates(
            texts, shingles.rows.filter("indexed"), n_indexed, widths
        )
        candidate_shingles = self._stretches(
            texts, candidates, build_lookup(items.join(item_stats, "item")), widths
        )
        return self._best_spans(
            _with_shingle_weights(candidate_shingles, shingle_counts, n_items), shingles
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``contaminated``, ``n_items``, and the best
        match's ``item_id``, ``start_word`` and ``similarity`` (earliest on ties, null if none).
        """
        sort_key = struct(-col("similarity"), "start_word", "item_id", "similarity")
        doc_matches = self.matches(docs, benchmark).groupBy(*ROW_KEY)
        doc_matches = doc_matches.agg(
            count("*").alias("n_items"), F.min(sort_key).alias("best")
        )
        doc_matches = doc_matches.select(
            *ROW_KEY, "n_items", "best.item_id", "best.start_word", "best.similarity"
        )
        keys = docs.select(doc_id(), text_hash())
        return join_lookup(keys, build_lookup(doc_matches), ROW_KEY, "left").select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            "start_word",
            "similarity",
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        return exclude_documents(docs, self.matches(docs, benchmark))

    def skipped_items(self, benchmark: DataFrame) -> DataFrame:
        """Return ``item_id`` and ``text`` of the items that are too short to be searched."""
        return self._items(benchmark).filter("NOT searched").select("item_id", "text")

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Tokenize each item into ``words`` and flag those long enough to be ``searched``."""
        n_words = size("words")
        n_letters = length(array_join("words", ""))
        is_searchable = (n_words >= self.min_words) | (
            n_letters >= max(self.min_letters, 1)
        )
        items = benchmark.select("item_id", sanitized_text()).withColumn(
            "words", expr(_WORDS_SQL)
        )
        return items.withColumn("searched", is_searchable)

    def _ranked(self, shingles: DataFrame) -> DataFrame:
        """Flag each item's highest-weight shingles for prefix filtering. A match must contain an
        ``indexed`` shingle and share at least as many shingles as are flagged ``needed``.
        """
        item_window = Window.partitionBy("item")
        weight_window = item_window.orderBy(desc("weight"), "shingle")
        total_weight = F.sum("weight").over(item_window)
        preceding_weight = F.sum("weight").over(weight_window) - col("weight")
        return shingles.select(
            "*",
            ((total_weight - preceding_weight) / total_weight >= self.threshold).alias(
                "indexed"
            ),
            (preceding_weight / total_weight < self.threshold).alias("needed"),
        )

    def _candidates(
        self, texts: DataFrame, index: DataFrame, n_indexed: int, widths: list[int]
    ) -> DataFrame:
        """Return ranges of start positions (``first`` to ``last``) covering all spans that contain
        a shingle from ``index``. An item's spans have ``length`` shingles of ``width`` words.
        """
        if not n_indexed:
            return texts.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA)
        n_shards = math.ceil(n_indexed * _INDEX_ROW_BYTES / self.index_bytes)
        shingle_arrays = let(
            expr(_WORDS_SQL),
            lambda words: array(*(_hash_shingles(words, n) for n in widths)),
        )
        probes = texts.select("text_hash", explode(shingle_arrays).alias("shingles"))
        probes = probes.select(
            "text_hash", posexplode("shingles").alias("place", "shingle")
        )
        item_cols = ["item", "width", "length"]
        first_start = (F.min("place") - col("length") + 1).alias("first")

        def search_shard(shard_id: int) -> DataFrame:
            shard = index.filter(
                pmod(xxhash64("item", "shingle"), lit(n_shards)) == shard_id
            )
            hits = probes.join(
                broadcast(shard.select("shingle", *item_cols)), "shingle"
            )
            grouped_hits = hits.groupBy(
                "text_hash", *item_cols, expr("place div length AS part")
            )
            return pin(
                grouped_hits.agg(first_start, F.max("place").alias("last")).drop("part")
            )

        return union_all(map(search_shard, range(n_shards)))

    def _stretches(
        self, texts: DataFrame, candidates: DataFrame, items: Lookup, widths: list[int]
    ) -> DataFrame:
        """Return each ``shingle`` in the region covered by a candidate's spans, with its position
        (``place``). Regions that share too few shingles with the item overall are pruned.
        """

        def extract_regions(words: Column) -> Column:
            def extract_region(candidate: Column) -> Column:
                start = greatest(candidate["first"], lit(0))
                end = candidate["last"] + candidate["length"] + candidate["width"] - 1
                region_words = F.slice(words, start + 1, end - start)
                shingles = _hash_shingles_by_width(
                    region_words, candidate["width"], widths
                ).alias("found")
                return struct(
                    *(candidate[key].alias(key) for key in ("item", "first", "last")),
                    shingles,
                )

            return transform("spots", extract_region)

        candidate_ranges = collect_set(
            struct(*candidates.drop("text_hash").columns)
        ).alias("spots")
        candidate_lookup = build_lookup(
            candidates.groupBy("text_hash").agg(candidate_ranges)
        )
        regions = join_on_integer_key(texts, candidate_lookup, "text_hash")
        regions = regions.select(
            *ROW_KEY, inline(let(expr(_WORDS_SQL), extract_regions))
        )
        has_min_overlap = size(array_intersect("found", "wanted")) >= col("fewest")
        return (
            pin(
                join_on_integer_key(regions, items, "item")
                .filter(has_min_overlap)
                .drop("wanted", "fewest")
            )
            .dropDuplicates([*_CANDIDATE_SPAN_KEY])
            .select("*", posexplode("found").alias("place", "shingle"))
            .withColumn("place", col("place") + greatest("first", lit(0)))
            .drop("found")
        )

    def _best_spans(
        self, candidate_shingles: DataFrame, item_shingles: Lookup
    ) -> DataFrame:
        """Find the best span per document and item by sliding a window over each candidate region,
        keeping running sums of the shingle weights that enter and leave it."""
        pair_key = xxhash64("item", "shingle").alias("pair")
        weight_lookup = item_shingles.narrowed(
            lambda df: df.select(pair_key, col("weight").alias("shared"))
        )
        candidate_shingles = join_on_integer_key(
            candidate_shingles.select("*", pair_key), weight_lookup, "pair", "left"
        ).fillna(0, "shared")

        # A repeated shingle counts once, so it enters the span only after its previous occurrence
        # has left.
        occurrence_window = Window.partitionBy(*_CANDIDATE_SPAN_KEY, "shingle").orderBy(
            "place"
        )
        entry_position = greatest(
            "first",
            expr("place - length + 1"),
            lag("place").over(occurrence_window) + 1,
        )
        events_sql = "stack(2, enters, 1, place + 1, -1) AS (start, sign)"
        running_window = Window.partitionBy(*_CANDIDATE_SPAN_KEY).orderBy("start")
        shared_weight = F.sum(expr("sign * shared")).over(running_window)
        unmatched_weight = F.sum(expr("sign * (weight - shared)")).over(running_window)
        best_span = F.min(struct(-col("similarity"), "start_word", "similarity")).alias(
            "best"
        )
        return (
            candidate_shingles.withColumn("enters", entry_position)
            .selectExpr("*", events_sql)
            .filter(col("start") <= col("last"))
            .withColumn(
                "similarity", shared_weight / (col("item_weight") + unmatched_weight)
            )
            .filter(col("similarity") >= self.threshold)
            .withColumn("start_word", greatest("start", lit(0)).cast("bigint"))
            .groupBy(*ROW_KEY, "item", "item_id")
            .agg(best_span)
            .select(*ROW_KEY, "item_id", "best.start_word", "best.similarity")
        )
