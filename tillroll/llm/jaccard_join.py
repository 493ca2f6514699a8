"""The n-gram Jaccard self-join: which documents are copies or near copies of one another.

1. Documents with equal shingle sets become one set, so any number of exact copies costs nothing.
2. The chosen-path search groups the sets into families of candidates (see ``chosen_path``).
3. Every pair within a family is decided by its exact similarity. A large family is cut into blocks,
   and a task compares two blocks. It returns counts and spanning links, never the pairs.
4. The connected components of the links are the classes.

Jaccard distance obeys the triangle inequality. The sets close to the centre of a large family, its
core, are therefore linked among themselves without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillroll.llm import chosen_path
from tillroll.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    iter_runs,
    chunk_by_text_size,
    rebatch_by_group,
)
from tillroll.llm.components import connected_components, in_few_tasks, to_star_edges
from tillroll.llm.documents import (
    ROW_KEY,
    doc_id,
    join_on_integer_key,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from tillroll.llm.shingles import pairwise_intersection_sizes, build_shingle_sets
from tillroll.operators.frames import empty_dataframe, sum_or_zero
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.runtime.scratch import Scratch, Workspace, pin

_EDGES_SCHEMA = "set_id bigint, other bigint, n_links bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``threshold`` or more. Words are split at white space and lower-cased.

    No link is false. A pair exactly at the threshold is found with the chance ``recall``, a more
    similar one more surely; the other settings only trade time and memory. Buckets of up to
    ``small_bucket`` sets are searched by brute force, and others are split up to ``depth`` times.
    A block has about ``block_sets`` sets or ``block_bytes`` of text, whichever is less.

    A text shorter than a shingle is linked only to texts with the same words; null, empty and blank
    texts are thus copies of each other. Long texts count whole. A repeated row is a copy. An id
    that stands on several different texts puts their rows into one class.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    small_bucket: int = 64
    depth: int = 6
    block_sets: int = 512
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.depth > 0):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and depth positive"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """One row per input row: ``doc_id``, ``class_id`` and ``n_links``.

        The class is the smallest id that links lead to. ``n_links`` counts the other rows that are
        directly linked, copies included. Rows without an id take no part: no class and no links.
        """
        with Scratch(docs.sparkSession) as space:
            return pin(self._join(docs, space, count_links=True).drop("text_hash"))

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row of each class, that with the smallest id, and all rows without an id."""
        with Scratch(docs.sparkSession) as space:
            found = self._join(docs, space, count_links=False).filter(
                isnotnull("doc_id")
            )
            rows = count("*").alias("rows")
            stays = bool_or(col("doc_id") == col("class_id")).alias("stays")
            surplus = pin(
                found.groupBy(*ROW_KEY).agg(rows, stays).filter("rows > 1 OR NOT stays")
            )

        # Rows that are equal in id and text cannot be told apart by a join.
        repeated = build_lookup(surplus.filter("stays").select(*ROW_KEY))
        keyed = docs.select(doc_id(), text_hash(), struct("*").alias("row"))
        once = join_lookup(keyed, repeated, how="left_semi").dropDuplicates([*ROW_KEY])
        unique = exclude_documents(docs, surplus)
        return unique if repeated.is_empty else unique.union(once.select("row.*"))

    def _join(self, docs: DataFrame, space: Workspace, count_links: bool) -> DataFrame:
        texts = docs.select(doc_id(), text_hash(), sanitized_text())
        schema = "set_key binary, tokens binary, bits binary"
        sketches = space.keep(map_texts(texts, self._sketch, schema))
        # One id may stand on several texts, so sets get numbers of their own, fixed by storing.
        sets = space.keep(
            sketches.filter(isnotnull("doc_id"))
            .groupBy("set_key", "tokens", "bits")
            .agg(F.min(struct(*ROW_KEY)).alias("first"), count("*").alias("copies"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        families = chosen_path.find_candidate_groups(
            sets, space, self.threshold, self.recall, self.small_bucket, self.depth
        )
        firsts = sets.selectExpr(
            "set_id", "copies", "first.doc_id AS first_id", "first.text_hash"
        )
        thin = partial(in_few_tasks, row_count=sets.count())
        wanted = build_lookup(thin(families.join(firsts, "set_id")))
        members = join_on_integer_key(texts, wanted, "text_hash")
        # A range keeps the join on one number; equality would be merged into its keys.
        members = members.filter("doc_id <= first_id").drop(*ROW_KEY, "first_id")
        links = space.keep(self._exact_links(members, space, count_links))

        roots = connected_components(_to_document_edges(links, wanted)).toDF(
            "first_id", "root"
        )
        counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        linked = (
            sets.selectExpr("set_key", "set_id", "copies", "first.doc_id AS first_id")
            .join(counts, "set_id", "left")
            .join(roots, "first_id", "left")
            .filter("copies > 1 OR n_links > 0 OR root IS NOT NULL")
            .select(
                "set_key",
                coalesce("root", "first_id").alias("class_id"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        keys = sketches.drop("tokens", "bits")
        found = join_lookup(keys, build_lookup(thin(linked)), ["set_key"], "left")
        class_id = when(isnotnull("doc_id"), coalesce("class_id", "doc_id"))
        n_links = coalesce(when(isnotnull("doc_id"), col("n_links")), lit(0))
        return found.select(
            *ROW_KEY, class_id.alias("class_id"), n_links.alias("n_links")
        )

    def _sketch(self, chunk: pa.RecordBatch) -> list:
        sets = build_shingle_sets(chunk["text"], self.shingle_words)
        return [
            list(map(xxh3_128_digest, sets)),
            *chosen_path.compute_minhash_sketches(sets),
        ]

    def _exact_links(
        self, members: DataFrame, space: Workspace, count_links: bool
    ) -> DataFrame:
        """Rows that add up to each set's ``n_links``, and connect it to the ``other`` linked
        sets."""
        members = space.keep(members.dropDuplicates(["set_id"]))
        centre = max_by("set_id", struct("crowding", "copies", "set_id")).alias(
            "set_id"
        )
        families = members.groupBy("family").agg(
            self._blocks(lit(True)).alias("blocks"), centre
        )
        centres = build_lookup(families.filter("blocks > 1").select("set_id"))
        if centres.is_empty:
            core = empty_dataframe(
                members.sparkSession, members.select("set_id").schema
            )
            return self._compare_blocks(members, core)

        # Where only classes matter, a link to the centre is enough to belong to the core.
        threshold = Fraction(str(self.threshold))
        closeness = (1 + threshold) / 2 if count_links else threshold
        leaders = join_on_integer_key(members, centres, "set_id", "left_semi")
        core = pin(self._near(members, leaders, closeness))
        sizes = build_lookup(core.groupBy("other").agg(F.sum("copies").alias("rows")))
        within_core = join_on_integer_key(core, sizes, "other").select(
            "set_id", "other", (col("rows") - col("copies")).alias("n_links")
        )
        return self._compare_blocks(members, core).unionByName(within_core)

    def _blocks(self, chosen: Column) -> Column:
        """Aggregate: the number of blocks that the ``chosen`` members need."""
        by_bytes = sum_or_zero(when(chosen, octet_length("text"))) / self.block_bytes
        needed = ceil(greatest(count_if(chosen) / self.block_sets, by_bytes))
        return least(needed, count_if(chosen))

    def _near(
        self, members: DataFrame, centres: DataFrame, closeness: Fraction
    ) -> DataFrame:
        """The members that are at least so similar to their family's centre, the ``other``."""

        def measure(batches: Batches) -> Iterator[list]:
            for rows, sets in self._groups(batches, ["family", "block"]):
                shared = np.array(
                    [np.isin(own, sets[0], assume_unique=True).sum() for own in sets]
                )
                sizes = np.array(list(map(len, sets)))
                near = _meets_threshold(shared, sizes + sizes[0], closeness)
                # The centre leads every block, and is reported by the first.
                near[0] = rows["block"][0].as_py() == 0
                yield rows.select(["set_id", "other", "copies"]).filter(near).columns

        blocks = members.groupBy("family").agg(self._blocks(lit(True)).alias("blocks"))
        plan = centres.select("family", col("set_id").alias("other")).join(
            blocks, "family"
        )
        is_centre = col("set_id") == col("other")
        own_block = array(pmod(xxhash64("set_id"), "blocks"))
        to_blocks = when(is_centre, sequence(lit(0), col("blocks") - 1)).otherwise(
            own_block
        )
        dealt = (
            join_on_integer_key(members, build_lookup(plan), "family")
            .withColumn("block", explode(to_blocks))
            .repartition("family", "block")
            .sortWithinPartitions("family", "block", is_centre.desc())
        )
        return map_batches(dealt, measure, "set_id bigint, other bigint, copies bigint")

    def _compare_blocks(self, members: DataFrame, core: DataFrame) -> DataFrame:
        """Compare each block of a family's rim with itself, the other rim blocks and its core."""
        marks = build_lookup(core.select("set_id", lit(True).alias("in_core")))
        members = join_on_integer_key(members, marks, "set_id", "left").fillna(
            False, "in_core"
        )
        in_core = col("in_core")
        rim_blocks = col("rim_blocks")
        plan = members.groupBy("family").agg(
            self._blocks(~in_core).alias("rim_blocks"),
            self._blocks(in_core).alias("core_blocks"),
        )
        lot = xxhash64("set_id")
        own = when(in_core, rim_blocks + pmod(lot, "core_blocks")).otherwise(
            pmod(lot, rim_blocks)
        )
        partners = when(in_core, rim_blocks).otherwise(rim_blocks + col("core_blocks"))
        tile = ["family", "low", "high"]
        tiles = (
            join_on_integer_key(
                members, build_lookup(plan.filter(rim_blocks > 0)), "family"
            )
            .withColumn("block", own)
            .withColumn("partner", explode(sequence(lit(0), partners - 1)))
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
            .select(*tile, "block", "set_id", "copies", "text")
        )

        def compare(batches: Batches) -> Iterator[list]:
            return (
                self._tile_links(rows, sets)
                for rows, sets in self._groups(batches, tile)
            )

        return map_batches(
            tiles.repartition(*tile).sortWithinPartitions(*tile), compare, _EDGES_SCHEMA
        )

    def _groups(
        self, batches: Batches, keys: list[str]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Each group of the sorted rows, with the shingle sets of its texts."""
        for rows in rebatch_by_group(chunk_by_text_size(batches), keys):
            sets = build_shingle_sets(rows["text"], self.shingle_words)
            for start, end in iter_runs(*(rows[key].to_numpy() for key in keys)):
                yield rows.slice(start, end - start), sets[start:end]

    def _tile_links(self, rows: pa.RecordBatch, sets: list[np.ndarray]) -> list:
        ids, copies, block = (
            rows[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        sizes = np.array(list(map(len, sets)))
        linked = _meets_threshold(
            pairwise_intersection_sizes(sets),
            sizes[:, None] + sizes,
            Fraction(str(self.threshold)),
        )
        if rows["low"][0] != rows["high"][0]:
            linked &= block[:, None] != block
        n_links = linked @ copies + copies @ linked
        members, roots = to_star_edges(*np.nonzero(linked))
        others = ids.copy()
        others[members] = ids[roots]
        return [column[n_links > 0] for column in (ids, others, n_links)]


def _to_document_edges(links: DataFrame, sets: Lookup) -> DataFrame:
    """The two ends of each link, with the ``first_id`` of a set in place of its number."""
    ids = sets.narrowed(lambda rows: rows.selectExpr("set_id AS number", "first_id"))
    for end in ("set_id", "other"):
        links = join_on_integer_key(
            links.withColumnRenamed(end, "number"), ids, "number"
        )
        links = links.drop("number").withColumnRenamed("first_id", end)
    return links.select("set_id", "other")


def _meets_threshold(
    shared: np.ndarray, size_sums: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Whether Jaccard similarities reach a bound. Whole numbers decide, so ties count."""
    return (
        shared * similarity.denominator >= (size_sums - shared) * similarity.numerator
    )
