"""Null-safe joins that choose a join strategy based on measured data size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillroll.runtime.scratch import pin, checkpoint_with_metrics
from tillroll.runtime.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_MIN_KEY_BUCKETS = 256

# Lookup bytes per 64-bit Bloom filter word. The filter is capped so it stays safe to broadcast.
_BYTES_PER_BLOOM_WORD = 256
_MAX_BLOOM_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized, with an upper bound on its uncompressed size."""

    rows: DataFrame
    size_bytes: int

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter or projection, keeping the same size bound."""
        return replace(self, rows=transform(self.rows))


def _total_bytes(rows: DataFrame) -> Column:
    """Sum the uncompressed size of ``rows``, assuming arrays hold numbers or numeric structs."""
    size_exprs = [str(_WORD_BYTES * (len(rows.columns) + 1))]
    for field in rows.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            num_words = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            size_exprs.append(
                f"coalesce(array_size(`{field.name}`), 0) * {num_words * _WORD_BYTES}"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def build_lookup(rows: DataFrame) -> Lookup:
    """Materialize ``rows`` and measure their size in a single pass."""
    (lookup,) = build_lookup_with_metrics(rows)
    return lookup


def build_lookup_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Like ``build_lookup``, but also return the values of ``aggregates`` from the same pass."""
    checkpointed_df, size_bytes, *metrics = checkpoint_with_metrics(
        rows, _total_bytes(rows), *aggregates
    )
    return Lookup(checkpointed_df, size_bytes), *metrics


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so that both sides hash identically."""
    return xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))


def _salted_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting the skewed keys of ``rows`` to balance partition sizes.

    Adaptive query execution detects skew by compressed size, so it misses groups of duplicates.
    This counts rows per key hash bucket instead. A bucket gets one salt per multiple of the average
    bucket size, and ``side`` is replicated for each salt, which at most doubles it.
    """
    num_buckets = max(get_shuffle_partitions(rows.sparkSession), _MIN_KEY_BUCKETS)
    bucket = pmod(_key_hash(rows, keys), lit(num_buckets)).cast("int")

    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    target_size = sum(bucket_sizes.values()) // num_buckets + 1
    salt_counts = (
        str(max(bucket_sizes.get(i, 0) // target_size, 1)) for i in range(num_buckets)
    )
    num_salts = get(expr(f"array({', '.join(salt_counts)})"), bucket)

    # Unlike a random salt, the partition id is stable across task retries.
    salted_df = rows.withColumn("_piece", spark_partition_id() % num_salts)
    replicated_df = side.withColumn("_piece", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_piece"], how
    ).drop("_piece")


def join_lookup(
    rows: DataFrame, lookup: Lookup, keys: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join a lookup to ``rows``, using a broadcast join if it is small and a salted join otherwise.

    The join is null-safe. ``keys`` defaults to all columns of the lookup.
    """
    keys = keys or lookup.rows.columns
    if lookup.is_small:
        return null_safe_join(rows, lookup.rows.hint("broadcast"), keys, how)
    return _salted_join(rows, lookup.rows, keys, how)


def _split_by_bloom_filter(
    rows: DataFrame, lookup: Lookup, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``lookup`` and those that definitely do not.

    Each key sets a few bits in one word of a Bloom filter. A row has no match if any of its bits is
    unset. A saturated filter only produces more false positives.
    """
    num_words = min(lookup.size_bytes // _BYTES_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    word_index = expr(f"shiftrightunsigned(_hash, 32) % {num_words}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BLOOM_BITS_PER_KEY)
    )

    def with_hash(side: DataFrame) -> DataFrame:
        return side.withColumn("_hash", _key_hash(rows, keys)).withColumn(
            "_word", word_index
        )

    bloom_filter = pin(
        with_hash(lookup.rows).groupBy("_word").agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = with_hash(rows).join(bloom_filter.hint("broadcast"), "_word", "left")
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    temp_cols = ("_hash", "_word", "_bits")
    return probed_df.filter(may_match).drop(*temp_cols), probed_df.filter(
        ~may_match
    ).drop(*temp_cols)


def join_sparse(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str] = (),
    how: str = "inner",
    after_shuffle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Like ``join_lookup``, but optimized for wide rows that mostly have no match.

    Rows ruled out by a Bloom filter skip the shuffle. ``after_shuffle`` can lay out the rest.
    """
    if lookup.is_small:
        return join_lookup(rows, lookup, keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        rows, lookup, keys or lookup.rows.columns
    )
    joined_df = join_lookup(candidates_df, lookup, keys, how)
    joined_df = after_shuffle(joined_df).select(
        *(f"`{name}`" for name in joined_df.columns)
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
