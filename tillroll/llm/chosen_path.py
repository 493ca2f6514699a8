"""Candidate generation for set similarity joins, using the Chosen Path algorithm.

All sets start in one bucket. Each bucket samples tokens at random and assigns each set to a child
bucket for every sampled token it contains. Small buckets are searched by brute force and the rest
are split again. As in the paper (Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join", 2018), a set's tokens are its MinHash values, so cost is independent of set size.

A bucket samples 1/threshold tokens on average. Two sets at the threshold then share one child
bucket in expectation, while less similar sets are separated. Independent repetitions raise recall.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from tillroll.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    pack_rows,
    pairs_in_runs,
    unpack_values,
    rebatch_by_group,
)
from tillroll.llm.components import connected_components, in_few_tasks, to_star_edges
from tillroll.llm.documents import join_on_integer_key
from tillroll.operators.frames import union_all
from tillroll.operators.joins import Lookup, build_lookup
from tillroll.runtime.scratch import Workspace

NUM_MINHASHES = 128
_MINHASH_BYTES = 4
_HASH_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"", seed) | 1 for seed in range(NUM_MINHASHES)], np.uint32
)


def compute_minhash_sketches(sets: Sequence[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Return each set's MinHash ``tokens`` and its ``bits`` (2 per token, for fast comparison)."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets(list(map(len, sets)))[:-1]
    tokens = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ],
        axis=1,
    )
    mixed = tokens * np.uint32(0x9E3779B1)
    bits = np.packbits(np.hstack([mixed >> 31, mixed >> 30 & 1]).astype(bool), axis=1)
    return pack_rows(tokens), pack_rows(bits)


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_MINHASHES`` trials with success probability ``p``."""
    k = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([math.comb(NUM_MINHASHES, count) for count in k], float)
    return coefficients * p**k * (1 - p) ** (NUM_MINHASHES - k)


def required_repetitions(threshold: float, depth: int, max_miss_prob: float) -> int:
    """Return the fewest repetitions that miss a pair at the threshold with probability at most
    ``max_miss_prob``."""
    n_samples, extra_sample_prob = divmod(1 / threshold, 1)
    similarity, miss_prob = np.linspace(0, 1, NUM_MINHASHES + 1), np.zeros(
        NUM_MINHASHES + 1
    )
    for _ in range(depth):
        sample_miss_prob = 1 - similarity * (1 - miss_prob)
        miss_prob = sample_miss_prob**n_samples * (
            1 - extra_sample_prob + extra_sample_prob * sample_miss_prob
        )
    pmf = _binomial_pmf(threshold)
    if pmf[0] >= max_miss_prob:
        raise ValueError(
            f"{NUM_MINHASHES} tokens cannot reach this recall at a threshold of {threshold}"
        )
    return next(n for n in itertools.count(1) if pmf @ miss_prob**n <= max_miss_prob)


def _max_sketch_distance(threshold: float, max_miss_prob: float) -> int:
    """Return the sketch distance (number of tokens whose ``bits`` differ) that a pair at the
    threshold exceeds with probability at most ``max_miss_prob``."""
    distance_pmf = _binomial_pmf((1 - threshold) * 3 / 4)
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - max_miss_prob))


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign members to child buckets. Token sampling depends only on the parent bucket's hash."""
    uniform_draw = pmod(xxhash64("bucket"), lit(2**20)) / 2**20
    sample_ids = sequence(lit(1), floor(uniform_draw + 1 / threshold).cast("int"))
    token_index = pmod(xxhash64("bucket", "pick"), lit(NUM_MINHASHES)).cast("int")
    token = substring("tokens", token_index * _MINHASH_BYTES + 1, _MINHASH_BYTES)
    return members.withColumn("pick", explode(sample_ids)).select(
        "tokens", "bits", "set_id", xxhash64("bucket", "pick", token).alias("bucket")
    )


def _mark_large_buckets(
    members: DataFrame, large_buckets: Lookup, sets: DataFrame
) -> DataFrame:
    """Set ``other`` to the minimum set id in large buckets, and null out ``tokens`` elsewhere."""
    if large_buckets.is_small:
        marked = join_on_integer_key(members, large_buckets, "bucket", "left")
    else:
        # This join shuffles, so rejoin the bulky tokens to shuffle them per set, not per bucket.
        marked = join_on_integer_key(
            members.drop("tokens"), large_buckets, "bucket", "left"
        )
        marked = marked.join(
            sets.select("set_id", "bits", "tokens"), ["set_id", "bits"]
        )
    return marked.withColumn("tokens", when(isnotnull("other"), col("tokens")))


def _brute_force_edges(small_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all pairs in a bucket whose ``bits`` are within ``max_distance``."""

    def find_edges(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in rebatch_by_group(batches, ["bucket"]):
            ids = batch["set_id"].to_numpy()
            bits = unpack_values(batch["bits"], np.uint64)[0].reshape(len(batch), 2, -1)
            edges = [np.zeros((2, 0), np.int64)]
            for left, right in pairs_in_runs(batch["bucket"].to_numpy()):
                diff_bits = bits[left] ^ bits[right]
                is_close = (
                    np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
                    <= max_distance
                )
                edges.append(ids[[left[is_close], right[is_close]]])
            yield to_star_edges(*np.hstack(edges))

    partitioned = small_buckets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(partitioned, find_edges, "set_id bigint, other bigint")


def find_candidate_groups(
    sets: DataFrame,
    workspace: Workspace,
    threshold: float,
    recall: float,
    max_bucket_size: int,
    depth: int,
) -> DataFrame:
    """Group ``sets`` (``set_id``, ``tokens``, ``bits``) so that similar ones share a ``family``.

    A pair at the ``threshold`` is grouped with probability ``recall``, and more similar pairs with
    higher probability. Sets with no candidates are omitted. A bucket that is still large after
    ``depth`` splits holds near-duplicates, so all its members join one family. ``crowding`` counts
    how many such buckets contain a set, and is therefore highest at the centre of a family. Large
    buckets are only counted, never shuffled into a single partition.
    """
    max_miss_prob = (1 - recall) / 2
    repetitions = required_repetitions(threshold, depth, max_miss_prob)
    coalesce_partitions = partial(in_few_tasks, row_count=sets.count() * repetitions)
    root_buckets = explode(sequence(lit(1).cast("bigint"), lit(repetitions))).alias(
        "bucket"
    )
    members = sets.select("tokens", "bits", "set_id", root_buckets)
    small_buckets = []
    for _ in range(depth):
        members = _split_buckets(members, threshold)
        bucket_sizes = members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("set_id").alias("other")
        )
        large_buckets = build_lookup(
            coalesce_partitions(
                bucket_sizes.filter(col("n") > max_bucket_size).drop("n")
            )
        )
        marked = workspace.keep(_mark_large_buckets(members, large_buckets, sets))
        small_buckets.append(
            marked.filter("other IS NULL").select("bucket", "set_id", "bits")
        )
        members = marked.filter("other IS NOT NULL")
        if large_buckets.is_empty:
            break

    small_bucket_edges = _brute_force_edges(
        union_all(small_buckets), _max_sketch_distance(threshold, max_miss_prob)
    )
    edges = coalesce_partitions(
        small_bucket_edges.unionByName(members.select("set_id", "other")).distinct()
    )
    large_bucket_counts = members.groupBy("set_id").agg(F.count("*").alias("crowding"))
    components = connected_components(edges).toDF("set_id", "family")
    return components.join(large_bucket_counts, "set_id", "left").fillna(0, "crowding")
