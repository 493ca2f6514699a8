"""Sort-merge range join that matches each key to all of its prefixes.

In byte order, the keys with prefix p form the interval from p to p + 0xFF, and any two such
intervals are nested or disjoint. A sweep over the sorted endpoints and keys pushes each prefix at
its interval start and pops it at its interval end, so each key matches the current stack. Every
entry on that stack is a prefix of the key, so its length and tag identify it. The stack is
therefore stored as a bitset with one bit per distinct (length, tag) pair, and push and pop become a
running XOR over a window.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_get,
    bit_xor,
    call_function,
    col,
    concat,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.frames import union_all
from tillroll.runtime.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8
_WORD_BITS = 64
_SLOT_TYPE = "struct<length: int, tag: string>"

# The sweep is ordered by (key, tie-breaker). Interval endpoints sort before rows with the same key.
_CARRIED, _INTERVAL_END = -2, -1


def _sort_key(key: Column, tie_breaker: Column) -> Column:
    return struct(
        key.cast("binary").alias("key"), tie_breaker.cast("bigint").alias("tie")
    ).alias("spot")


def _array_literal(records: list[dict], element_type: str) -> Column:
    return from_json(lit(json.dumps(records)), f"array<{element_type}>")


def _range_partition_id(sort_keys: DataFrame) -> Column:
    """Return a range id expression that splits ``sort_keys`` into ranges of roughly equal size.

    Boundaries come from a bounded sample. They only affect load balancing, not the join result.
    """
    n_ranges = get_shuffle_partitions(sort_keys.sparkSession) * _RANGES_PER_PARTITION
    sample = sort_keys.orderBy(xxhash64("spot")).limit(n_ranges * _SAMPLES_PER_RANGE)
    sampled_keys = sorted(
        sample.select(F.hex("spot.key").alias("key"), "spot.tie").collect()
    )
    sampled_keys = [
        row.asDict() for row in sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]
    boundaries = _array_literal(sampled_keys, "struct<key: string, tie: bigint>")
    sort_key = struct(F.hex("spot.key").alias("key"), "spot.tie")

    def bisect(low: Column, step: Column) -> Column:
        return when(get(boundaries, low + step - 1) <= sort_key, low + step).otherwise(
            low
        )

    steps = [2**power for power in range(len(sampled_keys).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), bisect)


def with_prefix_stack(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing the prefixes that match each row's ``key``, shortest first.

    ``df`` must have a string ``key`` and a unique ``number`` per row. ``prefixes`` must contain
    distinct (``key``, ``tag``) string pairs, with low-cardinality tags. None of these columns may
    be null, and both DataFrames are read twice. Each stack entry holds the prefix's ``length`` and
    ``tag``.

    Neither side is broadcast. The sweep is range-partitioned, with each range initialized from the
    stack left by the preceding ranges. Rows with a hot key are spread across multiple ranges.
    """
    slot = struct(length("key").alias("length"), "tag")
    slots = sorted(row[0] for row in prefixes.select(slot).distinct().collect())
    slot_table = _array_literal([row.asDict() for row in slots], _SLOT_TYPE)
    bitset_columns = [f"word_{index}" for index in range(len(slots) // _WORD_BITS + 1)]

    bit_index = (array_position(slot_table, slot) - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % _WORD_BITS)
    start = col("key").cast("binary")
    endpoint = explode(array(start, concat(start, lit(b"\xff"))))
    endpoints = prefixes.withColumn("end", endpoint).select(
        _sort_key(col("end"), lit(_INTERVAL_END)),
        *(
            when(floor(bit_index / _WORD_BITS) == index, mask).alias(name)
            for index, name in enumerate(bitset_columns)
        ),
    )
    probes = df.select(_sort_key(col("key"), col("number")), struct("*").alias("point"))
    range_id = _range_partition_id(
        probes.select("spot").union(endpoints.select("spot"))
    )
    probes = probes.withColumn("range", range_id)
    endpoints = endpoints.withColumn("range", range_id)

    sweep_window = (
        Window.partitionBy("range")
        .orderBy("spot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_bitsets = union_all(
        [probes, endpoints, _initial_range_stacks(endpoints, bitset_columns)]
    ).select(
        "point",
        array(*(bit_xor(name).over(sweep_window) for name in bitset_columns)).alias(
            "bits"
        ),
    )

    def is_bit_set(_: Column, index: Column) -> Column:
        return (
            bit_get(
                get("bits", floor(index / _WORD_BITS).cast("int")), index % _WORD_BITS
            )
            == 1
        )

    stack = F.filter(slot_table, is_bit_set).alias("stack")
    return with_bitsets.filter(isnotnull("point")).select("point.*", stack)


def _initial_range_stacks(endpoints: DataFrame, bitset_columns: list[str]) -> DataFrame:
    """Return a leading row for each range that holds its initial stack.

    The unpartitioned window only processes one row per range.
    """
    spark = endpoints.sparkSession
    ranges = spark.range(get_shuffle_partitions(spark) * _RANGES_PER_PARTITION)
    deltas = union_all([endpoints, ranges.select(col("id").cast("int").alias("range"))])
    deltas = deltas.groupBy("range").agg(
        *(bit_xor(name).alias(name) for name in bitset_columns)
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stacks = (
        bit_xor(name).over(preceding_window).alias(name) for name in bitset_columns
    )
    return deltas.select("range", _sort_key(lit(""), lit(_CARRIED)), *stacks)
