"""Array column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a lambda would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``; empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _prefix_sums_from(initial: Column, numbers: Column) -> Column:
    """Return ``initial``, followed by the running total after each element of ``numbers``."""
    return aggregate(
        numbers,
        array(initial.cast("bigint")),
        lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array.

    Appending to an array copies it, so n values are summed in about sqrt(n) blocks of size sqrt(n).
    """

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        return transform(
            index_range(ceil(size(values) / block_size)),
            lambda i: F.slice(values, i * block_size + 1, block_size),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = _prefix_sums_from(lit(0), transform(blocks, total))
        return zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda block, offset: F.slice(
                _prefix_sums_from(offset, block), 2, size(block)
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), accumulate_blocks))
