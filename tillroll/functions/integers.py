"""Integer division. Spark's ``/`` casts to double, which loses precision for large values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, shiftright, when


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return trunc_div(dividend + divisor - 1, divisor)


def round_div(dividend: Column, count: Column) -> Column:
    """Divide by a count, rounding half away from zero; null for a count of 0."""
    magnitude = trunc_div(
        F.abs(dividend) + shiftright(count, 1), when(count > 0, count)
    )
    return when(dividend < 0, -magnitude).otherwise(magnitude)
