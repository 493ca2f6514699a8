"""Exact money arithmetic.

Amounts are stored as doubles rounded to the cent and summed as integer cents with up to 38 digits.
Totals are therefore exact, independent of row order, and safe from overflow even with outliers
such as a barcode entered as a price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, shiftright, signum, when

from tillroll.schemas import CENTS

# Integers below this limit can be multiplied and divided as doubles without precision loss.
_MAX_EXACT_DOUBLE = 10**15


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a double amount to integer cents."""
    cents = rint(_to_column(amount) * 100)
    # A double-to-decimal cast goes through a string; avoid that by casting via bigint when safe.
    in_safe_range = F.abs(cents) < _MAX_EXACT_DOUBLE
    return when(in_safe_range, cents.cast("bigint").cast(CENTS)).otherwise(
        cents.cast(CENTS)
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double amount."""
    return _to_column(cents).cast("double") / 100


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum; null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def mean_amount(cents: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` amounts that sum to ``cents``, rounded to the cent."""
    cents = _to_column(cents)
    count = when(_to_column(count) > 0, _to_column(count))
    adjusted_cents = cents + signum(cents).cast("int") * shiftright(count, 1)
    return from_cents((adjusted_cents - adjusted_cents % count) / count)


def line_revenue() -> Column:
    """Compute ``quantity * unit_price`` discounted by ``discount_pct``, rounded to the cent.

    Rounds half away from zero. The fast path uses integer hundredths of a cent; only prices with
    fractional cents and very large totals use slower decimal arithmetic. On decimal overflow, falls
    back to the plain double product, which has no cent precision at that magnitude.
    """
    price_cents = "rint(unit_price * 100)"
    multiplier = "(quantity * (100 - bigint(discount_pct)))"
    hundredths = f"({price_cents} * {multiplier})"
    use_fast_path = (
        f"{price_cents} / 100 = unit_price AND abs({hundredths}) < {_MAX_EXACT_DOUBLE}"
    )
    fast_path_cents = f"bigint({hundredths} / 100 + signum({hundredths}) / 2)"

    decimal_price = "try_cast(unit_price AS decimal(24, 6))"
    fallback_cents = (
        f"round(try_multiply({decimal_price}, cast({multiplier} AS decimal(19, 0))))"
    )
    fallback_cents = f"coalesce(double({fallback_cents}), unit_price * {multiplier})"
    return expr(
        f"if({use_fast_path}, double({fast_path_cents}), {fallback_cents}) / 100"
    )


def exceeds_cent_tolerance(reported: str, computed: str) -> Column:
    """Check whether two amount columns differ by more than one cent; null if either is null.

    Floating-point error can put a one-cent difference on either side of 0.01, so whole-cent amounts
    are compared as integers.
    """
    rounded_cents = f"rint({reported} * 100)"
    reported_cents = (
        f"if({rounded_cents} / 100 = {reported}, {rounded_cents}, {reported} * 100)"
    )
    return expr(f"abs({reported_cents} - rint({computed} * 100)) > 1")
