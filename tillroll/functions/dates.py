"""Date and time expressions. None of them depends on the session's time zone or locale."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    last_day,
    lit,
    month,
    timestamp_add,
    trunc,
    weekday,
    year,
)

from tillroll.functions.integers import trunc_div

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Java's legacy calendar skips these dates, so a pushed-down filter on them matches no rows.
_GREGORIAN_CUTOVER_GAP = frozenset(date(1582, 10, day) for day in range(5, 15))


def strict_date_sql(column: str) -> str:
    """Return the SQL expression for ``strict_date``."""
    return (
        f"if({column} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({column} AS date), NULL)"
    )


def strict_date(column: str) -> Column:
    """Parse a string in exact ``yyyy-MM-dd`` format as a date; null for anything else."""
    return expr(strict_date_sql(column))


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def month_number(column: Column | str) -> Column:
    """Count months since year 0, so that differences are calendar months."""
    return (year(column) * 12 + month(column)).cast("bigint")


def calendar_columns(column: str) -> dict[str, Column]:
    """Return the calendar attributes derived from a date, keyed by column name."""
    weekday_literals = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return {
        "day": dayofmonth(column),
        "day_of_week": expr(f"get(array({weekday_literals}), weekday({column}))"),
        "is_weekend": weekday(column) >= WEEKDAYS.index("Saturday"),
    }


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Build an ``IN`` filter with date literals to allow predicate pushdown."""
    if not _GREGORIAN_CUTOVER_GAP.isdisjoint(dates):
        column = f"date_from_unix_date(unix_date({column}))"
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(dates)))
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def is_in_months(column: str, dates: Iterable[date]) -> Column:
    """Build a filter for the months containing ``dates``. The min/max bounds are pushed down."""
    months = sorted({day.replace(day=1) for day in dates})
    if not months:
        return lit(False)
    in_bounds = col(column).between(
        date_literal(months[0]), last_day(date_literal(months[-1]))
    )
    return in_bounds & is_in_dates(f"trunc({column}, 'month')", months)


def timestamp_from_nanos(column: str) -> Column:
    """Floor epoch nanoseconds to a microsecond timestamp using only integer arithmetic."""
    nanos = col(column)
    micros = trunc_div(nanos, 1000) - (nanos % 1000 < 0).cast("bigint")
    return timestamp_add("MICROSECOND", micros, time_literal(datetime(1970, 1, 1)))


def date_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal that is also correct for historical dates."""
    return lit(day and day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with microsecond precision."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
