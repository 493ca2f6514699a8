"""Validation rules that a raw order line must pass to enter the processed zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillroll.functions.dates import strict_date_sql

# Maps each quarantine reason to the predicate a valid row must satisfy, in priority order.
VALIDATION_RULES = {
    "null_order_id": "order_id IS NOT NULL",
    "null_unit_price": "unit_price IS NOT NULL",
    "negative_unit_price": "unit_price >= 0",
    "null_quantity": "quantity IS NOT NULL",
    "zero_or_negative_quantity": "quantity > 0",
    "invalid_order_date": f"{strict_date_sql('order_date')} IS NOT NULL",
}

# The same rules for rows whose order_date is already parsed.
VALIDATION_RULES_WITH_DATE = {
    **VALIDATION_RULES,
    "invalid_order_date": "order_date IS NOT NULL",
}

# Row statuses assigned outside the validation rules.
CLEAN = "clean"
MALFORMED_RECORD = "malformed_record"
REFUSED_HEADER = "refused_header"


def passes_validation() -> Column:
    """Check whether a raw order line passes all validation rules. Never null."""
    return expr(
        " AND ".join(f"({predicate})" for predicate in VALIDATION_RULES.values())
    )


def first_failed_rule(rules: Mapping[str, str] = VALIDATION_RULES) -> Column:
    """Return the quarantine reason for the first rule a row fails; null if the row is valid."""
    cases = " ".join(
        f"WHEN NOT ({predicate}) THEN '{reason}'" for reason, predicate in rules.items()
    )
    return expr(f"CASE {cases} END")
