"""Tests for column expressions: money, dates, strings and validation rules."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.samples import create_df, create_raw_df, make_raw_line
from tillroll import schemas
from tillroll.functions.dates import timestamp_from_nanos
from tillroll.functions.integers import round_div
from tillroll.functions.money import line_revenue, total
from tillroll.operators.cleaning import (
    cleaned_lines,
    quarantine_reason,
    get_rejected_lines,
)


def evaluate_column(spark, column, *overrides):
    cleaned_df = cleaned_lines(
        create_raw_df(spark, [make_raw_line(**fields) for fields in overrides])
    )
    return [row[0] for row in cleaned_df.select(column).collect()]


def test_line_revenue_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    cases = [
        (
            rng.choice([1, 3, rng.randrange(-5, 100), 2**31 - 1]),
            Decimal(rng.randrange(10 ** rng.randint(1, 13)))
            / rng.choice([100, 100, 1000]),
            rng.choice([0, 15, 50, 150, rng.randrange(-20, 120), -(2**31)]),
        )
        for _ in range(5000)
    ]
    lines = [
        make_raw_line(quantity=q, unit_price=float(p), discount_pct=d)
        for q, p, d in cases
    ]
    with localcontext() as context:
        context.prec = 60
        cents = [
            (q * p * (100 - d)).quantize(Decimal(1), ROUND_HALF_UP) for q, p, d in cases
        ]
    actual = [
        row[0] for row in create_raw_df(spark, lines).select(line_revenue()).collect()
    ]
    assert actual == [float(amount) / 100 for amount in cents]


def test_total_does_not_accumulate_floating_point_error(spark):
    amounts_df = spark.range(1_000_000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(total("amount")).first()[0] == 100_000.0


@pytest.mark.parametrize(
    "dividend, count, expected",
    [
        (5, 2, 3),
        (-5, 2, -3),
        (4, 3, 1),
        (5, 3, 2),
        (-1, 3, 0),
        (7, 0, None),
        (None, 0, None),
    ],
)
def test_round_div_rounds_half_away_from_zero(spark, dividend, count, expected):
    quotient = round_div(lit(dividend).cast("bigint"), lit(count).cast("bigint"))
    assert spark.range(1).select(quotient).first()[0] == expected


def test_revenue_mismatch_has_one_cent_tolerance(spark):
    def make_line(price, revenue):
        return {
            "quantity": 1,
            "discount_pct": 0,
            "unit_price": price,
            "revenue": revenue,
        }

    lines = [
        make_line(100.0, 100.01),
        make_line(5.11, 5.1),
        make_line(100.0, 100.02),
        make_line(1.0, 1.011),
    ]
    assert evaluate_column(spark, "revenue_mismatch", *lines) == [
        False,
        False,
        True,
        True,
    ]
    null_inputs = [{"revenue": None}, {"discount_pct": None}]
    assert evaluate_column(spark, "revenue_mismatch", *null_inputs) == [None, None]


def test_quarantine_reason_is_first_failed_rule(spark):
    expected = {
        "null_order_id": {"order_id": None, "unit_price": None, "quantity": None},
        "null_unit_price": {"unit_price": None, "quantity": 0},
        "negative_unit_price": {"unit_price": -0.01, "quantity": None},
        "null_quantity": {"quantity": None, "order_date": None},
        "zero_or_negative_quantity": {"quantity": 0, "order_date": "soon"},
        "invalid_order_date": {"order_date": None},
        None: {"order_id": "", "unit_price": 0.0, "discount_pct": 400, "region": None},
    }
    raw_df = create_raw_df(
        spark, [make_raw_line(**fields) for fields in expected.values()]
    )
    assert [
        row[0] for row in raw_df.select(quarantine_reason(raw_df)).collect()
    ] == list(expected)
    assert (get_rejected_lines(raw_df).count(), cleaned_lines(raw_df).count()) == (6, 1)


def test_order_date_must_be_valid_and_strictly_formatted(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-13-45",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T",
    ]
    lines = [
        {"order_date": text} for text in [*invalid_dates, "20240105", "2024-02-29"]
    ]
    assert evaluate_column(spark, "order_date", *lines) == [date(2024, 2, 29)]


def test_calendar_columns(spark):
    lines = [{"order_date": f"2024-01-0{day}"} for day in (5, 6, 7, 8)]
    assert evaluate_column(spark, "day_of_week", *lines) == [
        "Friday",
        "Saturday",
        "Sunday",
        "Monday",
    ]
    assert evaluate_column(spark, "is_weekend", *lines) == [False, True, True, False]


def test_region_title_casing_splits_on_spaces_only(spark):
    expected = {
        "  nORTH  eAST ": "North  East",
        "new-york": "New-york",
        "L'ÎLE": "L'île",
        "écrins": "Écrins",
        "\tNorth\xa0": "\tnorth\xa0",
        "   ": "",
        None: None,
    }
    lines = [{"region": text} for text in expected]
    assert evaluate_column(spark, "region", *lines) == list(expected.values())


def test_timestamp_from_nanos_floors_to_micros_even_in_dst_gap(spark):
    expected = {
        1710037800123456999: datetime(2024, 3, 10, 2, 30, 0, 123456),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999999),
        -1000: datetime(1969, 12, 31, 23, 59, 59, 999999),
        -(2**63): datetime(1677, 9, 21, 0, 12, 43, 145224),
        None: None,
    }
    df = create_df(
        spark, [{"ns": ns} for ns in expected], schemas.struct(ns=schemas.BIGINT)
    )
    assert_same_rows(df.select("ns", timestamp_from_nanos("ns")), expected.items())
