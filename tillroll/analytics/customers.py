"""Exact customer metrics: cohort retention and recency, frequency and monetary (RFM) scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

from tillroll.functions.dates import date_literal, month_number
from tillroll.functions.integers import trunc_div
from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import is_known_customer
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import explode_records, sum_or_zero, union_all
from tillroll.operators.marts import COHORT_KEY, cohort_totals, customer_months
from tillroll.operators.sequencing import bucket_offsets, with_position
from tillroll.runtime.scratch import checkpoint_with_metrics
from tillroll.schemas import CENTS

TOP_SCORE = 5

# Values share a bucket only if their relative difference is below 1 / _BUCKET_RESOLUTION.
_BUCKET_RESOLUTION = 1_024


def filter_known_customer_lines(staged: DataFrame) -> DataFrame:
    """Return order lines that have an order date and a known customer."""
    return filter_dated_lines(staged).filter(is_known_customer())


def get_last_order_date(lines: DataFrame) -> Column:
    """Return the latest order date as a literal, or null if there are no lines."""
    return date_literal(lines.agg(F.max("order_date")).first()[0])


def compute_customer_metrics(
    lines: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Aggregate each customer's purchases through ``as_of``; ``bought_again`` flags later orders.

    ``as_of`` defaults to the last order date. The result is checkpointed.
    """
    is_within_cutoff = lit(True) if as_of is None else col("order_date") <= as_of

    def null_after_cutoff(value: Column) -> Column:
        return when(is_within_cutoff, value)

    customers = lines.groupBy("customer_id").agg(
        F.max(null_after_cutoff(col("order_date"))).alias("latest"),
        count_distinct(null_after_cutoff(col("order_id"))).alias("order_count"),
        F.sum(null_after_cutoff(col("quantity"))).alias("units"),
        sum_or_zero(null_after_cutoff(to_cents("revenue"))).alias("cents"),
        bool_or(~is_within_cutoff).alias("bought_again"),
    )
    customers, last_order_date = checkpoint_with_metrics(
        customers.filter("order_count > 0"), F.max("latest")
    )
    recency = datediff(
        date_literal(last_order_date) if as_of is None else as_of, "latest"
    )
    return customers.withColumn("latest", recency).withColumnRenamed(
        "latest", "recency_days"
    )


def retention(staged: DataFrame) -> DataFrame:
    """Return cohort activity and revenue through the latest month, including inactive months."""
    first_month = month_number("cohort_month")
    totals = cohort_totals(customer_months(filter_dated_lines(staged)))
    totals, last_month = checkpoint_with_metrics(
        totals, F.max(first_month + col("months_since_first"))
    )
    month_offsets = explode(
        sequence(lit(0).cast("bigint"), (last_month or 0) - first_month)
    )
    month_spine = totals.filter("months_since_first = 0").select(
        "cohort_month",
        month_offsets.alias("months_since_first"),
        col("active_customers").alias("size"),
    )
    cohort_metrics = (
        union_all([totals, month_spine])
        .groupBy(*COHORT_KEY)
        .agg(
            F.max("size").alias("cohort_size"),
            sum_or_zero("active_customers").alias("active_customers"),
            sum_or_zero("cents").alias("cents"),
        )
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort_month").orderBy("months_since_first")
    )
    return cohort_metrics.withColumns(
        {
            "retention": col("active_customers") / col("cohort_size"),
            "revenue": from_cents("cents"),
            "cumulative_per_customer": from_cents(cumulative_cents)
            / col("cohort_size"),
        }
    ).drop("cents")


def _quintile_scores(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Score integer measures by the exact fraction of rows with a strictly smaller value.

    A row gains a point for each quintile entirely below its value, so four boundaries per measure
    determine all scores. The boundaries are found by building a histogram of the values and
    sorting only the buckets that contain a boundary.
    """
    value = col("value")
    unpivoted = df.select(
        explode_records(
            {"measure": name, "value": expr.cast(CENTS)}
            for name, expr in measures.items()
        )
    ).withColumn(
        "bucket", floor(signum(value) * log1p(F.abs(value)) * _BUCKET_RESOLUTION)
    )

    def count_boundaries(start_col: str, length_col: str) -> Column:
        end = col(start_col) + col(length_col)
        total_rows = col("all_rows")
        return trunc_div(end * TOP_SCORE, total_rows) - trunc_div(
            col(start_col) * TOP_SCORE, total_rows
        )

    buckets = bucket_offsets(unpivoted, ["bucket"], within=["measure"])
    ranked = with_position(
        unpivoted, buckets.filter(count_boundaries("offset", "count") > 0), ["value"]
    )
    boundaries = ranked.select(
        "measure", value, count_boundaries("position", "copies").alias("points")
    )

    scores = dict.fromkeys(measures, lit(1))
    for name, boundary, points in boundaries.filter(col("points") > 0).collect():
        scores[name] += when(measures[name] > boundary, points).otherwise(0)
    return scores


def value_scores(staged: DataFrame) -> DataFrame:
    """Score each known customer from 1 to 5 on recency, frequency and spend; ties share a score."""
    customers = compute_customer_metrics(filter_known_customer_lines(staged))
    scores = _quintile_scores(
        customers,
        {
            "recency_score": -col("recency_days"),
            "frequency_score": col("order_count"),
            "spend_score": col("cents"),
        },
    )
    return customers.select(
        "customer_id",
        "recency_days",
        "order_count",
        from_cents("cents").alias("revenue"),
        *(score.alias(name) for name, score in scores.items()),
    )
