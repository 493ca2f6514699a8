"""Per-category least-squares models, solved in closed form with aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import sum_or_zero, union_all
from tillroll.runtime.scratch import checkpoint_with_metrics

MIN_LINES_FOR_FIT = 30

# Separating the trend from weekly seasonality requires two observations of each weekday.
MIN_DAYS_FOR_FORECAST = 14


def units_by_discount(staged: DataFrame) -> DataFrame:
    """Regress quantity on discount per category; null for too few rows or a constant discount."""
    x, y = col("discount_pct"), col("quantity")
    can_fit = (count("*") >= MIN_LINES_FOR_FIT) & (F.min(x) < F.max(x))
    slope = try_divide(covar_pop(x, y), var_pop(x))
    residual_variance = greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0))
    return (
        staged.filter(x.between(0, 100))
        .groupBy("category")
        .agg(
            count("*").alias("row_count"),
            when(can_fit, avg(y) - slope * avg(x)).alias("base_units"),
            when(can_fit, slope).alias("units_per_point"),
            when(can_fit, sqrt(residual_variance)).alias("residual_sd"),
        )
    )


def forecast_revenue(staged: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast daily revenue per category with a linear trend and an intercept per weekday.

    With weekday fixed effects, the least-squares slope is the within-weekday covariance of day and
    revenue divided by the within-weekday variance of day, and each weekday's fitted line passes
    through its own means. Days without sales are filled with 0.
    """
    sales = filter_dated_lines(staged).groupBy(
        "category", unix_date("order_date").alias("day")
    )
    sales = sales.agg(F.sum(to_cents("revenue")).alias("cents"))
    sales, *day_bounds = checkpoint_with_metrics(sales, F.min("day"), F.max("day"))
    first_day, last_day = (day or 0 for day in day_bounds)
    sales = sales.filter(lit(last_day - first_day + 1 >= MIN_DAYS_FOR_FORECAST))

    all_days = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = sales.select("category").distinct().withColumn("day", all_days)
    series = union_all([sales, date_spine]).groupBy("category", "day")
    series = series.agg(from_cents(sum_or_zero("cents")).alias("revenue"))
    weekday_stats = series.groupBy("category", pmod("day", lit(7))).agg(
        F.max("day").alias("latest_day"),
        avg("day").alias("mean_day"),
        avg("revenue").alias("mean_revenue"),
        regr_sxy("revenue", "day").alias("covariation"),
        regr_sxx("revenue", "day").alias("variation"),
    )

    category_window = Window.partitionBy("category")
    slope = F.sum("covariation").over(category_window) / F.sum("variation").over(
        category_window
    )
    day = col("latest_day") + 7 * col("week")
    forecast = col("mean_revenue") + col("slope") * (day - col("mean_day"))
    return (
        weekday_stats.withColumn("slope", slope)
        .withColumn("week", explode(sequence(lit(1), lit(weeks))))
        .select(
            "category",
            date_from_unix_date(day).alias("forecast_date"),
            forecast.alias("forecast_revenue"),
        )
    )
