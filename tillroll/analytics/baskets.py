"""Frequent itemset mining: find products that are often ordered together.

Implements pattern growth (Han, Pei and Yin, 2000) on DataFrames, one itemset size at a time.
MLlib's FPGrowth holds a whole tree per task and serializes it recursively, so a single basket with
thousands of products can overflow the stack. Here all state is rows that Spark can spill and
repartition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
)

from tillroll.operators.frames import union_all
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.runtime.scratch import pin

# An itemset is frequent if its support is at least 1 / INVERSE_MIN_SUPPORT and it appears in at
# least MIN_SUPPORT_COUNT baskets.
INVERSE_MIN_SUPPORT = 2_000
MIN_SUPPORT_COUNT = 4


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each product in its basket suffix."""
    return suffixes.select("*", posexplode("rest")).select(
        array_append("items", col("col")).alias("items"), "rest", "pos", "baskets"
    )


def _grow_frequent_itemsets(suffixes: DataFrame, min_count: int) -> DataFrame:
    """Count itemsets of increasing size, extending only the frequent ones.

    Each row of ``suffixes`` holds the number of ``baskets`` that contain the prefix ``items``
    followed by the suffix ``rest``. Candidates are aggregated map-side and never materialized.
    """
    itemsets_by_size = []
    while True:
        candidates = _extend_itemsets(suffixes)
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("basket_count"))
        frequent = build_lookup(counts.filter(col("basket_count") >= min_count))
        itemsets_by_size.append(frequent.rows)
        if frequent.is_empty:
            return union_all(itemsets_by_size)
        next_suffixes = _advance_suffixes(
            join_lookup(candidates, frequent, ["items"], "left_semi")
        )
        suffixes = pin(
            next_suffixes.groupBy("items", "rest").agg(
                F.sum("baskets").alias("baskets")
            )
        )


def _advance_suffixes(candidates: DataFrame) -> DataFrame:
    """Trim ``rest`` to the products after the one just added, dropping empty suffixes."""
    suffix_length = size("rest") - col("pos") - 1
    suffix = F.slice("rest", col("pos") + 2, suffix_length)
    return candidates.filter(suffix_length > 0).select(
        "items", suffix.alias("rest"), "baskets"
    )


def frequent_sets(staged: DataFrame) -> DataFrame:
    """Return all frequent itemsets of two or more products with exact count, support and lift."""
    order_products = pin(staged.select("order_id", "product_name").dropna().distinct())
    total_baskets = order_products.agg(count_distinct("order_id")).first()[0]
    min_count = max(MIN_SUPPORT_COUNT, -(-total_baskets // INVERSE_MIN_SUPPORT))

    # The number of frequent products is at most INVERSE_MIN_SUPPORT times the mean basket size,
    # so an unpartitioned window is safe.
    # Sorting rare products first keeps the suffixes of popular products short.
    frequency_window = Window.orderBy("count", "product_name")
    product_counts = (
        order_products.groupBy("product_name").count().filter(col("count") >= min_count)
    )
    products = build_lookup(
        product_counts.withColumn("item", row_number().over(frequency_window))
    )

    baskets = pin(
        join_lookup(order_products, products, ["product_name"])
        .groupBy("order_id")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("baskets"), array().cast("array<int>").alias("items"))
    )
    # Repartition suffixes before exploding them into pairs to avoid skew from very large baskets.
    itemsets = _grow_frequent_itemsets(
        _advance_suffixes(_extend_itemsets(baskets)).repartition("items", "rest"),
        min_count,
    )

    support = col("basket_count") / total_baskets
    return (
        join_lookup(itemsets.withColumn("item", explode("items")), products, ["item"])
        .groupBy("items", "basket_count")
        .agg(
            sort_array(collect_list("product_name")).alias("products"),
            product(col("count") / total_baskets).alias("by_chance"),
        )
        .select(
            "products",
            size("items").alias("set_size"),
            "basket_count",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
