"""Generate synthetic order lines for testing jobs and sharing data without real customers.

Random values are derived by hashing the line's sequence number with a seed, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    format_string,
    get,
    lit,
    lower,
    pmod,
    sha2,
    when,
    xxhash64,
)

from tillroll.functions.money import from_cents, line_revenue, to_cents
from tillroll.functions.text import is_known_customer
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.sequencing import bucket_offsets, repeat_rows, with_position
from tillroll.runtime.scratch import pin
from tillroll.schemas import RAW_COLUMNS

# Buckets per day when randomizing row order, so no single task has to sort a whole day.
_DAY_BUCKETS = 256


@dataclass(frozen=True)
class ShopConfig:
    """Values to sample synthetic lines from. Products are (name, category, min and max price)."""

    products: tuple[tuple[str, str, float, float], ...] = (
        ("Kettle", "Kitchen", 18.0, 95.0),
        ("Frying Pan", "Kitchen", 12.0, 140.0),
        ("Desk Lamp", "Lighting", 15.0, 120.0),
        ("Floor Lamp", "Lighting", 40.0, 380.0),
        ("Armchair", "Furniture", 160.0, 1400.0),
        ("Bookcase", "Furniture", 55.0, 620.0),
        ("Spade", "Garden", 9.0, 60.0),
        ("Hose", "Garden", 7.0, 85.0),
    )
    regions: tuple[str, ...] = ("North", "East", "South", "West", "Central Plains")
    payment_modes: tuple[str, ...] = ("Card", "Cash", "Invoice", "Transfer", "Wallet")
    discounts: tuple[int, ...] = (0, 5, 10, 15, 20)
    most_units: int = 5
    customers: int = 200


def _random_int(
    seed: int, salt: str, bound: Column | int, key_col: str = "order_id"
) -> Column:
    """Return a pseudorandom integer in ``[0, bound)``, independent for each salt and key."""
    return pmod(xxhash64(lit(seed), lit(salt), key_col), lit(bound))


def _random_choice(
    seed: int, salt: str, values: Sequence, key_col: str = "order_id"
) -> Column:
    return get(
        lit(list(values)), _random_int(seed, salt, len(values), key_col).cast("int")
    )


def _build_raw_lines(
    df: DataFrame, config: ShopConfig, seed: int, line: str = "order_id"
) -> DataFrame:
    """Build raw order lines from rows with IDs, a date, a product, a region and a price range."""
    min_cents = to_cents("low_price")
    max_cents = to_cents("high_price")
    lines = df.withColumns(
        {
            "order_date": col("order_date").cast("string"),
            "quantity": (_random_int(seed, "units", config.most_units, line) + 1).cast(
                "int"
            ),
            "unit_price": from_cents(
                min_cents + _random_int(seed, "price", max_cents - min_cents + 1, line)
            ),
            "discount_pct": _random_choice(seed, "discount", config.discounts, line),
            "payment_mode": _random_choice(seed, "payment", config.payment_modes),
        }
    )
    return lines.withColumn("revenue", line_revenue()).select(*RAW_COLUMNS)


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    start_date: date,
    days: int = 1,
    seed: int = 0,
    config: ShopConfig = ShopConfig(),
) -> DataFrame:
    """Generate ``num_rows`` valid raw lines, spread over ``days`` days from ``start_date``."""
    product_columns = ("product_name", "category", "low_price", "high_price")
    product_values = zip(product_columns, zip(*config.products))
    orders = spark.range(num_rows).select(
        format_string(f"T-{start_date:%y%m%d}-%d", "id").alias("order_id")
    )
    orders = orders.withColumns(
        {
            "order_date": date_add(
                lit(start_date), _random_int(seed, "day", days).cast("int")
            ),
            "customer_id": format_string(
                "C-%09d", _random_int(seed, "buyer", config.customers) + 1
            ),
            "region": _random_choice(seed, "region", config.regions),
            **{
                column: _random_choice(seed, "product", values)
                for column, values in product_values
            },
        }
    )
    return _build_raw_lines(orders, config, seed)


def _explode_and_shuffle_by_day(groups: DataFrame, seed: int) -> DataFrame:
    """Explode each group into ``lines`` rows, numbered by date and randomly within each date."""
    df = repeat_rows(groups, col("lines"))
    sort_key = xxhash64(lit(seed), *df.columns)
    df = pin(
        df.withColumns({"lot": sort_key, "part": pmod(sort_key, lit(_DAY_BUCKETS))})
    )
    offsets = bucket_offsets(df, ["order_date", "part"])
    return with_position(df, offsets, ["lot"]).select(
        "position", *groups.drop("lines").columns
    )


def generate_sales_like(
    staged: DataFrame, seed: int = 0, config: ShopConfig = ShopConfig()
) -> DataFrame:
    """Generate synthetic lines that match the order, customer and product distributions of
    ``staged``.

    Orders keep their date, region and line count, and customers keep their line count. IDs are
    hashed with ``seed``, so keep it secret if the output is shared. Each day's products are
    randomly reassigned to that day's orders with synthetic prices and quantities, so no real basket
    or amount is retained.
    """

    def pseudonymize(prefix: str, column: str) -> Column:
        return concat(lit(prefix), sha2(concat(lit(f"{seed}/"), column), 256)[1:18])

    lines = filter_dated_lines(staged)
    line_count = count("*").alias("lines")
    orders = lines.groupBy(
        "order_date",
        "region",
        pseudonymize("T-", "order_id").alias("order_id"),
        when(is_known_customer(), pseudonymize("C-", "customer_id")).alias(
            "customer_id"
        ),
    ).agg(line_count)
    products = lines.groupBy("order_date", "product_name", "category").agg(
        line_count,
        F.min("unit_price").alias("low_price"),
        F.max("unit_price").alias("high_price"),
    )
    orders, products = (
        _explode_and_shuffle_by_day(groups, seed) for groups in (orders, products)
    )
    return _build_raw_lines(
        orders.join(products.drop("order_date"), "position"),
        config,
        seed,
        line="position",
    )


def inject_defects(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Inject data quality defects typical of real exports, to exercise validation and cleaning."""
    # Column name -> (percentage of rows affected, replacement value).
    defects = {
        "customer_id": (3, lit(None)),
        "unit_price": (1, lit(-999.0)),
        "quantity": (1, lit(0)),
        "region": (5, lower("region")),
        "product_name": (3, concat(lit("  "), "product_name", lit("  "))),
    }
    return lines.withColumns(
        {
            name: when(
                _random_int(seed, f"bad {name}", 100) < percent, bad_value
            ).otherwise(col(name))
            for name, (percent, bad_value) in defects.items()
        }
    )
