"""Column conventions and join helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillroll.operators.joins import Lookup, build_lookup, join_lookup

# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def join_on_integer_key(
    df: DataFrame, lookup: Lookup, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, on a single integer ``key`` that is never null in the lookup.

    A null-safe broadcast join allocates a full memory page of up to 64 MB per executor, even for a
    few rows. A plain equi-join on one integer key uses only about the size of the data.
    """
    if not lookup.is_small:
        return join_lookup(df, lookup, [key], how)
    right_key = f"_right_{key}"
    broadcast_df = broadcast(lookup.rows.withColumnRenamed(key, right_key))
    return df.join(broadcast_df, col(key) == col(right_key), how).drop(right_key)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is not in ``excluded``, unchanged."""
    keyed_docs = docs.select(doc_id(), text_hash(), struct("*").alias("row"))
    excluded_keys = build_lookup(excluded.select(*ROW_KEY))
    return join_lookup(keyed_docs, excluded_keys, how="left_anti").select("row.*")
