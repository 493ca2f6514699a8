"""Small synthetic corpora and edge-case inputs shared by all operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren sa tu vel dor an is ob ul fe gra po wen zi hal".split()
COMMON_WORDS = "the of and to a in is that it for was on".split()

# Column names the operators use themselves, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row number text_hash spans masked set_id set_key class_id n_links score features ids length"
    " piece start sequence_id offset key host path rule verdict words kept steps turns n_turns"
    " _piece _right_doc_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "  two  blanks,\r\n\n\nlines.\x0b\x0c end ",
    "é ñ ß İ ΟΔΟΣ. e\u0301 \u0301 日本語のテキスト 😀😀 \u00a0 \u2003 \u0085 x\u2581 y \ufeff \x00 z",
    "it's we'll. 'd! a<|endoftext|>. <|startoftext|> <s> </s> <unk> <0x41> 12.5%  ",
    "x" * 3000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate prose and corrupt it in one of four ways, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[: n_words // 12] for _ in range(12)),
    ][seed % 4]


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 12_000)]))
    return [
        *rows,
        (20, "twice over"),
        (20, "twice over"),
        (21, "b"),
        (21, "a"),
        (None, "no id"),
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
