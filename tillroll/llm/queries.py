"""Queries that run each operator on a full corpus table with production settings.

Each query takes ``(spark, data_dir)``. Large outputs such as token ids are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm import packing, pii, token_counts, token_files, url_filter
from tillroll.llm.decontamination import Decontaminator
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.quality_ranker import QualityRanker
from tillroll.llm.quality_rules import QualityRules, build_language_profiles
from tillroll.llm.tokens import get_tokenizer_path
from tillroll.operators.frames import explode_records
from tillroll.runtime.scratch import Workspace
from tillroll.runtime.storage import unique_name

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the main PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in COUNTED_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    records = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    rules = spark.range(1, numPartitions=1).select(explode_records(records))
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, language profile distances and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return QualityRules().judge(docs, build_language_profiles(docs))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read back and checksum each one."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = Workspace(spark, unique_name()).locate("token_ids")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, overflow flag and longest prefix that fits a sequence."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.prefix_counts(
        docs, get_tokenizer_path("piece_bpe_32k.model")
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > packing.SEQUENCE_TOKENS).alias("over_limit"),
        token_counts.longest_prefix("steps", packing.SEQUENCE_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a quality score for each document. Held-out labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = QualityRanker().score(docs, read_training_labels(spark, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
