"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import Decontaminator
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.pii import redact
from tillroll.llm.quality_ranker import QualityRanker
from tillroll.llm.queries import build_packing_layout, read_table, read_training_labels
from tillroll.runtime.scratch import Workspace
from tillroll.runtime.session import session_settings
from tillroll.runtime.storage import unique_name

# Each Arrow batch sent to Python has several off-heap copies, at a point when other stages have
# already filled the heap, and a Parquet scan holds all texts of a batch in one array. Small batches
# leave enough executor memory for both. Batch size does not affect results.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all rows if a label class is missing."""
    with session_settings(spark, SMALL_BATCH_CONF):
        return QualityRanker().drop_rejected(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    with session_settings(spark, SMALL_BATCH_CONF):
        return JaccardJoin().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    with session_settings(spark, SMALL_BATCH_CONF):
        return Decontaminator().drop_contaminated(
            docs, read_table(spark, sf_dir, "benchmark")
        )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and update ``n_chars`` for the redacted rows. Other rows are unchanged."""
    return redact(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields only the EOS token."""
    with session_settings(spark, SMALL_BATCH_CONF):
        return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, unique_name())
    for _, stage in STAGES:
        previous = docs
        docs = workspace.keep(stage(spark, docs, sf_dir))
        workspace.release(previous)
    return docs
