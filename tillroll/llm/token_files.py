"""Read and write token ids as range-coded blocks in ascending order of ``doc_id``.

A directory has one file per shard (a ``doc_id`` range). The files are uncompressed Parquet with one
row per block, so Spark commits them safely on any store. The metadata columns index the blocks:

    shard, ids_before          the block's shard and its token offset within that shard
    first_doc_id, last_doc_id  the block's ``doc_id`` range, for data skipping
    doc_ids, lengths           its documents and their token counts; documents never span blocks
    block                      the encoded token ids; see ``range_coder``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, lit, spark_partition_id

from tillroll.llm.batches import (
    LOOKUP_CHUNK_BYTES,
    Batches,
    lengths_to_offsets,
    map_batches,
    pack,
    chunk_by_text_size,
    unpack_values,
)
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillroll.llm.tokens import ID_TYPE, encode_texts
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.operators.sequencing import bucket_offsets
from tillroll.runtime.storage import Folder

BLOCK_IDS = 2 * 1024 * 1024

_BLOCK_SCHEMA = "ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
# Megabyte-sized rows need small row groups and a size check after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def _pack_blocks(batches: Batches, block_ids: int) -> Batches:
    """Rebatch tokenized documents into blocks, ending each once it reaches ``block_ids`` tokens."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            end := np.searchsorted(unpack_values(buffer["ids"], ID_TYPE)[1], block_ids)
        ) <= len(buffer):
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer:
        yield buffer


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids to the new directory ``path``.

    A null or empty text produces only ``end_id``, and a long text enlarges its block. Null document
    ids sort first. Rows with duplicate document ids are all written, ordered by text.
    """
    if block_ids < 1:
        raise ValueError("a block must hold at least one id")

    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches, LOOKUP_CHUNK_BYTES):
            ids = pack(*encode_texts(chunk["text"], tokenizer_path, end_id))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def encode_shard(batches: Batches) -> Iterator[list]:
        ids_before = 0
        for batch in _pack_blocks(tokenize_batches(batches), block_ids):
            ids, offsets = unpack_values(batch["ids"], ID_TYPE)
            row = (
                ids_before,
                len(ids),
                batch["doc_id"].to_pylist(),
                np.diff(offsets),
                encode_block(ids),
            )
            yield [[value] for value in row]
            ids_before += len(ids)

    shards = docs.select(doc_id(), sanitized_text()).repartitionByRange("doc_id")
    blocks = map_batches(
        shards.sortWithinPartitions("doc_id", "text"), encode_shard, _BLOCK_SCHEMA
    )
    blocks.select(
        spark_partition_id().alias("shard"),
        array_min("doc_ids").alias("first_doc_id"),
        array_max("doc_ids").alias("last_doc_id"),
        "*",
    ).write.options(**_FILE_OPTIONS).parquet(path)


def _decode(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "a block does not have the length that its index gives"
                )
            yield [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                pack(ids, offsets),
            ]


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. ``between`` filters to an inclusive ``doc_id`` range; only blocks that overlap it are
    decoded. A corrupt block raises ``CorruptBlockError``.
    """
    blocks = spark.read.parquet(Folder(spark, path).pattern())
    shard_offsets = build_lookup(
        bucket_offsets(blocks, ["shard"], weight="n_ids").select("shard", "offset")
    )
    doc_filter = lit(True)
    if between:
        min_id, max_id = between
        blocks = blocks.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        doc_filter = col("doc_id").between(min_id, max_id)
    blocks_with_start = join_lookup(blocks, shard_offsets, ["shard"]).select(
        (col("offset") + col("ids_before")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(blocks_with_start, _decode, schema).filter(doc_filter)
