"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each piece is
placed to minimize the sum of all N(g)² (Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing", 2006). This keeps a few sequences open at every gap size, so later pieces can find an
exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.batches import (
    LOOKUP_CHUNK_BYTES,
    Batches,
    lengths_to_offsets,
    map_batches,
    pack,
    shared_allocator,
    chunk_by_text_size,
)
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.tokens import encode_texts
from tillroll.runtime.scratch import Workspace
from tillroll.runtime.session import add_library_to_worker_path
from tillroll.runtime.storage import unique_name

SEQUENCE_TOKENS = 4096
PIECES_PER_SHARD = 20_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows each produce their own pieces, and null document ids pass through.
    """

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_text_size(batches, LOOKUP_CHUNK_BYTES):
            with shared_allocator():
                token_ids, doc_offsets = encode_texts(
                    chunk["text"], tokenizer_path, end_id
                )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            doc_ids = chunk["doc_id"].take(doc_indices)
            yield [
                doc_ids,
                piece_indices,
                piece_indices * capacity,
                np.diff(offsets),
                pack(token_ids, offsets),
            ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select(doc_id(), sanitized_text()), tokenize_batches, schema
    )


def place_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each piece, placing pieces in input order.

    Ties are broken by the smallest gap. A new sequence is opened only if the piece fits no gap.
    """
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets, n_sequences = [], [], 0
    for length in lengths:
        gaps = length + np.flatnonzero(gap_counts[length:])
        if len(gaps):
            remaining = gaps - length
            cost_deltas = np.where(remaining > 0, 2 * gap_counts[remaining] + 1, 0) - (
                2 * gap_counts[gaps] - 1
            )
            gap = int(gaps[cost_deltas.argmin()])
            gap_counts[gap] -= 1
            sequence_id = sequences_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        gap_counts[gap - length] += 1
        sequences_by_gap[gap - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset``, overwriting those columns.

    Only ``length`` is read; if it is null or outside [1, ``capacity``], both outputs are null.
    Pieces are distributed randomly into shards of about ``shard_pieces``, so every shard has a
    similar length distribution regardless of duplicate rows. Each shard is packed in one task by
    descending length, with ties in input order. Sharding adds at most about one partially filled
    sequence per shard.
    """
    spark = pieces.sparkSession
    add_library_to_worker_path(spark)
    indexed_pieces = Workspace(spark, unique_name()).keep(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"),
            "length",
            struct("*").alias("row"),
        )
    )
    n_shards = max(-(-indexed_pieces.count() // shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = place_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        sequence_ids = np.array(local_ids) * n_shards + key[0].as_py()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.filter(col("length").between(1, capacity))
        .select(
            "number", "length", pmod(xxhash64("number"), lit(n_shards)).alias("shard")
        )
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_pieces.join(assignments, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus the ``doc_ids`` and ``offsets`` of
    its pieces for masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed_pieces.filter(isnotnull("sequence_id")).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
