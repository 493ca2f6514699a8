"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.runtime.session import add_library_to_worker_path

# Counting takes dozens of times a chunk's size. Looking words up takes less, and gains from size.
CHUNK_BYTES = 1024 * 1024
LOOKUP_CHUNK_BYTES = 4 * CHUNK_BYTES

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``work`` on each partition. It yields lists of columns, which are cast to ``schema``."""
    add_library_to_worker_path(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            typed = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            yield pa.record_batch(typed, schema=fields)
        # Workers outlive their tasks, and would keep the memory of the largest one.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


@contextmanager
def shared_allocator() -> Iterator[None]:
    """Let Arrow reuse the memory that NumPy and tokenizers free, instead of keeping its own."""
    before = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(before)


def map_texts(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column by the columns that ``measure`` returns for each chunk of
    rows."""

    def work(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_by_text_size(batches, chunk_bytes):
            yield [*chunk.drop_columns("text").columns, *measure(chunk)]

    result = StructType([*rows.drop("text").schema, *StructType.fromDDL(schema)])
    return map_batches(rows, work, result)


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """The same rows in slices of at most ``chunk_bytes`` of text, not counting a slice's first."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
        for start, end in iter_runs(filled):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Cut rows that are sorted by ``keys`` anew, so that no group spans two batches."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        last = run_starts(*(held[key].to_numpy() for key in keys))[-1]
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which a run of equal keys begins."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def iter_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    starts = run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs of equal, sorted keys: first neighbours, then those two apart, ..."""
    left, distance = np.arange(len(keys)), 1
    while True:
        left = left[left + distance < len(keys)]
        left = left[keys[left] == keys[left + distance]]
        if not len(left):
            return
        yield left, left + distance
        distance += 1


def unpack_values(
    values: pa.Array, dtype: Any = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of strings or binaries as one array of numbers, and the bounds of each in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    contents = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return contents.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def pack(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``unpack``: one binary for each stretch between two bounds."""
    offsets = np.multiply(bounds, numbers.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """One binary for each row of a matrix."""
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """The bounds of consecutive stretches of these lengths, from 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
