"""Rewrite Parquet files with nanosecond timestamps, which SQL warehouses cannot load."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit, size

from tillroll import schemas
from tillroll.errors import ConstraintViolationError
from tillroll.functions.dates import timestamp_from_nanos
from tillroll.operators.frames import union_all
from tillroll.plans.zone_upkeep import list_files
from tillroll.runtime.session import session_settings
from tillroll.sources.file_table import FileTable

log = logging.getLogger(__name__)

_FOOTER_SCHEMA = (
    "file string, row_count bigint, all_columns array<string>, nano_columns array<string>,"
    " has_int96 boolean"
)


def read_footers(table: FileTable) -> DataFrame:
    """Return the Parquet footer metadata of each file in a table.

    Executors read the footers with PyArrow because Spark does not expose timestamp units.
    ``nano_columns`` lists nanosecond timestamps; INT96 is a legacy type with the same precision.
    """

    def read_footer(uri: str) -> dict[str, Any]:
        fs, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        footer = pq.read_metadata(path, filesystem=fs)
        ts_columns = (
            column
            for column in footer.schema
            if column.logical_type.type == "TIMESTAMP"
        )
        return {
            "file": uri,
            "row_count": footer.num_rows,
            "all_columns": footer.schema.to_arrow_schema().names,
            "nano_columns": [
                col.name
                for col in ts_columns
                if "nanoseconds" in col.logical_type.to_json()
            ],
            "has_int96": any(
                column.physical_type == "INT96" for column in footer.schema
            ),
        }

    def read_footer_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(read_footer, batch["file"]))

    return list_files(table).mapInPandas(read_footer_batches, _FOOTER_SCHEMA)


def _read_as_micros(
    table: FileTable, files: list[str], nano_columns: tuple[str, ...]
) -> DataFrame:
    read_schema = schemas.struct(
        **{
            field.name: schemas.BIGINT if field.name in nano_columns else field.dataType
            for field in table.schema.fields
        }
    )
    converted_columns = {name: timestamp_from_nanos(name) for name in nano_columns}
    return table.scan(files, read_schema).withColumns(converted_columns)


def repair_timestamps(table: FileTable) -> dict[str, int]:
    """Floor nanosecond timestamps to microseconds and return the row count per repaired file.

    Unaffected files are not rewritten, so a second run is a no-op. The old files are replaced only
    after verifying that the new files have the same total row count.
    """
    table.finish_interrupted()
    if table.is_empty():
        return {}
    affected_df = read_footers(table).where(
        (size("nano_columns") > 0) | F.col("has_int96")
    )
    extra_columns = array_except("all_columns", lit(table.schema.names)).alias(
        "undeclared"
    )

    rows_per_file: dict[str, int] = {}
    files_by_layout: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for footer in affected_df.select(
        "file", "row_count", "nano_columns", extra_columns
    ).collect():
        if footer.undeclared:
            raise ConstraintViolationError(
                f"a rewrite of {footer.file} would lose {footer.undeclared}"
            )
        file = table.folder.relative(footer.file)
        rows_per_file[file] = footer.row_count
        files_by_layout[tuple(footer.nano_columns)].append(file)
    if not rows_per_file:
        return {}

    with session_settings(
        table.spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}
    ):
        dfs = (
            _read_as_micros(table, files, nano_columns)
            for nano_columns, files in files_by_layout.items()
        )
        change = table.prepare(union_all(dfs), superseded=sorted(rows_per_file))
    if change.new_rows != sum(rows_per_file.values()):
        raise ConstraintViolationError(
            f"the repair changed the row count of {table.folder.path}"
        )
    table.commit(change)
    for file, row_count in sorted(rows_per_file.items()):
        log.info("repaired %s: %d rows", file, row_count)
    return rows_per_file
