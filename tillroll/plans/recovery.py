"""Recover sales from files rejected for a header mismatch by mapping their columns by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    create_map,
    format_string,
    lit,
    lower,
    map_keys,
    size,
    split,
    transform,
)

from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.plans.cleaning import store_batch
from tillroll.runtime.scratch import Workspace
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingArea
from tillroll.sources.sales_csv import (
    EXPECTED_HEADER,
    extract_fields,
    extract_file_headers,
    numbered,
    parse_csv_lines,
)

log = logging.getLogger(__name__)


def _resolve_file_layouts(
    files: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add columns that describe how each file's header maps to the expected schema.

    ``width`` is the column count, ``places`` holds the 1-based position of each expected column
    (0 if missing), and ``notes`` lists the renamed, missing and ignored columns.
    """
    rename_map = create_map(
        *(lit(name) for pair in column_mapping.items() for name in pair)
    )
    rename_map = rename_map.cast("map<string, string>")
    actual = split(lower("header"), ",")
    expected = lit(list(RAW_COLUMNS))
    mapped = transform(actual, lambda name: coalesce(rename_map[name], name))
    column_diffs = (
        array_intersect(actual, map_keys(rename_map)),
        array_except(expected, mapped),
        array_except(mapped, expected),
    )
    formatted_diffs = (array_join(columns, ",") for columns in column_diffs)
    return files.withColumns(
        {
            "width": size(mapped),
            "places": transform(
                expected, lambda name: array_position(mapped, name).cast("int")
            ),
            "notes": format_string(
                "renamed [%s], absent [%s], ignored [%s]", *formatted_diffs
            ),
        }
    )


def recover_files(
    landing: LandingArea,
    lake: Lake,
    column_mapping: Mapping[str, str],
    scratch: Workspace,
    object_keys: Sequence[str] = (),
) -> DataFrame:
    """Clean rejected files, write them to the lake and return their parsed records.

    ``object_keys`` selects the files to check (all by default). ``column_mapping`` maps lowercase
    header names to expected column names. Missing columns are null, unknown columns are ignored,
    and duplicate names resolve to the first occurrence. Each file replaces its previous rows, so
    recovery is idempotent. The records remain readable as long as ``scratch`` exists.
    """
    lines = scratch.keep(numbered(landing.read_lines(object_keys)))
    rejected_files = extract_file_headers(lines).filter(
        lower("header") != EXPECTED_HEADER
    )
    files = rejected_files.withColumns(
        {**landing.origin_columns(), "accepted": lit(True)}
    )
    files = build_lookup(_resolve_file_layouts(files, column_mapping))
    for file, notes in files.rows.select("source_file", "notes").toLocalIterator():
        log.warning("recovering %s: %s", file, notes)

    lineage_columns = ("source_file", "source_part")
    data_lines = join_lookup(lines, files, ["uri"]).filter("line_id != header_id")
    fields = extract_fields(col("line_text"), col("places"), col("width"))
    records = parse_csv_lines(data_lines, fields).select(
        *lineage_columns, *RAW_COLUMNS, "corrupt_record"
    )
    records = scratch.keep(records)
    store_batch(records, files, lineage_columns, lake)
    return records
