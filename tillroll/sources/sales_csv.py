"""Read sales CSV files with the declared schema.

Spark's CSV source either ignores a changed header or fails the whole read on it, accepts ``1d`` or
``NaN`` as a price, and fails on a line with too many commas. The files are therefore read as text
in one pass and parsed with ``from_csv``: headers are validated per file, numbers must be in plain
decimal notation, and a malformed line cannot fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_csv,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from tillroll.functions.text import split_csv_line, unquote
from tillroll.operators.frames import sum_or_zero
from tillroll.operators.joins import (
    Lookup,
    build_lookup,
    join_lookup,
    build_lookup_with_metrics,
)
from tillroll.runtime.scratch import Workspace
from tillroll.schemas import DOUBLE, INT, RAW_COLUMNS, RAW_LINE
from tillroll.sources.landing import CSV_QUOTING, LandingArea

EXPECTED_HEADER = ",".join(RAW_COLUMNS)

# Accepted format for each numeric type. The digit limit keeps doubles from overflowing to infinity.
_NUMBER_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    DOUBLE: r"\A[+-]?(?:[0-9]{1,308}(?:\.[0-9]*)?|\.[0-9]+)\z",
}

# Matches a line with the schema's field count, each field either properly quoted or comma-free.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RAW_COLUMNS) - 1}}}\z"

# ``from_csv`` raises an error above this field count and treats this character as end of line.
_PARSER_MAX_FIELDS = 20_480
_PARSER_LINE_END = "\uffff"


@dataclass(frozen=True)
class ParsedBatch:
    """File metadata and parsed records for a batch of landed files.

    ``files`` has one row per non-blank file, with its source columns, ``header``, ``data_lines``
    count and ``accepted`` flag. ``records`` has one row for each of the ``data_lines`` in the
    accepted files, with its source columns, the eleven raw fields and ``corrupt_record``.
    """

    files: Lookup
    records: DataFrame
    data_lines: int

    @property
    def refused(self) -> DataFrame:
        return self.files.rows.filter("NOT accepted")


def extract_fields(line: Column, positions: Column, num_fields: Column) -> Column:
    """Extract the declared fields at ``positions`` (1-based; 0 if absent) as a struct of strings.

    ``_misfit`` holds the raw line if it does not have exactly ``num_fields`` fields.
    """

    def select_values(fields: Column) -> Column:
        values = transform(
            positions, lambda position: unquote(get(fields, position - 1))
        )
        return when(size(fields) == num_fields, values)

    def to_struct(values: Column) -> Column:
        columns = (
            when(values[i] != "", values[i]).alias(name)
            for i, name in enumerate(RAW_COLUMNS)
        )
        return struct(*columns, when(values.isNull(), line).alias("_misfit"))

    return transform(transform(array(split_csv_line(line)), select_values), to_struct)[
        0
    ]


def _parse_text_fields() -> Column:
    """Parse a line into a struct of strings, which is null or has ``_misfit`` set if malformed.

    The expensive regex check is only needed for lines that contain quotes or are very long.
    """
    line = col("line_text")
    is_simple = ~line.contains('"') & (octet_length(line) < _PARSER_MAX_FIELDS)
    string_schema = ", ".join(f"{name} string" for name in (*RAW_COLUMNS, "_misfit"))
    options = {**CSV_QUOTING, "columnNameOfCorruptRecord": "_misfit"}
    fields = when(line.contains(_PARSER_LINE_END), _extract_fields_with_regex())
    fields = fields.otherwise(from_csv(line, string_schema, options))
    return when(is_simple | line.rlike(_LINE_PATTERN), fields)


def _extract_fields_with_regex() -> Column:
    """Split a line by regex, as a slow fallback for the rare lines ``from_csv`` would truncate."""
    fields = split_csv_line(col("line_text"))
    values = (
        nullif(unquote(fields[i]), lit("")).alias(name)
        for i, name in enumerate(RAW_COLUMNS)
    )
    record = struct(*values, lit(None).cast("string").alias("_misfit"))
    return when(size(fields) == len(RAW_COLUMNS), record)


def parse_csv_lines(lines: DataFrame, text_fields: Column | None = None) -> DataFrame:
    """Replace ``line_text`` with typed columns, keeping malformed lines in ``corrupt_record``."""
    select_exprs = []
    checks = ["_text IS NOT NULL", "_text._misfit IS NULL"]
    for field in RAW_LINE.fields:
        value_expr = text_expr = f"_text.{field.name}"
        if pattern := _NUMBER_PATTERNS.get(field.dataType):
            cast_expr = f"try_cast({text_expr} AS {field.dataType.simpleString()})"
            value_expr = f"if({text_expr} RLIKE r'{pattern}', {cast_expr}, NULL)"
            checks.append(f"({text_expr} IS NULL OR {field.name} IS NOT NULL)")
        select_exprs.append(f"{value_expr} AS {field.name}")

    return (
        lines.withColumn(
            "_text", _parse_text_fields() if text_fields is None else text_fields
        )
        .selectExpr("*", *select_exprs)
        .withColumn("_well_formed", expr(" AND ".join(checks)))
        .selectExpr(
            *(name for name in lines.columns if name != "line_text"),
            *(f"if(_well_formed, {name}, NULL) AS {name}" for name in RAW_COLUMNS),
            "if(_well_formed, NULL, line_text) AS corrupt_record",
        )
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``line_id`` that increases within each input split."""
    return lines.filter("line_text != ''").withColumn(
        "line_id", monotonically_increasing_id()
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``header_id`` and ``data_lines`` count from numbered lines."""
    first_line = F.min(struct("block", "line_id", "line_text"))
    return lines.groupBy("uri").agg(
        first_line["line_text"].alias("header"),
        first_line["line_id"].alias("header_id"),
        (count("*") - 1).alias("data_lines"),
    )


def _get_file_metadata(parsed: DataFrame, landing: LandingArea) -> DataFrame:
    """Return each file's source columns, header, data line count and ``accepted`` flag.

    The first line is found by ordering on split offset, then on ``line_id`` within the split. A
    header has text in its numeric fields, so it is available in ``corrupt_record``. A file that
    starts with a well-formed order line has a null header.
    """
    line_groups = parsed.groupBy("uri", "block", "corrupt_record").agg(
        F.min("line_id").alias("line_id"), count("*").alias("lines")
    )
    files = line_groups.groupBy("uri").agg(
        F.min(struct("block", "line_id", "corrupt_record")).alias("first"),
        (F.sum("lines") - 1).alias("data_lines"),
    )
    header = col("first.corrupt_record")
    return files.withColumns(
        {
            **landing.origin_columns(),
            "header": header,
            "header_id": col("first.line_id"),
            "accepted": lower(header).eqNullSafe(EXPECTED_HEADER),
        }
    ).drop("first")


def read_delivery(
    lines: DataFrame, landing: LandingArea, workspace: Workspace
) -> ParsedBatch:
    """Parse landed lines once, materialize them in ``workspace`` and validate each file header."""
    parsed = workspace.keep(parse_csv_lines(numbered(lines)))
    accepted_line_count = sum_or_zero(when(col("accepted"), col("data_lines")))
    files, data_line_count, missing_header_count = build_lookup_with_metrics(
        _get_file_metadata(parsed, landing),
        accepted_line_count,
        count_if(isnull("header")),
    )
    if missing_header_count:
        # The raw text of well-formed lines is not stored, so headerless files must be read again.
        headerless = files.narrowed(
            lambda df: df.filter("header IS NULL").select("uri")
        )
        headers = extract_file_headers(
            join_lookup(numbered(lines), headerless, how="left_semi")
        )
        joined = files.rows.join(
            headers.selectExpr("uri", "header AS first_line"), "uri", "left"
        )
        files = build_lookup(
            joined.withColumn("header", coalesce("header", "first_line"))
        )

    source_cols = ("source_file", "source_part")
    accepted_files = files.narrowed(
        lambda df: df.filter("accepted").select("uri", "header_id", *source_cols)
    )
    records = join_lookup(parsed, accepted_files, ["uri"]).filter(
        "line_id != header_id"
    )
    records = records.selectExpr(*source_cols, *RAW_COLUMNS, "corrupt_record")
    return ParsedBatch(files, records, data_line_count)
