"""The landing area, where the shops' CSV files arrive.

A file is identified by its key, the path relative to the landing directory. An export that is too
large for one writer may land as a ``file_key=<percent-escaped key>`` directory of part files, each
starting with the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from tillroll.runtime.scratch import Workspace
from tillroll.runtime.storage import Folder, percent_decode, unique_name

# Quotes inside a quoted field are escaped by doubling. No other character is special there.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Sales files are written with a header and with whitespace preserved.
CSV_DIALECT = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Streams discover files recursively and regardless of age.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_FILE_PART_PATTERN = r"^file_key=([^/]+)/(.+)$"


def landing_key(file_name: str, arrival_date: date) -> str:
    """Build the landing key for a file that arrives on ``arrival_date``."""
    return f"sales/year={arrival_date.year}/month={arrival_date.month:02d}/{file_name}"


def _with_location(text_df: DataFrame) -> DataFrame:
    """Select each line with its file URI and split offset.

    Only LF terminates a line. One trailing CR is stripped, and any others are kept as data.
    """
    return text_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


class LandingArea(Folder):
    """Reads landed files as lines: ``uri``, ``block`` (the split's offset) and ``line_text``.

    Files are read as splittable text, so even a single large file is read in parallel.
    """

    def read_lines(self, keys: Sequence[str] = ()) -> DataFrame:
        """Read lines from the files or directories with these keys, or all files by default."""
        paths = [self.pattern(key) for key in keys or [""]]
        return _with_location(
            self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        )

    def watch_lines(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from new files as they arrive."""
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _with_location(reader.text(self.pattern(), lineSep="\n"))

    def origin_columns(self) -> dict[str, Column]:
        """Derive ``source_file`` (the key) and ``source_part`` (null for a plain file) from ``uri``."""
        relative_path = self.relative_column(percent_decode(col("uri")))
        is_part = relative_path.rlike(_FILE_PART_PATTERN)
        key = percent_decode(regexp_extract(relative_path, _FILE_PART_PATTERN, 1))
        return {
            "source_file": when(is_part, key).otherwise(relative_path),
            "source_part": when(
                is_part, regexp_extract(relative_path, _FILE_PART_PATTERN, 2)
            ),
        }

    def numbered_lines(self, workspace: Workspace) -> DataFrame:
        """Number all lines for CSV validation, materializing them to keep ``line_no`` stable."""
        return workspace.keep(
            self.read_lines().select(
                self.relative_column(percent_decode(col("uri"))).alias("file_key"),
                struct("block", monotonically_increasing_id().alias("id")).alias(
                    "line_no"
                ),
                "line_text",
            )
        )

    def upload(self, local_file: str, arrival_date: date) -> tuple[str, int]:
        """Upload a local file to the landing area and return its key and size in bytes."""
        key = landing_key(Path(local_file).name, arrival_date)
        staging_path = f"_incoming/{unique_name()}"
        self.copy_in(local_file, staging_path)
        self._reveal(staging_path, key)
        return key, self.size(key)

    def deliver(self, raw_df: DataFrame, key: str) -> str:
        """Write raw lines as a multipart CSV file and return its directory's relative path."""
        entry = f"file_key={quote(key, safe='')}"
        staging_path = f"_incoming/{unique_name()}"
        raw_df.write.options(**CSV_DIALECT).csv(self.locate(staging_path))
        self._reveal(staging_path, entry)
        return entry

    def _reveal(self, staging_path: str, entry: str) -> None:
        """Publish a staged file atomically, archiving any previous version under ``_earlier``."""
        if self.exists(entry):
            self.move(entry, f"_earlier/{unique_name()}/{entry}")
        self.move(staging_path, entry)
