"""File operations for any Hadoop-compatible file system.

This module handles only paths and small control files. Data is always read and written by Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def unique_name() -> str:
    """Generate a random directory or run name that will not collide with other writers."""
    return uuid4().hex[:16]


def percent_decode(path: Column) -> Column:
    """Decode the ``%XX`` escapes in a path. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _visible_names(file_statuses: Iterable[Any]) -> list[str]:
    names = (status.getPath().getName() for status in file_statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def locate(self, name: str = "") -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def pattern(self, name: str = "") -> str:
        """Return an entry's full path, escaped so Spark readers do not glob ``[1]`` or ``*``."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.locate(name))

    def relative(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a path relative to this directory."""
        return re.sub(self._leading_part(), "", unquote(uri))

    def relative_column(self, path: Column) -> Column:
        """Convert a column of full, decoded paths to paths relative to this directory."""
        return regexp_replace(path, self._leading_part(), "")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._entry(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subdirectory, or 0 if it does not exist."""
        return (
            len(self._files.listStatus(self._entry(name))) if self.exists(name) else 0
        )

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, skipping hidden ones as Spark does."""
        return (
            _visible_names(self._files.listStatus(self._entry(name)))
            if self.exists(name)
            else []
        )

    def names_starting(self, prefix: str) -> list[str]:
        """Like ``names``, but fetch only the entries whose path starts with ``prefix``."""
        return _visible_names(
            self._files.globStatus(self._path_class(self.pattern(prefix) + "*"))
        )

    def files(self, name: str) -> list[str]:
        """Recursively list the visible files under an entry, or just the entry if it is a file."""
        if not self.is_folder(name):
            return [name]
        return [
            file for entry in self.names(name) for file in self.files(f"{name}/{entry}")
        ]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._entry(name))

    def move(self, source: str, target: str) -> None:
        """Rename an entry. The target must not exist yet."""
        target_path = self._entry(target)
        if self._files.exists(target_path):
            raise FileExistsError(self.locate(target))
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._entry(source), target_path):
            raise OSError(
                f"could not move {self.locate(source)} to {self.locate(target)}"
            )

    def copy_in(self, local_file: str, name: str) -> None:
        """Copy a local file into this directory."""
        source_path = self._path_class(str(local_file))
        self._files.copyFromLocalFile(False, False, source_path, self._entry(name))

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON control file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{unique_name()}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._path_class(self.locate(name))

    def _leading_part(self) -> str:
        """Return a regex matching this directory as a path prefix, in any URI scheme notation."""
        depth = len([part for part in self.path.split("/") if part])
        return f"^(?:[^/]+/+){{{depth}}}"
