"""A versioned table that is overwritten atomically without affecting active readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import TillrollError
from tillroll.runtime.storage import Folder, unique_name
from tillroll.sources import catalog

_PUBLISHED = "_published"
_WITHDRAWN = "_withdrawn"


@dataclass(frozen=True)
class TableVersion:
    """A stored version of a table. Its files are immutable."""

    name: str
    rows: DataFrame


def _format_version_prefix(version_number: int) -> str:
    return f"{version_number:012d}-"


def _parse_version_number(version_name: str) -> int:
    return int(version_name.partition("-")[0])


class VersionedTable:
    """A table with one directory per version, where the highest published version is current.

    Publishing creates a single marker file, so a version becomes visible atomically and running
    queries keep reading the files they started with.
    """

    def __init__(self, spark: SparkSession, path: str, catalog_name: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.catalog_name = catalog_name

    def stage(self, rows: DataFrame, version_number: int | None = None) -> TableVersion:
        """Write an unpublished version. Its number defaults to the current version plus one."""
        if version_number is None:
            version_number = (
                max(
                    map(_parse_version_number, self.folder.names(_PUBLISHED)), default=0
                )
                + 1
            )
        name = _format_version_prefix(version_number) + unique_name()
        rows.write.parquet(self.folder.locate(name))
        return TableVersion(name, self._load(name, rows.schema))

    def publish(self, version: TableVersion) -> None:
        """Make a staged version current, both in storage and in the catalog."""
        schema = version.rows.schema
        self.folder.write_json(f"{_PUBLISHED}/{version.name}", schema.jsonValue())
        self._point_catalog(version.name, schema)

    def replace(self, rows: DataFrame, version_number: int | None = None) -> DataFrame:
        """Stage and publish ``rows``, and return a DataFrame over the written files."""
        version = self.stage(rows, version_number)
        self.publish(version)
        return version.rows

    def latest(self) -> TableVersion | None:
        """Return the current version, or None if no version is published."""
        return self._last_of(self.folder.names(_PUBLISHED))

    def numbered(self, version_number: int) -> TableVersion | None:
        """Return the published version with the given number, or None if there is none."""
        return self._last_of(
            self.folder.names_starting(
                f"{_PUBLISHED}/{_format_version_prefix(version_number)}"
            )
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        current = self.latest()
        if current is None:
            raise FileNotFoundError(f"{self.folder.path} has no published version")
        return current.rows

    def roll_back(self) -> None:
        """Unpublish the current version, making the previous one current again."""
        published = self.folder.names(_PUBLISHED)
        if len(published) < 2 or not self.folder.exists(published[-2]):
            raise TillrollError(
                f"{self.folder.path} has no earlier version to go back to"
            )
        self.folder.move(
            f"{_PUBLISHED}/{published[-1]}", f"{_WITHDRAWN}/{published[-1]}"
        )
        self.register()

    def leftovers(self, spare: int = 2) -> list[str]:
        """List all version directories except those of the latest ``spare`` published versions."""
        retained = self.folder.names(_PUBLISHED)[-spare:]
        return [
            name
            for name in self.folder.names()
            if name[0].isdigit() and name not in retained
        ]

    def register(self) -> None:
        """Register the current version, for a catalog that does not have it yet."""
        if current := self.latest():
            self._point_catalog(current.name, current.rows.schema)

    def _last_of(self, names: list[str]) -> TableVersion | None:
        if not names:
            return None
        schema = StructType.fromJson(self.folder.read_json(f"{_PUBLISHED}/{names[-1]}"))
        return TableVersion(names[-1], self._load(names[-1], schema))

    def _point_catalog(self, name: str, schema: StructType) -> None:
        if self.catalog_name:
            catalog.set_table_location(
                self.spark, self.catalog_name, self.folder.locate(name), schema
            )

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder.pattern(name))
