"""Atomic overwrites of data stored in plain directories.

A snapshot has two slots and a marker file that records the committed version. A writer writes to
the inactive slot and then advances the marker, so a failure at any point leaves either the old or
the new data, never a mix. Readers of version N remain valid until version N + 2 is written.
Concurrent writers are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdgauge.sources import files
from crowdgauge.sources.tables import empty_table

_COMMIT_MARKER_PREFIX = "_version-"


def committed_version(spark: SparkSession, folder: str) -> int:
    """Return the latest committed version in `folder`, or 0 if there are no commits."""
    markers = [
        name
        for name in files.list_child_names(spark, folder)
        if name.startswith(_COMMIT_MARKER_PREFIX)
    ]
    return max(
        (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in markers), default=0
    )


def commit_version(spark: SparkSession, folder: str, version: int) -> None:
    """Advance the commit marker by one version. Fails if another writer already advanced it."""
    marker = f"{folder}/{_COMMIT_MARKER_PREFIX}{version}"
    if version == 1:
        files.create(spark, marker)
    else:
        files.rename(spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{version - 1}", marker)


@dataclass(frozen=True)
class Snapshot:
    """A directory of tables that are replaced in a single atomic commit."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first commit."""
        return committed_version(self.spark, self.path)

    def current(self) -> str:
        """Return the directory containing the latest committed version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self._slot(version)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the inactive slot's path to overwrite, and commit it if the block succeeds."""
        version = self.version() + 1
        yield self._slot(version)
        commit_version(self.spark, self.path, version)

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"


@dataclass(frozen=True)
class SnapshotTable(Snapshot):
    """A single Parquet table that is overwritten atomically."""

    schema: StructType

    def read(self) -> DataFrame:
        """Read the committed rows with the declared schema; empty before the first commit."""
        if not self.version():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.current())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the current version."""
        with self.replacement() as slot_dir:
            typed_df = rows.select(
                [rows[field.name].cast(field.dataType) for field in self.schema]
            )
            typed_df.write.mode("overwrite").parquet(slot_dir)
