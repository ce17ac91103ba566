"""A keyed merge-on-read table that supports frequent upserts without a full rewrite each time."""

import re
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdgauge.sources import files
from crowdgauge.sources.snapshots import commit_version, committed_version
from crowdgauge.sources.tables import empty_table
from crowdgauge.streaming.job import StreamJob

_RUN_MARKER = re.compile(r"_run-(\d+)-(\d+)")


class _Run(NamedTuple):
    """A directory containing the merged rows of upsert versions `first` through `last`."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one Parquet directory per run of consecutive upserts.

    `merge` reduces rows of `schema` to one per key and must be commutative and associative, like a
    sum, a maximum or a latest-wins rule. Each upsert writes its own rows and also compacts the
    newest runs once there are at least `fan_in` of them and none exceeds half their total size. A
    row is therefore rewritten only when its run doubles, and small batches never rewrite a large
    base. Directories are reused, so their number grows logarithmically with the table size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def version(self) -> int:
        """Return the number of committed upserts."""
        return committed_version(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed upsert."""
        return self.merge(self._rows(self._runs())).select(self.schema.names)

    def upsert(self, changes: DataFrame) -> None:
        """Atomically merge `changes` into the table."""
        version, runs = self.version() + 1, self._runs()
        runs_to_compact = self._due_for_merging(runs)
        used_slots = {run.folder for run in runs}
        slots = (f"{self.path}/slot-{index}" for index in count())
        run_dir = next(slot for slot in slots if slot not in used_slots)
        merged = self.merge(
            changes.select(self.schema.names).unionByName(self._rows(runs_to_compact))
        )
        merged.select(self.schema.names).write.mode("overwrite").parquet(run_dir)
        first_version = runs_to_compact[0].first if runs_to_compact else version
        files.create(self.spark, f"{run_dir}/_run-{first_version}-{version}")
        commit_version(self.spark, self.path, version)

    def _runs(self) -> list[_Run]:
        """Return the runs that make up the committed version, oldest first."""
        last_version = self.version()
        runs_by_last_version = {}
        for slot in files.list_child_names(self.spark, self.path):
            run_dir = f"{self.path}/{slot}"
            for marker in files.glob_names(self.spark, run_dir, "_run-*"):
                run = _Run(*map(int, _RUN_MARKER.fullmatch(marker).groups()), run_dir)
                runs_by_last_version[run.last] = run
        runs = []
        while last_version:
            runs.insert(0, runs_by_last_version[last_version])
            last_version = runs[0].first - 1
        return runs

    def _due_for_merging(self, runs: list[_Run]) -> list[_Run]:
        sizes = [
            files.get_file_count_and_size(self.spark, run.folder)[1] for run in runs
        ]
        for start in range(len(runs) - self.fan_in + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                return runs[start:]
        return []

    def _rows(self, runs: list[_Run]) -> DataFrame:
        if not runs:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(run.folder for run in runs)
        )


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a table with the schema `COLUMNS`."""

    COLUMNS: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = StructType.fromDDL(self.COLUMNS)
        self._table = UpsertTable(spark, f"{path}/table", schema, self._merge)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    @staticmethod
    @abstractmethod
    def _merge(rows: DataFrame) -> DataFrame:
        """Merge existing and incoming rows into one row per key."""

    def _committed_batches(self) -> int:
        return self._table.version()

    def _commit(self, batch: DataFrame) -> None:
        self._table.upsert(batch)
