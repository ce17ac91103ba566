"""A Parquet table partitioned by log_date, with partition-level overwrites."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge.sources import files
from crowdgauge.sources.tables import empty_table

_PARTITION_PREFIX = "log_date="
_PENDING_DAY, _RECORDED = "_pending-", "_recorded"


def is_clustered_by_day(df: DataFrame, day_col: str = "log_date") -> bool:
    """Return whether a stored table can be written partitioned by day without a shuffle.

    This holds if each scan task reads few days, as in an append-only log, and there are enough
    tasks to keep the cores busy. The check scans only `day_col`.
    """
    pairs = df.select(F.spark_partition_id().alias("task"), day_col).distinct()
    counts = pairs.agg(
        F.count("*"), F.count_distinct("task"), F.count_distinct(day_col)
    ).first()
    return can_skip_shuffle(df.sparkSession, *counts)


def can_skip_shuffle(spark: SparkSession, pairs: int, tasks: int, days: int) -> bool:
    """Apply the `is_clustered_by_day` heuristic. `pairs` counts the distinct (task, day) pairs."""
    return tasks >= 0.75 * spark.sparkContext.defaultParallelism and pairs <= 2 * (
        tasks + days
    )


@dataclass(frozen=True)
class DailyTable:
    """A table at `path` with one `log_date=yyyy-MM-dd` partition per day.

    Writes rebalance by day, which coalesces small partitions into few files and splits skewed ones
    across tasks. Set `clustered` to skip that shuffle when the input comes from another daily table
    or satisfies `is_clustered_by_day`. `max_file_rows` caps the rows per output file.
    """

    spark: SparkSession
    path: str
    schema: StructType
    max_file_rows: int | None = None

    def day_folder(self, day: str) -> str:
        """Return the partition path for `day`."""
        return f"{self.path}/{_PARTITION_PREFIX}{day}"

    def stored_days(self) -> list[str]:
        """Return the dates of the existing partitions in ascending order."""
        names = files.list_child_names(self.spark, self.path)
        return [
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read with the declared schema. `days` restricts file listing to those partitions."""
        selected_days = [
            day for day in self.stored_days() if days is None or day in days
        ]
        if not selected_days:
            return empty_table(self.spark, self.schema)
        paths = (
            [self.path]
            if days is None
            else [self.day_folder(day) for day in selected_days]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace_all(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the entire table."""
        files.require_replaceable(self.spark, self.path)
        self._writer(df, "static", clustered).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append `df` without a shuffle. Each task writes one file per day in its input."""
        self._writer(df, "static", clustered=True).mode("append").parquet(self.path)

    def replace_days(
        self, df: DataFrame, days: Collection[str], *, clustered: bool = False
    ) -> None:
        """Overwrite the partitions listed in `days` or present in `df`, preserving all others.

        A day with no rows gets an empty partition, to distinguish it from a day never delivered.
        """
        paths = [self.day_folder(day) for day in days]
        previous_files = [self._any_file(path) for path in paths]
        self._writer(df, "dynamic", clustered).parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows. New files always get new names,
        # so an unchanged file name identifies a skipped partition.
        for path, previous_file in zip(paths, previous_files):
            if self._any_file(path) == previous_file:
                empty_df = empty_table(self.spark, self.schema).drop("log_date")
                empty_df.write.mode("overwrite").parquet(path)

    def _any_file(self, folder: str) -> str | None:
        return next(files.glob_names(self.spark, folder, "[^_.]*"), None)

    def _writer(
        self, df: DataFrame, overwrite_mode: str, clustered: bool
    ) -> DataFrameWriter:
        df = df.select([df[field.name].cast(field.dataType) for field in self.schema])
        if not clustered:
            df = df.hint("rebalance", "log_date")
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        if self.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.max_file_rows)
        return writer.partitionBy("log_date")


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal for rewriting a daily table's partitions from their own data.

    Spark deletes a partition before moving the new files in, so a failure in between would lose
    the only copy of the data. New rows are therefore staged here and retained until the overwrite
    succeeds. Every writer must call `finish` before writing to the table.
    """

    table: DailyTable
    path: str

    def record(self, df: DataFrame, days: Collection[str]) -> None:
        """Stage the new contents of `days` without a shuffle. The table is not modified yet."""
        self._write(df)
        for marker in (*(_PENDING_DAY + day for day in days), _RECORDED):
            files.create(self.table.spark, f"{self.path}/{marker}")

    def finish(
        self,
        apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_file_rows: int | None = None,
    ) -> None:
        """Apply any pending partition overwrites and clear the journal."""
        names = files.list_child_names(self.table.spark, self.path)
        if _RECORDED in names:
            days = [
                name[len(_PENDING_DAY) :]
                for name in names
                if name.startswith(_PENDING_DAY)
            ]
            staged_df = apply_layout(replace(self.table, path=self.path).read())
            target = replace(self.table, max_file_rows=max_file_rows)
            target.replace_days(staged_df, days, clustered=True)
            # Clearing the journal is not atomic, so first mark it applied with a single rename.
            files.rename(
                self.table.spark, f"{self.path}/{_RECORDED}", f"{self.path}/_applied"
            )
        if any(name.startswith((_PARTITION_PREFIX, _PENDING_DAY)) for name in names):
            self._write(empty_table(self.table.spark, self.table.schema))

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("log_date").parquet(self.path)
