"""Sources for the daily CSV drops of player events and the content catalogue.

Drops arrive either as files in date folders (`FolderDropSource`) or as tables with one row per raw
line (`LineDrops`). Both produce the same typed rows: fields map by position, extra fields
are ignored, whitespace is preserved, and missing, empty or malformed fields become null.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crowdgauge import schemas
from crowdgauge.functions.dates import date_status
from crowdgauge.functions.parsing import read_as
from crowdgauge.sources import files
from crowdgauge.sources.csv_files import QUOTE_OPTIONS
from crowdgauge.sources.daily import can_skip_shuffle
from crowdgauge.sources.tables import empty_table, read_table

# Players do not quote fields, so every comma is a delimiter and quotes are literal characters.
LOG_CSV_OPTIONS = {"header": "true", "quote": ""}

_VISIBLE_CSV_GLOB = "[^_.]*.csv"
_DAY_FOLDER_PATTERN = r"\d{4}[-/]\d\d[-/]\d\d"


class MissingDelivery(FileNotFoundError):
    """Raised when a required drop has not been delivered."""


class Delivery(NamedTuple):
    """Metadata for a day's current delivery. A higher `number` supersedes a lower one.

    For line tables, `pieces` counts the scan tasks that read its lines and `tasks` spans their IDs.
    """

    day: str
    number: int
    files: int
    pieces: int = 0
    tasks: range = range(0)


class Drops(Protocol):
    """Input source interface for the ingest jobs."""

    def deliveries(self, days: Sequence[str]) -> list[Delivery]:
        """Return the latest delivery for each of `days`, skipping days without one."""

    def events(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the deliveries' events, clustered by day, with the delivery date as log_date."""

    def catalogue(self) -> DataFrame:
        """Return the latest catalogue, or raise MissingDelivery."""


def is_record() -> Column:
    """Return a predicate that excludes headers and empty lines from a line table."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def matches_deliveries(numbers: Mapping[str, int]) -> Column:
    """Return a predicate matching log lines to the given (day, delivery number) pairs."""
    keys = [f"{day}/{number}" for day, number in numbers.items()]
    # The separate folder predicate is the part that can be pushed down to the scan.
    return F.col("folder").isin(list(numbers)) & F.concat_ws(
        "/", "folder", "delivery"
    ).isin(keys)


def _cast_fields(
    get_field: Callable[[int], Column], schema: StructType
) -> list[Column]:
    return [
        read_as(get_field(index), field.dataType.simpleString()).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _text_schema(num_fields: int) -> StructType:
    return StructType(
        [StructField(f"_c{index}", StringType()) for index in range(num_fields)]
    )


def _text_field(index: int) -> Column:
    return F.col(f"_c{index}")


def parse_quoted_fields(line: Column | str, num_fields: int) -> Column:
    """Parse a quoted CSV line into a struct of `num_fields` strings named _c0, _c1 and so on."""
    return F.from_csv(line, _text_schema(num_fields).simpleString(), QUOTE_OPTIONS)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into typed events. All folder names are expected to be valid dates."""
    fields_df = lines.filter(is_record()).select(
        F.split("line", ",").alias("fields"), "folder"
    )
    return fields_df.select(
        *_cast_fields(lambda index: F.get("fields", index), schemas.EVENT),
        F.col("folder").try_cast("date").alias("log_date"),
    )


@dataclass(frozen=True)
class LineDrops:
    """A drop source backed by the log_lines and content_lines tables in `data_dir`.

    A day's logs or the catalogue may be delivered more than once. Tables are opened lazily.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def log_lines(self) -> DataFrame:
        """The raw lines of all delivered log files."""
        return read_table(self.spark, self.data_dir, "log_lines")

    @cached_property
    def content_lines(self) -> DataFrame:
        """The raw lines of all delivered catalogue files."""
        return read_table(self.spark, self.data_dir, "content_lines", spread=True)

    def deliveries(self, days: Sequence[str] | None = None) -> list[Delivery]:
        """Return the latest delivery for each of `days`, defaulting to all valid date folders.

        The result has at most one entry per calendar day.
        """
        folder = F.col("folder")
        day_filter = (
            date_status(folder) == "ok" if days is None else folder.isin(list(days))
        )
        agg_exprs = (
            *map(F.count_distinct, ["file_name", "task"]),
            F.min("task"),
            F.max("task"),
        )
        latest_df = (
            self.log_lines.filter(day_filter)
            .select(
                "folder", "delivery", "file_name", F.spark_partition_id().alias("task")
            )
            .distinct()
            .groupBy("folder", "delivery")
            .agg(F.struct("delivery", *agg_exprs).alias("found"))
            .groupBy("folder")
            .agg(F.max("found"))
        )
        return [
            Delivery(day, number, file_count, task_count, range(min_task, max_task + 1))
            for day, (number, file_count, task_count, min_task, max_task) in sorted(
                latest_df.collect()
            )
        ]

    def lines(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the deliveries' raw lines, including headers, clustered by day."""
        numbers = {delivery.day: delivery.number for delivery in deliveries}
        lines = self.log_lines.filter(matches_deliveries(numbers))
        pair_count = sum(delivery.pieces for delivery in deliveries)
        start = min((delivery.tasks.start for delivery in deliveries), default=0)
        stop = max((delivery.tasks.stop for delivery in deliveries), default=0)
        if can_skip_shuffle(
            self.spark, pair_count, min(pair_count, stop - start), len(deliveries)
        ):
            return lines
        return lines.hint("rebalance", "folder")

    def events(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the deliveries' events, with the delivery date as log_date."""
        return parse_event_lines(self.lines(deliveries))

    def catalogue(self) -> DataFrame:
        """Parse the latest catalogue delivery, or raise MissingDelivery."""
        latest_delivery = self.content_lines.agg(F.max("delivery")).first()[0]
        if latest_delivery is None:
            raise MissingDelivery("no catalogue has been delivered")
        lines = self.content_lines.filter(
            (F.col("delivery") == latest_delivery) & is_record()
        )
        fields_df = lines.select(
            parse_quoted_fields("line", len(schemas.CATALOGUE)).alias("fields")
        )
        return fields_df.select(
            _cast_fields(lambda index: F.col(f"fields._c{index}"), schemas.CATALOGUE)
        )


def day_folder(spark: SparkSession, root: str, day: str) -> str | None:
    """Return the folder for `day` under `root`: yyyy-MM-dd, else archived yyyy/MM/dd, else None."""
    candidates = (f"{root}/{day}", f"{root}/{day.replace('-', '/')}")
    return next((folder for folder in candidates if files.exists(spark, folder)), None)


@dataclass(frozen=True)
class FolderDropSource:
    """A file-based drop source with events in each `day_folder` and the catalogue in `root/*.csv`.

    Only files directly in a date folder are read, so nested copies do not produce duplicates.
    Whole folders are passed to Spark to avoid per-file handling in Python.
    """

    spark: SparkSession
    root: str

    def deliveries(self, days: Sequence[str]) -> list[Delivery]:
        """Return a delivery for each day with a CSV file. Redeliveries overwrite files in place."""
        candidates = (
            Delivery(day, 1, self._file_count(self._folder(day))) for day in days
        )
        return [delivery for delivery in candidates if delivery.files]

    def events(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the deliveries' events, deriving log_date from each file's folder."""
        folders = [
            folder for delivery in deliveries if (folder := self._folder(delivery.day))
        ]
        if not folders:
            return empty_table(self.spark, schemas.ACTIVITY_LOG)
        raw_df = self._read_days(folders)
        path = F.col("_metadata.file_path")
        folder = F.left(
            path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1
        )
        day = F.translate(F.right(folder, F.lit(len("yyyy-MM-dd"))), "/", "-").try_cast(
            "date"
        )
        return raw_df.select(
            *_cast_fields(_text_field, schemas.EVENT), day.alias("log_date")
        )

    def catalogue(self) -> DataFrame:
        """Read the catalogue files, or raise MissingDelivery."""
        if not any(files.glob_names(self.spark, self.root, _VISIBLE_CSV_GLOB)):
            raise MissingDelivery(f"no catalogue file in {self.root}")
        reader = self.spark.read.schema(_text_schema(len(schemas.CATALOGUE))).options(
            **QUOTE_OPTIONS
        )
        raw_df = reader.csv(
            f"{files.escape_glob(self.root)}/{_VISIBLE_CSV_GLOB}", header=True
        )
        return raw_df.select(_cast_fields(_text_field, schemas.CATALOGUE))

    def _folder(self, day: str) -> str | None:
        return day_folder(self.spark, self.root, day)

    def _file_count(self, folder: str | None) -> int:
        return files.count_files(self.spark, folder, _VISIBLE_CSV_GLOB) if folder else 0

    def _read_days(self, folders: list[str]) -> DataFrame:
        """Read date folders as string columns, pruning nested files by path without opening them.

        Recursive file lookup is enabled only to disable partition discovery on subfolders.
        """
        reader = self.spark.read.schema(_text_schema(len(schemas.EVENT))).options(
            **LOG_CSV_OPTIONS
        )
        reader = reader.options(
            pathGlobFilter=_VISIBLE_CSV_GLOB, recursiveFileLookup=True
        )
        root_depth = len(re.findall("[^/]+", files.qualify_path(self.spark, self.root)))
        day_file_pattern = rf"^(?:[^/]+/+){{{root_depth}}}{_DAY_FOLDER_PATTERN}/[^/]+$"
        raw_df = reader.csv([files.escape_glob(folder) for folder in folders])
        return raw_df.filter(F.col("_metadata.file_path").rlike(day_file_pattern))
