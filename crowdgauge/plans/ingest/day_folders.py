"""Write daily folders of CSV files with headers, and query them through an external table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge import schemas
from crowdgauge.functions.dates import Day, consecutive_days
from crowdgauge.functions.parsing import read_text
from crowdgauge.sources import catalog, files
from crowdgauge.sources.csv_files import TIME_FORMAT, read_csv, write_csv
from crowdgauge.sources.drops import (
    LOG_CSV_OPTIONS,
    Delivery,
    LineDrops,
    day_folder,
    is_record,
)

UNDATED = "undated"

# Rebalancing splits a day by compressed size, which underestimates days with many identical rows.
_BUCKETS_PER_DAY = 4

# Log file header. Fields are mapped by position, so `timestamp` is read as event_timestamp.
HEADER = (
    "user_id",
    "content_id",
    "action",
    "timestamp",
    "device",
    "region",
    "session_id",
)


def split_by_day(events: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV partitioned by event date, then read back and summarize each day.

    Events without a timestamp go to the 'undated' partition, reported with a null date.
    """
    partition_value = F.coalesce(F.to_date("timestamp").cast("string"), F.lit(UNDATED))
    rows = (
        events.select(schemas.EVENT.names)
        .toDF(*HEADER)
        .withColumn("event_date", partition_value)
    )
    salted = rows.withColumn("lane", F.spark_partition_id() % _BUCKETS_PER_DAY)
    write_csv(
        salted.hint("rebalance", "event_date", "lane").drop("lane"), path, "event_date"
    )
    # Casting from string is several times faster than the CSV reader's timestamp pattern parser.
    read_schema = rows.withColumn("timestamp", F.col("timestamp").cast("string")).schema
    return (
        read_csv(events.sparkSession, path, read_schema)
        .withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("entries"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
        )
        .withColumn("event_date", F.nullif("event_date", F.lit(UNDATED)).cast("date"))
    )


def write_day_folders(
    drops: LineDrops, deliveries: Sequence[Delivery], root: str
) -> None:
    """Write delivered lines as CSV with headers to `root/yyyy-MM-dd`; `root` must not exist yet."""
    spark = drops.spark
    records = drops.lines(deliveries).filter(is_record())
    parsed = records.select("folder", F.split("line", ",").alias("fields"))
    fields = [
        read_text(F.get("fields", index)).alias(name)
        for index, name in enumerate(HEADER)
    ]
    writer = (
        parsed.select("folder", *fields)
        .write.partitionBy("folder")
        .options(**LOG_CSV_OPTIONS)
    )
    writer.csv(root, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for name in files.list_child_names(spark, root):
        if name.startswith("folder="):
            files.rename(
                spark, f"{root}/{name}", f"{root}/{name.removeprefix('folder=')}"
            )


@dataclass(frozen=True)
class ExternalLogTable:
    """An external table over the day folders in `root`. Only registered partitions are visible."""

    spark: SparkSession
    name: str
    root: str

    def __post_init__(self):
        catalog.require_valid_identifier(self.name)

    def attach(self, start: Day, day_count: int) -> DataFrame:
        """Create the table if needed, add a partition for each day with a folder, and return it."""
        partitions = [
            f"PARTITION (log_date = '{day}') {self._location(folder)}"
            for day in consecutive_days(start, day_count)
            if (folder := day_folder(self.spark, self.root, day))
        ]
        self._declare()
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        return self.spark.table(self.name)

    def undeclare(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _location(self, folder: str) -> str:
        return catalog.location_clause(self.spark, folder)

    def _declare(self) -> None:
        options = {**LOG_CSV_OPTIONS, "timestampNTZFormat": TIME_FORMAT}
        options_sql = ", ".join(
            f"{key} {catalog.sql_string_literal(value)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schemas.ACTIVITY_LOG.toDDL()}) USING csv "
            f"OPTIONS ({options_sql}) PARTITIONED BY (log_date) {self._location(self.root)}"
        )
