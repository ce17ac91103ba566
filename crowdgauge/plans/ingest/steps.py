"""Individual ingest steps, each run over a whole table so that its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions import dates
from crowdgauge.plans.ingest import audit, day_folders
from crowdgauge.sources.drops import FolderDropSource, LineDrops
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest catalogue delivery with its declared schema, without storing it."""
    return LineDrops(spark, data_dir).catalogue()


def partitioned_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily CSV folders as one table, deriving log_date from each file's path."""
    drops = LineDrops(spark, data_dir)
    root = scratch_path(spark, "drops")
    deliveries = drops.deliveries()
    day_folders.write_day_folders(drops, deliveries, root)
    return FolderDropSource(spark, root).events(deliveries)


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count folders and lines by date validation status."""
    folders = audit.validate_folder_dates(read_table(spark, data_dir, "log_lines"))
    return folders.groupBy("status").agg(
        F.count("*").alias("folders"), F.sum("line_count").alias("line_count")
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for every day in the log's date range, including days without events."""
    logs = read_table(spark, data_dir, "activity_logs")
    counts = logs.groupBy("log_date").agg(F.count("*").alias("events"))
    date_range = counts.agg(
        F.sequence(F.min("log_date"), F.max("log_date")).alias("days")
    )
    days = date_range.select(F.explode("days").alias("log_date"))
    spine = days.withColumn(
        "day_path", dates.day_path(F.col("log_date").cast("string"))
    )
    return spine.join(counts, "log_date", "left").fillna(0, ["events"])
