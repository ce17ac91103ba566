"""Ingest jobs that run on a data directory and write to `target`, or to scratch by default."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.plans.events import DIMENSIONS, log_date_between
from crowdgauge.plans.ingest import audit, day_folders, event_table, raw_zone, upkeep
from crowdgauge.plans.ingest.raw_zone import RawZone
from crowdgauge.sources.daily import DailyTable, is_clustered_by_day
from crowdgauge.sources.drops import LineDrops
from crowdgauge.sources.scratch import materialize, scratch_path, store
from crowdgauge.sources.tables import read_table

# Default date range for loading and reporting: four weeks of deliveries.
FIRST_DAY = "2024-03-01"
DAY_COUNT = 28
# The first and last delivery day of each incremental load.
LOAD_DATE_RANGES = (
    (dt.date.min, "2024-03-14"),
    ("2024-03-15", "2024-03-28"),
    ("2024-03-29", dt.date.max),
)


def ingest_day(spark: SparkSession, data_dir: str, day: str = FIRST_DAY) -> DataFrame:
    """Ingest one day's logs and the catalogue into a raw zone, and return the day's typed rows."""
    return raw_zone.ingest_day(
        LineDrops(spark, data_dir), _create_scratch_zone(spark), day
    )


def ingest_range(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_DAY,
    day_count: int = DAY_COUNT,
) -> DataFrame:
    """Backfill a date range into a raw zone and report each day's load status."""
    drops = LineDrops(spark, data_dir)
    return raw_zone.ingest_range(drops, _create_scratch_zone(spark), start, day_count)


def ingest_content_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalogue snapshot with the latest delivery and read it back."""
    return raw_zone.ingest_catalogue(
        LineDrops(spark, data_dir), _create_scratch_zone(spark)
    )


def replace_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the redelivered days in a raw zone preloaded with the activity log."""
    zone = _create_zone_with_logs(spark, data_dir)
    return raw_zone.replace_corrected_days(LineDrops(spark, data_dir), zone)


def append_event_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the activity log to the event table in three loads and report growth by event date."""
    logs = read_table(spark, data_dir, "activity_logs")
    path = target or scratch_path(spark, "events")
    for load_no, date_range in enumerate(LOAD_DATE_RANGES, 1):
        event_table.append_load(
            path, logs.filter(log_date_between(*date_range)), load_no
        )
    return event_table.summarize_growth(event_table.event_table(spark, path))


def erase_dormant_users(
    spark: SparkSession, data_dir: str, cut_off: str = "2024-03-15"
) -> DataFrame:
    """Load the activity log into a raw zone and delete users last seen before `cut_off`."""
    return upkeep.erase_dormant_users(_create_zone_with_logs(spark, data_dir), cut_off)


def compact_raw_zone(
    spark: SparkSession, data_dir: str, max_rows: int = 1_000_000
) -> DataFrame:
    """Write the activity log as hourly files, then compact each day into the fewest files."""
    zone = _create_scratch_zone(spark)
    raw_zone.append_hourly(zone, read_table(spark, data_dir, "activity_logs"))
    return upkeep.compact(zone, max_rows)


def split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the activity log into one CSV folder per event date and count the rows in each."""
    logs = read_table(spark, data_dir, "activity_logs")
    return day_folders.split_by_day(logs, scratch_path(spark, "days"))


def attach_partitions(
    spark: SparkSession, data_dir: str, start: str = "2024-02-28", day_count: int = 14
) -> DataFrame:
    """Count events per day and action over the registered partitions of an external table."""
    drops = LineDrops(spark, data_dir)
    root = scratch_path(spark, "drops")
    day_folders.write_day_folders(drops, drops.deliveries(), root)
    table = day_folders.ExternalLogTable(spark, f"logs_{uuid.uuid4().hex}", root)
    try:
        logs = table.attach(start, day_count)
        return materialize(
            logs.groupBy("log_date", "action").agg(F.count("*").alias("events"))
        )
    finally:
        table.undeclare()


def validate_folder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every drop folder name is a valid date."""
    return audit.validate_folder_dates(read_table(spark, data_dir, "log_lines"))


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the log lines that would lose values or be dropped, each with its reason."""
    lines = read_table(spark, data_dir, "log_lines", spread=True)
    return store(
        audit.find_invalid_lines(lines), target or scratch_path(spark, "quarantine")
    )


def dedupe_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the activity log and write it partitioned by day."""
    events = audit.distinct_events(read_table(spark, data_dir, "activity_logs"))
    table = DailyTable(
        spark, target or scratch_path(spark, "deduplicated"), events.schema
    )
    table.replace_all(events)
    return table.read()


def reconcile_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts: loaded, dropped, duplicate, mistimed or not in the catalogue."""
    return audit.reconcile_daily_load(
        read_table(spark, data_dir, "activity_logs"),
        read_table(spark, data_dir, "content_metadata"),
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag in days per device, with the cumulative share of events delivered."""
    return audit.delivery_lag(read_table(spark, data_dir, "activity_logs"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of more frequent action, device and region values."""
    return audit.spelling_variants(
        read_table(spark, data_dir, "activity_logs"), DIMENSIONS
    )


def _create_scratch_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, scratch_path(spark, "raw"))


def _create_zone_with_logs(spark: SparkSession, data_dir: str) -> RawZone:
    zone = _create_scratch_zone(spark)
    logs = read_table(spark, data_dir, "activity_logs")
    zone.logs.replace_all(logs, clustered=is_clustered_by_day(logs))
    return zone
