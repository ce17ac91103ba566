"""Warehouse jobs and reports that read a data directory and write to `target` or scratch space."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from crowdgauge import schemas
from crowdgauge.operators.dimensions import new_members
from crowdgauge.plans.events import DIMENSIONS, log_date_between, is_complete
from crowdgauge.plans.ingest.queries import DAY_COUNT, FIRST_DAY, LOAD_DATE_RANGES
from crowdgauge.plans.ingest.raw_zone import RawZone
from crowdgauge.plans.warehouse import catalogue, publish, reports, star
from crowdgauge.plans.warehouse.star import StarSchema, Warehouse
from crowdgauge.sources.drops import LineDrops
from crowdgauge.sources.scratch import scratch_path, store
from crowdgauge.sources.snapshots import SnapshotTable
from crowdgauge.sources.tables import read_table

LAST_DAY = "2024-03-28"


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_DAY,
    day_count: int = DAY_COUNT,
) -> DataFrame:
    """Build and write a star schema from daily file drops, and return its fact table."""
    source = LineDrops(spark, data_dir)
    raw_zone = RawZone(spark, scratch_path(spark, "raw"))
    return star.build_warehouse(
        source, raw_zone, _create_scratch_warehouse(spark), start, day_count
    ).fact.read()


def extend_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity log in three increments with stable keys, and return the fact table."""
    logs = read_table(spark, data_dir, "activity_logs")
    warehouse = _create_scratch_warehouse(spark)
    for first, last in LOAD_DATE_RANGES:
        warehouse.extend(logs, first, last)
    return warehouse.open().fact.read()


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the initial load, republish after a full rebuild, and describe the SQL tables."""
    logs = read_table(spark, data_dir, "activity_logs")
    catalogue_df = read_table(spark, data_dir, "content_metadata")
    warehouse = Warehouse(spark, target) if target else _create_scratch_warehouse(spark)
    database = database or f"warehouse_{uuid.uuid4().hex}"
    for first, last in (LOAD_DATE_RANGES[0], (dt.date.min, dt.date.max)):
        publish.rebuild_and_publish(
            warehouse, logs, catalogue_df, first, last, database
        )
    return publish.describe_published(spark, database)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log's action, device and region dimensions with surrogate keys."""
    star_schema = StarSchema(spark, scratch_path(spark, "dimensions"))
    star_schema.write_members(
        new_members(read_table(spark, data_dir, "activity_logs"), DIMENSIONS)
    )
    return star_schema.members()


def star_join(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Return a denormalised table of the facts in a date range with all their attributes."""
    catalogue_df = read_table(spark, data_dir, "content_metadata")
    return star.join_catalogue(_read_facts(spark, data_dir, first, last), catalogue_df)


def merge_content_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the current catalogue into the dimension, seeded from the latest snapshot if new."""
    path = target or scratch_path(spark, "dim_content")
    dimension = SnapshotTable(spark, path, schemas.CATALOGUE)
    if not dimension.version():
        snapshot = catalogue.latest_snapshot(
            read_table(spark, data_dir, "content_snapshots")
        )
        dimension.replace(catalogue.deduplicate_items(snapshot))
    return catalogue.merge_catalogue(
        dimension, read_table(spark, data_dir, "content_metadata")
    )


def content_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history: every version of every item with its validity dates."""
    versions = catalogue.content_history(
        read_table(spark, data_dir, "content_snapshots")
    )
    return store(versions, target or scratch_path(spark, "content_history"))


def catalogue_conflicts(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Find duplicate catalogue items and how much they inflate the reported play counts."""
    catalogue_df = read_table(spark, data_dir, "content_metadata")
    return catalogue.catalogue_conflicts(
        catalogue_df, _read_facts(spark, data_dir, first, last)
    )


def run_reports(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Load the activity log into a star schema and run all four reports against it."""
    logs = read_table(spark, data_dir, "activity_logs")
    catalogue_df = read_table(spark, data_dir, "content_metadata")
    star_schema = _create_scratch_warehouse(spark).rebuild(logs, catalogue_df)
    results = reports.run_reports(
        star_schema.tables(), first, last, scratch_path(spark, "reports")
    )
    return reports.union_reports(results)


def top_categories(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Report the ten content categories with the most plays."""
    catalogue_df = read_table(spark, data_dir, "content_metadata")
    return reports.top_categories(
        _read_facts(spark, data_dir, first, last), catalogue_df
    )


def session_spans(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Return the session length per session ID and week."""
    return reports.session_spans(_read_facts(spark, data_dir, first, last))


def weekly_session_length(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Report the mean session length of each week."""
    return reports.weekly_session_length(_read_facts(spark, data_dir, first, last))


def monthly_active_users(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_DAY,
    end_exclusive: str = LAST_DAY,
) -> DataFrame:
    """Report distinct users per month and region for `log_date` in [first, end_exclusive)."""
    return reports.monthly_active_users(
        _read_facts(spark, data_dir, first, end_exclusive, include_last=False)
    )


def peak_hours(
    spark: SparkSession, data_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY
) -> DataFrame:
    """Report the ten combinations of date, region and hour with the most plays."""
    return reports.peak_hours(_read_facts(spark, data_dir, first, last))


def _read_facts(
    spark: SparkSession,
    data_dir: str,
    first: str,
    last: str,
    *,
    include_last: bool = True,
) -> DataFrame:
    in_date_range = log_date_between(first, last, include_last=include_last)
    return read_table(spark, data_dir, "activity_logs").filter(
        is_complete() & in_date_range
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))
