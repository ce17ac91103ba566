"""Individual steps of the warehouse load and its reports, each run on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge import schemas
from crowdgauge.functions import dates
from crowdgauge.operators import dimensions, ranking
from crowdgauge.plans.events import DIMENSIONS, PLAY, log_date_between, is_complete
from crowdgauge.plans.warehouse import reports, star
from crowdgauge.plans.warehouse.queries import FIRST_DAY, LAST_DAY
from crowdgauge.sources.appends import AppendTable
from crowdgauge.sources.daily import DailyTable
from crowdgauge.sources.scratch import materialize, scratch_path
from crowdgauge.sources.tables import read_table


def project_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the content dimension columns from the catalogue, without deduplicating."""
    return read_table(spark, data_dir, "content_metadata").select(
        schemas.CATALOGUE.names
    )


def parquet_table_sink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the content dimension to a Parquet table, creating it if needed, and read it back."""
    table = AppendTable(
        spark, target or scratch_path(spark, "dim_content"), schemas.CATALOGUE
    )
    table.append(project_content(spark, data_dir), max(table.loads(), default=0) + 1)
    return table.read().select(schemas.CATALOGUE.names)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct actions, devices and regions in the activity log."""
    return dimensions.distinct_values(_logs(spark, data_dir), DIMENSIONS)


def build_dimension(
    spark: SparkSession, data_dir: str, name: str = "device"
) -> DataFrame:
    """Assign surrogate keys from 1 to a log column's values, in code point order, nulls first."""
    return dimensions.dimension_table(
        dimensions.new_members(_logs(spark, data_dir), [name]), name
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each event's action, device and region with surrogate keys."""
    logs = _logs(spark, data_dir)
    members = materialize(dimensions.new_members(logs, DIMENSIONS))
    dimension_dfs = {
        name: dimensions.dimension_table(members, name) for name in DIMENSIONS
    }
    return star.assign_dimension_keys(logs, dimension_dfs)


def dynamic_partition_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by log_date and read it back."""
    fact_table = DailyTable(spark, scratch_path(spark, "fact_logs"), schemas.FACT)
    fact_table.replace_all(build_fact(spark, data_dir))
    return fact_table.read()


def filter_action(spark: SparkSession, data_dir: str, action: str = PLAY) -> DataFrame:
    """Filter events by action. The match is case- and whitespace-sensitive."""
    return _logs(spark, data_dir).filter(F.col("action") == action)


def filter_dates_closed(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Filter events to `first_day <= log_date <= last_day`."""
    return _logs(spark, data_dir).filter(log_date_between(first_day, last_day))


def filter_dates_half_open(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    end_day: str = LAST_DAY,
) -> DataFrame:
    """Filter events to `first_day <= log_date < end_day`."""
    return _logs(spark, data_dir).filter(
        log_date_between(first_day, end_day, include_last=False)
    )


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event date in the player's local time."""
    return _read_logs_with_columns(
        spark, data_dir, event_date=F.to_date("event_timestamp")
    )


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start date (Monday) of the event's week."""
    return _read_logs_with_columns(
        spark, data_dir, week_start=dates.week_start("event_timestamp")
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event month, formatted as yyyy-MM."""
    return _read_logs_with_columns(
        spark, data_dir, month=dates.month_label("event_timestamp")
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event's hour of day (0-23)."""
    return _read_logs_with_columns(spark, data_dir, hour=F.hour("event_timestamp"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event timestamp as whole seconds since the Unix epoch."""
    return _read_logs_with_columns(
        spark, data_dir, seconds=dates.epoch_seconds(F.col("event_timestamp"))
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by date, region and hour."""
    return reports.hourly_plays(_read_facts(spark, data_dir))


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by month and region."""
    return reports.monthly_audiences(_read_facts(spark, data_dir))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all (date, region, hour) groups by play count, descending."""
    return reports.peak_hours(_read_facts(spark, data_dir), limit=None).orderBy(
        "position"
    )


def top_k(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the longest session spans, breaking ties by ascending session_id and week_start."""
    order_by = [F.desc("session_length_seconds"), "session_id", "week_start"]
    return ranking.top_k(
        reports.session_spans(_read_facts(spark, data_dir)), order_by, limit
    )


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_logs")


def _read_logs_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return _logs(spark, data_dir).withColumns(columns)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logs(spark, data_dir).filter(is_complete())
