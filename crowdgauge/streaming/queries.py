"""Entry points that replay an input table through a streaming job into scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.plans.events import DIMENSIONS
from crowdgauge.schemas import EVENT
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table
from crowdgauge.streaming.engagement import (
    ActiveUsers,
    CategoryRanking,
    HourlyPlays,
    Sessions,
)
from crowdgauge.streaming.ingest import LogIngest
from crowdgauge.streaming.job import StreamJob
from crowdgauge.streaming.posts import LatestPosts
from crowdgauge.streaming.replay import batch_by_date, batch_by_hash, replay


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files incrementally, keeping the highest-numbered delivery for each day."""
    lines = read_table(spark, data_dir, "log_lines")
    batch_id_col = batch_by_hash("folder", "delivery", "file_name")
    return replay(lines, batch_id_col, LogIngest(spark, scratch_path(spark, "raw")))


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated plays per hour and region, accepting events up to a week late."""
    job = HourlyPlays(spark, scratch_path(spark, "hourly_plays"))
    return _replay_logs(job, data_dir, *EVENT.names)


def stream_category_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of content categories by play count."""
    catalogue = read_table(spark, data_dir, "content_metadata")
    job = CategoryRanking(spark, scratch_path(spark, "category_plays"), catalogue)
    return _replay_logs(job, data_dir, "content_id", *DIMENSIONS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain session aggregates, updating them as late events arrive."""
    job = Sessions(spark, scratch_path(spark, "sessions"))
    return _replay_logs(job, data_dir, "session_id", "event_timestamp", "action")


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact monthly active user counts per region."""
    job = ActiveUsers(spark, scratch_path(spark, "active_users"))
    return _replay_logs(job, data_dir, "user_id", "event_timestamp", *DIMENSIONS)


def stream_post_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert repeated fetches of forum posts, keeping the latest record for each post."""
    fetches = read_table(spark, data_dir, "forum_posts")
    job = LatestPosts(spark, scratch_path(spark, "latest_posts"))
    return replay(fetches, batch_by_date(fetches, "fetched_at"), job)


def _replay_logs(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    logs = read_table(job.spark, data_dir, "activity_logs").select(*columns, "log_date")
    return replay(logs, batch_by_date(logs, "log_date"), job)
