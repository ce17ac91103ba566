"""Entry points that run the engagement analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.plans.engagement import audience, content, sessions
from crowdgauge.sources.scratch import scratch_path, store
from crowdgauge.sources.tables import read_table


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak listening hour per day and region."""
    return audience.daily_peak_hour(_logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, and stickiness."""
    return audience.rolling_active_users(_logs(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return audience.weekly_retention(_logs(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute events, plays, users and sessions by month, region and device, with subtotals."""
    return audience.engagement_cube(_logs(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per user."""
    return audience.user_summary(
        _logs(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions, so that audiences can be counted by household."""
    return audience.find_linked_accounts(_logs(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and monthly active users."""
    sketches = audience.build_daily_user_sketches(_logs(spark, data_dir))
    stored_sketches = store(sketches, target or scratch_path(spark, "sketches"))
    return audience.estimate_active_users(stored_sketches)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session concurrency per day and region for capacity planning."""
    return sessions.concurrent_sessions(_logs(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout, regardless of client session IDs."""
    return sessions.gap_sessions(_logs(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies and mean time gaps between consecutive actions."""
    return sessions.action_transitions(_logs(spark, data_dir))


def listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listening time and completion rate per item."""
    return sessions.listening_time(
        _logs(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly p50, p90 and p99 session lengths to show skew that the mean hides."""
    return sessions.session_percentiles(_logs(spark, data_dir))


def content_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, pauses, skips, forwards and distinct listeners per item."""
    return content.content_engagement(
        _logs(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 artists per week and region."""
    return content.weekly_artist_chart(
        _logs(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def trending_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's top 20 items by week-over-week listener gain."""
    return content.trending_content(_logs(spark, data_dir))


def category_plays_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays by each item's category as of the play date."""
    snapshots = read_table(spark, data_dir, "content_snapshots")
    return content.category_plays_as_of(_logs(spark, data_dir), snapshots)


def co_played_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five most similar items by session co-occurrence."""
    return content.find_co_played_content(_logs(spark, data_dir))


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over the play transition graph."""
    return content.compute_content_pagerank(_logs(spark, data_dir))


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_logs")


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_metadata")
