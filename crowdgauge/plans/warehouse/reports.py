"""The four engagement reports.

Each takes facts: events that have an action, a device and a region, already filtered by delivery
date (`log_date`). Weeks, months and hours are derived from event time, so late-arriving events can
fall in periods outside that range. Every ranking breaks ties by its key columns.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import (
    Day,
    month_label,
    month_start,
    seconds_between,
    week_start,
)
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.ranking import number_rows, top_k
from crowdgauge.operators.reshape import union_tables
from crowdgauge.plans.events import PLAY, log_date_between, is_play
from crowdgauge.session import run_concurrently
from crowdgauge.sources.scratch import store


def count_category_listings(catalogue: DataFrame) -> DataFrame:
    """Count catalogue rows per content ID and category."""
    return catalogue.groupBy("content_id", "category").agg(
        F.count("*").alias("listings")
    )


def category_plays(facts: DataFrame, listing_counts: DataFrame) -> DataFrame:
    """Count plays per category, given the output of `count_category_listings`.

    Plays of a duplicated item count once per listing. Both sides are aggregated per item before
    the join, so popular items do not cause skew.
    """
    play_counts = (
        facts.filter(is_play()).groupBy("content_id").agg(F.count("*").alias("plays"))
    )
    return (
        play_counts.join(listing_counts, "content_id")
        .groupBy("category")
        .agg(F.sum(F.col("plays") * F.col("listings")).alias("play_count"))
    )


def top_categories(
    facts: DataFrame, catalogue: DataFrame, limit: int | None = 10
) -> DataFrame:
    """Report the content categories with the most plays."""
    counts = category_plays(facts, count_category_listings(catalogue))
    return top_k(counts, [F.desc("play_count"), "category"], limit)


def session_spans(facts: DataFrame) -> DataFrame:
    """Compute the seconds between the first and last event per session ID and week.

    A session that crosses into Monday is split between the two weeks. A single event has length 0.
    """
    session_length = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    return facts.groupBy(
        "session_id", week_start("event_timestamp").alias("week_start")
    ).agg(F.count("*").alias("events"), session_length.alias("session_length_seconds"))


def weekly_session_length(facts: DataFrame) -> DataFrame:
    """Report the mean session length of each week, oldest week first."""
    avg_length = F.avg("session_length_seconds").alias("avg_session_length_seconds")
    weekly_averages = session_spans(facts).groupBy("week_start").agg(avg_length)
    # An unpartitioned window is safe here because there is only one row per calendar week.
    return weekly_averages.withColumn(
        "position", F.row_number().over(Window.orderBy("week_start"))
    )


def monthly_audiences(facts: DataFrame) -> DataFrame:
    """Count distinct users per month and region; a user counts in every region they appear in."""
    return (
        facts.groupBy(month_start("event_timestamp").alias("month"), "region")
        .agg(F.count_distinct("user_id").alias("active_users"))
        .withColumn("month", month_label("month"))
    )


def monthly_active_users(facts: DataFrame) -> DataFrame:
    """Report active users per month and region, ranked by month, then by descending user count."""
    return _rank_audiences(monthly_audiences(facts))


def _rank_audiences(user_counts: DataFrame) -> DataFrame:
    return number_rows(user_counts, ["month", F.desc("active_users"), "region"])


def hourly_plays(facts: DataFrame) -> DataFrame:
    """Count plays per date, region and hour of the day."""
    group_keys = (
        F.to_date("event_timestamp").alias("play_date"),
        "region",
        F.hour("event_timestamp").alias("peak_hour"),
    )
    return (
        facts.filter(is_play())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("play_count"))
    )


def peak_hours(facts: DataFrame, limit: int | None = 10) -> DataFrame:
    """Report the combinations of date, region and hour with the most plays overall."""
    return _rank_hours(hourly_plays(facts), limit)


def _rank_hours(hourly_counts: DataFrame, limit: int | None = 10) -> DataFrame:
    return top_k(
        hourly_counts, [F.desc("play_count"), "play_date", "region", "peak_hour"], limit
    )


def run_reports(
    tables: Mapping[str, DataFrame], first: Day, last: Day, path: str
) -> dict[str, DataFrame]:
    """Run all four reports on the star schema `tables`, keyed by name, and write each under `path`.

    `last` is exclusive for monthly active users and inclusive for the other reports. Facts are
    filtered and aggregated by their keys, and only the aggregates are joined to the dimensions.
    If any report fails, the run fails.
    """
    facts = tables["fact_logs"].filter(log_date_between(first, last))
    facts_before_last = facts.filter(log_date_between(first, last, include_last=False))
    play_action_id = (
        tables["dim_action"].filter(is_play()).agg(F.min("action_id")).first()[0]
    )
    plays = facts.filter(F.col("action_id") == play_action_id).withColumn(
        "action", F.lit(PLAY)
    )

    def count_by_region(
        count_fn: Callable[[DataFrame], DataFrame], rows: DataFrame
    ) -> DataFrame:
        counts = count_fn(rows.withColumnRenamed("region_id", "region"))
        counts_by_id = counts.withColumnRenamed("region", "region_id")
        joined = lookup_join(
            counts_by_id, tables["dim_region"], ["region_id"], probe=rows
        )
        return joined.select(counts.columns)

    report_builders = {
        "top_categories": lambda: top_categories(plays, tables["dim_content"]),
        "weekly_session_length": lambda: weekly_session_length(facts),
        "monthly_active_users": lambda: _rank_audiences(
            count_by_region(monthly_audiences, facts_before_last)
        ),
        "peak_hours": lambda: _rank_hours(count_by_region(hourly_plays, plays)),
    }

    def write_report(name: str) -> DataFrame:
        return store(report_builders[name](), f"{path}/{name}")

    results = run_concurrently(
        facts.sparkSession, *(partial(write_report, name) for name in report_builders)
    )
    return dict(zip(report_builders, results))


def show_reports(reports: Mapping[str, DataFrame], rows: int) -> None:
    """Print the first `rows` rows of each `run_reports` result, ordered by `position`."""
    for name, report in reports.items():
        print(name)
        report.orderBy("position").show(rows, truncate=False)


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the results of `run_reports` into one table of (report, period, label, value)."""
    null_literal = F.lit(None)
    hour_label = F.concat(
        F.col("play_date").cast("string"), F.lit(" "), F.lpad("peak_hour", 2, "0")
    )
    column_mapping: dict[str, tuple[Column, Column, str]] = {
        "top_categories": (null_literal, F.col("category"), "play_count"),
        "weekly_session_length": (
            F.col("week_start"),
            null_literal,
            "avg_session_length_seconds",
        ),
        "monthly_active_users": (F.col("month"), F.col("region"), "active_users"),
        "peak_hours": (hour_label, F.col("region"), "play_count"),
    }
    report_dfs = (
        reports[name].select(
            F.lit(name).alias("report"),
            period.cast("string").alias("period"),
            label.cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )
        for name, (period, label, value) in column_mapping.items()
    )
    return union_tables(report_dfs)
