"""Audience metrics: active users, retention and listening activity.

Jobs first aggregate the log to one row per user and day, week or item. This limits skew from a
shared guest account, whose row count is then bounded by the number of periods or catalogue items.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import month_label, month_start, week_start
from crowdgauge.operators.graphs import connected_components
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.partitions import tasks_for
from crowdgauge.operators.ranking import first_per_group
from crowdgauge.operators.reshape import unpivot_columns, union_tables
from crowdgauge.plans.events import (
    filter_not_null,
    is_complete,
    is_play,
    filter_plays_not_null,
)
from crowdgauge.plans.warehouse.reports import hourly_plays
from crowdgauge.sources.scratch import materialize

_ROLLING_DAYS = (1, 7, 28)
_CUBE_COLUMNS = ("month", "region", "device")


def _distinct_user_periods(
    logs: DataFrame, period: Column, output_col: str
) -> DataFrame:
    valid_events = filter_not_null(logs, "user_id", "event_timestamp")
    return valid_events.select("user_id", period.alias(output_col)).distinct()


def daily_peak_hour(logs: DataFrame) -> DataFrame:
    """Find the hour with the most plays per date and region, breaking ties by earliest hour."""
    hourly_counts = hourly_plays(filter_not_null(logs, "event_timestamp", "region"))
    sort_key = F.struct(-F.col("play_count"), "peak_hour")
    return hourly_counts.groupBy("play_date", "region").agg(
        F.min_by("peak_hour", sort_key).alias("peak_hour"),
        F.max("play_count").alias("play_count"),
        F.sum("play_count").alias("day_plays"),
    )


def rolling_active_users(logs: DataFrame) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users, and new users, for each date with activity.

    On any date, a user is counted once, by their latest visit. Each visit therefore covers the days
    until the user's next one, so visits can be aggregated before being exploded over those days.
    """
    visits = _distinct_user_periods(logs, F.to_date("event_timestamp"), "visit")
    user_window = Window.partitionBy("user_id").orderBy("visit")
    days_until_next = F.datediff(F.lead("visit").over(user_window), "visit")
    visit_counts = (
        visits.withColumn("days", F.least(days_until_next, F.lit(max(_ROLLING_DAYS))))
        .withColumn("is_first", F.lag("visit").over(user_window).isNull())
        .groupBy("visit", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("first_visits"))
    )

    def sum_within_days(days: int, count_col: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(count_col)))

    return (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("visit", "age").alias("event_date"))
        .agg(
            *(
                sum_within_days(days, "users").alias(f"users_{days}d")
                for days in _ROLLING_DAYS
            ),
            sum_within_days(1, "first_visits").alias("new_users"),
        )
        .filter(F.isnotnull("users_1d"))
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    user_weeks = _distinct_user_periods(logs, week_start("event_timestamp"), "week")
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def engagement_cube(logs: DataFrame) -> DataFrame:
    """Count events, plays, users and sessions for every grouping set of month, region and device.

    A null dimension means all values. A plain cube with two distinct counts would expand each event
    24 times; this expands only one row per cell and user, or per cell and session.
    """
    events = filter_not_null(logs.filter(is_complete()), "event_timestamp").withColumn(
        "month", month_start("event_timestamp")
    )
    per_user = events.groupBy(*_CUBE_COLUMNS, "user_id").agg(
        F.count("*").alias("events"), F.count_if(is_play()).alias("plays")
    )
    user_cube = (
        _explode_grouping_sets(per_user, "user_id")
        .groupBy(*_CUBE_COLUMNS)
        .agg(
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    session_cube = (
        _explode_grouping_sets(
            events.select(*_CUBE_COLUMNS, "session_id").distinct(), "session_id"
        )
        .groupBy(*_CUBE_COLUMNS)
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    measures = (
        F.max(name).alias(name) for name in ("events", "plays", "users", "sessions")
    )
    cube = (
        union_tables([user_cube, session_cube]).groupBy(*_CUBE_COLUMNS).agg(*measures)
    )
    return cube.withColumn("month", month_label("month"))


def _explode_grouping_sets(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by `partition_key` and explode each row into its eight grouping sets.

    Unlike `cube`, exploding preserves partitioning, so the copies are merged without a shuffle.
    Rows are counted first to size the partitions, since a task must hold all the copies it makes.
    """
    dimension_options = [
        (F.col(name), F.lit(None).alias(name)) for name in _CUBE_COLUMNS
    ]
    grouping_sets = [
        F.struct(*dimensions) for dimensions in product(*dimension_options)
    ]
    other_cols = [name for name in df.columns if name not in _CUBE_COLUMNS]
    df = materialize(df)
    num_partitions = tasks_for(df.sparkSession, len(grouping_sets) * df.count())
    return df.repartition(num_partitions, partition_key).select(
        F.inline(F.array(*grouping_sets)), *other_cols
    )


def category_plays_per_user(logs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return (user_id, category, plays); a play counts once for each category of its item."""
    plays = filter_plays_not_null(logs, "user_id", "content_id").select(
        "user_id", "content_id"
    )
    categories = (
        filter_not_null(catalogue, "category")
        .select("content_id", "category")
        .distinct()
    )
    categorised = lookup_join(plays, categories, ["content_id"])
    return categorised.groupBy("user_id", "category").agg(F.count("*").alias("plays"))


def user_summary(logs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarise each user's active period, streak, sessions, plays, main device and top category."""
    visit_keys = (
        "user_id",
        F.to_date("event_timestamp").alias("day"),
        "session_id",
        "device",
    )
    visits = materialize(
        filter_not_null(logs, "user_id")
        .groupBy(*visit_keys)
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count_if(is_play()).alias("plays"),
            F.count("*").alias("rows"),
        )
    )
    session_counts = visits.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    device_counts = (
        filter_not_null(visits, "device")
        .groupBy("user_id", "device")
        .agg(F.sum("rows").alias("rows"))
    )
    category_counts = category_plays_per_user(logs, catalogue)
    return (
        _compute_activity_stats(visits)
        .join(session_counts, "user_id")
        .join(
            _top_value_per_user(device_counts, "device", "rows", "main_device"),
            "user_id",
            "left",
        )
        .join(
            _top_value_per_user(category_counts, "category", "plays", "top_category"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "first_seen",
            "last_seen",
            "active_days",
            "longest_streak",
            "sessions",
            "plays",
            "main_device",
            "top_category",
        )
    )


def _compute_activity_stats(visits: DataFrame) -> DataFrame:
    aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("plays").alias("plays"),
    )
    daily_activity = visits.groupBy("user_id", "day").agg(*aggs)
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return (
        daily_activity.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(*aggs, F.count("day").alias("days"))
        .groupBy("user_id")
        .agg(
            *aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def _top_value_per_user(
    counts: DataFrame, value_col: str, count_col: str, output_col: str
) -> DataFrame:
    top_rows = first_per_group(counts, ["user_id"], [F.desc(count_col), value_col])
    return top_rows.select("user_id", F.col(value_col).alias(output_col))


def find_linked_accounts(logs: DataFrame) -> DataFrame:
    """Find connected components of users who share sessions, labelled by their lowest user_id.

    Each user is linked to the session's lowest user_id, so a session of n users gives n - 1 edges.
    """
    session_users = materialize(
        filter_not_null(logs, "user_id").select("session_id", "user_id").distinct()
    )
    shared_sessions = materialize(
        filter_not_null(session_users, "session_id")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("host"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
        .drop("users")
    )
    edges = (
        lookup_join(session_users, shared_sessions, ["session_id"])
        .select("user_id", "host")
        .toDF("a", "b")
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_users.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = non_root_users.unionByName(
        group_sizes.select(F.col("group_id").alias("user_id"), "group_id")
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(lookup_join(members, group_sizes, ["group_id"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def build_daily_user_sketches(logs: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of users per date and region, with 2 ** sketch_bits registers."""
    events = filter_not_null(logs, "user_id", "region", "event_timestamp")
    return events.groupBy(F.to_date("event_timestamp").alias("day"), "region").agg(
        F.hll_sketch_agg("user_id", sketch_bits).alias("sketch")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate each region's distinct users per day, week and month by merging daily sketches."""
    periods = sketches.withColumns(
        {"week": week_start("day"), "month": month_start("day")}
    )
    sketches_by_grain = unpivot_columns(
        periods,
        ["day", "week", "month"],
        "date",
        ["region", "sketch"],
        ("grain", "period_start"),
    )
    return sketches_by_grain.groupBy("grain", "period_start", "region").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users")
    )
