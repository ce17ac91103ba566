"""Content, artist and category metrics. Plays are aggregated per item before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import week_start
from crowdgauge.operators.graphs import page_rank
from crowdgauge.operators.ranking import top_k_per_group
from crowdgauge.operators.sequences import with_next
from crowdgauge.operators.similarity import nearest_by_jaccard
from crowdgauge.plans.events import filter_not_null, is_play, filter_plays_not_null
from crowdgauge.sources.scratch import materialize

_COUNTED_ACTIONS = {
    "plays": "play",
    "pauses": "pause",
    "skips": "skip",
    "forwards": "forward",
}


def _previous_week_value(column: str, *keys: str) -> Column:
    """Return `column` from exactly one week earlier for the same keys, or null if absent."""
    window = Window.partitionBy(*keys).orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return F.when(is_consecutive, F.lag(column).over(window))


def content_engagement(logs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count actions and distinct listeners per item, including unplayed and unlisted items."""
    count_cols = [*_COUNTED_ACTIONS, "listeners"]
    activity = (
        filter_not_null(logs, "content_id")
        .groupBy("content_id")
        .agg(
            *(
                F.count_if(F.col("action") == a).alias(name)
                for name, a in _COUNTED_ACTIONS.items()
            ),
            F.count_distinct(F.when(is_play(), F.col("user_id"))).alias("listeners"),
        )
    )
    catalogue_ids = (
        filter_not_null(catalogue, "content_id").select("content_id").distinct()
    )
    return (
        activity.join(
            catalogue_ids.withColumn("listed", F.lit(True)), "content_id", "full"
        )
        .select("content_id", F.isnotnull("listed").alias("listed"), *count_cols)
        .fillna(0, count_cols)
        .withColumn("skip_rate", F.try_divide("skips", "plays"))
    )


def weekly_artist_chart(
    logs: DataFrame, catalogue: DataFrame, size: int = 10
) -> DataFrame:
    """Rank the most played artists per week and region, with their previous week's position."""
    play_counts = (
        filter_plays_not_null(logs, "event_timestamp", "region")
        .groupBy(
            week_start("event_timestamp").alias("week_start"), "region", "content_id"
        )
        .agg(F.count("*").alias("plays"))
    )
    artists = (
        filter_not_null(catalogue, "artist").select("content_id", "artist").distinct()
    )
    totals = (
        play_counts.join(artists, "content_id")
        .groupBy("week_start", "region", "artist")
        .agg(F.sum("plays").alias("plays"))
    )
    chart = top_k_per_group(
        totals, ["week_start", "region"], [F.desc("plays"), "artist"], size
    )
    prev_position = _previous_week_value("position", "region", "artist").alias(
        "previous_position"
    )
    return chart.select(
        "week_start", "region", "position", "artist", "plays", prev_position
    )


def trending_content(logs: DataFrame, size: int = 20) -> DataFrame:
    """Rank the items with the largest week-over-week gain in distinct listeners."""
    gains = (
        filter_plays_not_null(logs, "user_id", "content_id", "event_timestamp")
        .groupBy("content_id", week_start("event_timestamp").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("listeners"))
        .withColumn(
            "previous_listeners",
            F.zeroifnull(_previous_week_value("listeners", "content_id")),
        )
        .withColumn("gain", F.col("listeners") - F.col("previous_listeners"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_k_per_group(
        gains, ["week_start"], [F.desc("gain"), "content_id"], size
    )
    return ranked.select(
        "week_start",
        "position",
        "content_id",
        "listeners",
        "previous_listeners",
        "gain",
    )


def category_plays_as_of(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count daily plays per category, using the latest snapshot as of each play date.

    The effective snapshot depends only on the date, which reduces the as-of join to an equi-join.
    """
    play_counts = (
        filter_plays_not_null(logs, "event_timestamp")
        .groupBy(F.to_date("event_timestamp").alias("play_date"), "content_id")
        .agg(F.count("*").alias("plays"))
    )
    # The array stays small: at most one element per calendar day.
    snapshot_dates = snapshots.agg(F.collect_set("snapshot_date")).scalar()
    effective_date = F.array_max(
        F.filter("taken", lambda day: day <= F.col("play_date"))
    )
    categories = snapshots.groupBy("snapshot_date", "content_id").agg(
        F.max("category").alias("category")
    )
    return (
        play_counts.withColumn("taken", snapshot_dates)
        .withColumn("snapshot_date", effective_date)
        .join(categories, ["snapshot_date", "content_id"], "left")
        .groupBy("play_date", "category")
        .agg(F.sum("plays").alias("plays"))
    )


def find_co_played_content(
    logs: DataFrame, size: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each item's nearest neighbours by Jaccard similarity of their sessions."""
    plays = filter_plays_not_null(logs, "session_id", "content_id").select(
        "session_id", "content_id"
    )
    neighbours = nearest_by_jaccard(plays.toDF("basket", "item"), size, min_shared)
    return neighbours.toDF(
        "content_id", "position", "other_content_id", "shared_sessions", "similarity"
    )


def compute_content_pagerank(logs: DataFrame, iterations: int = 20) -> DataFrame:
    """Score items by PageRank over transitions between consecutive plays within a session."""
    columns = ("session_id", "event_timestamp", "content_id")
    plays = filter_plays_not_null(logs, *columns).select(*columns)
    transitions = materialize(
        with_next(
            plays, "session_id", "event_timestamp", ["content_id"], ["content_id"]
        )
        .groupBy(
            F.col("content_id").alias("source"),
            F.col("next.content_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = materialize(transitions.select(F.col("source").alias("node")).distinct())
    edges = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(nodes, edges, iterations).toDF("content_id", "score")
