"""Item-to-item recommendations.

Two items co-occur if a listener first plays them close together in sequence. A user's candidates
are the items related to those they have played, so the cost scales with the number of plays rather
than users times items. The most popular items backfill any remaining positions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.partitions import tasks_for
from crowdgauge.operators.ranking import running_total, top_k_per_group
from crowdgauge.operators.reshape import both_ways, union_tables
from crowdgauge.plans.events import filter_plays_not_null
from crowdgauge.session import run_concurrently
from crowdgauge.sources.scratch import materialize

# Longer histories are split into chunks so that a single heavy user cannot overload a task.
_HISTORY_CHUNK_SIZE = 1000
# Pseudo-count added to each item's listener count to shrink the scores of rare items.
_SHRINKAGE = 3
# Pairs that co-occur for only one listener are mostly noise.
_MIN_SUPPORT = 2
# Minimum share of an item's listeners for which a pair must co-occur. An item's shares sum to at
# most 2 * `reach`, which bounds the number of related items regardless of its popularity.
_MIN_SHARE = 0.04
_POPULARITY_WEIGHT = 1e-6


def recommend(logs: DataFrame, top_k: int = 10, reach: int = 5) -> DataFrame:
    """Return (user_id, position, content_id, score) for each listener's `top_k` unplayed items.

    Each item is paired with the `reach` items that a user first played before and after it. The
    model keeps pairs supported by at least two listeners and 4% of the item's listeners.
    """
    spark = logs.sparkSession
    history = materialize(
        filter_plays_not_null(logs, "user_id", "content_id")
        .groupBy("user_id", "content_id")
        .agg(F.min("event_timestamp").alias("discovered"))
    )
    items = history.groupBy("content_id").agg(F.count("*").alias("listeners"))
    popularity_order = [F.desc("listeners"), "content_id"]
    users, ranked_items = run_concurrently(
        spark,
        lambda: materialize(
            history.groupBy("user_id").agg(F.count("*").alias("known"))
        ),
        lambda: materialize(running_total(items, popularity_order, F.lit(1), "place")),
    )
    related_items = materialize(find_related_items(history, ranked_items, reach))

    played = history.select("user_id", "content_id")
    played_count = played.count()
    popular_count = played_count + top_k * users.count()
    suggested_count = (
        related_items.join(ranked_items, "content_id")
        .agg(F.sum("listeners"))
        .first()[0]
        or 0
    )
    joined = lookup_join(
        played, related_items, ["content_id"], tasks=tasks_for(spark, suggested_count)
    )
    suggested = joined.select("user_id", F.col("other").alias("content_id"), "score")
    popular = _popular_item_candidates(
        users, ranked_items, top_k, tasks_for(spark, popular_count)
    )
    candidates = union_tables(
        [suggested, popular, played.withColumn("played", F.lit(True))]
    )
    unplayed = (
        _repartition_candidates(
            candidates,
            users,
            tasks_for(spark, suggested_count + popular_count + played_count),
        )
        .groupBy("user_id", "lane", "content_id")
        .agg(F.sum("score").alias("score"), F.max("played").alias("played"))
        .filter(F.isnull("played"))
    )
    # Round to single precision so that equal scores tie regardless of summation order.
    unplayed = unplayed.withColumn("score", F.col("score").cast("float").cast("double"))
    top_items = top_k_per_group(
        unplayed, ["user_id"], [F.desc("score"), "content_id"], top_k
    )
    return top_items.select("user_id", "position", "content_id", "score")


def find_related_items(
    history: DataFrame, ranked_items: DataFrame, reach: int
) -> DataFrame:
    """Return (content_id, other, score): the co-occurrence rate among the item's listeners.

    `history` has (user_id, content_id, discovered), and `ranked_items` has (content_id, listeners).
    Each history is split into chronological chunks, each overlapping the first rows of the next.
    """
    order_cols = ["discovered", "content_id"]
    numbered = running_total(history, order_cols, F.lit(1), "step", ["user_id"])
    primary_chunk, first_chunk = (
        F.floor((F.col("step") - offset) / _HISTORY_CHUNK_SIZE) for offset in (0, reach)
    )
    chunk_ids = F.explode(F.sequence(F.greatest(first_chunk, F.lit(0)), primary_chunk))
    chunk_window = Window.partitionBy("user_id", "piece").orderBy("step")
    next_items = (
        F.lead("content_id", distance).over(chunk_window)
        for distance in range(1, reach + 1)
    )
    pair_cols = ("content_id", "other")
    pair_counts = (
        numbered.withColumn("piece", chunk_ids)
        .repartition(
            tasks_for(history.sparkSession, reach * history.count()), "user_id", "piece"
        )
        .withColumn("following", F.array(*next_items))
        .filter(F.col("piece") == primary_chunk)
        .select("content_id", F.explode("following").alias("other"))
        .filter(F.isnotnull("other"))
        .groupBy(
            F.least(*pair_cols).alias("content_id"),
            F.greatest(*pair_cols).alias("other"),
        )
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= _MIN_SUPPORT)
        .transform(both_ways, *pair_cols)
    )
    score = F.col("together") / (F.col("listeners") + _SHRINKAGE)
    scored = lookup_join(pair_counts, ranked_items, ["content_id"], probe=history)
    return scored.filter(score >= _MIN_SHARE).select(*pair_cols, score.alias("score"))


def _repartition_candidates(
    candidates: DataFrame, users: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition candidates by user, so that one task can both sum scores and take the top k.

    Users with long histories are salted with one `lane` value per chunk. The salt is a hash of the
    item, so all rows for a given user and item stay in the same partition.
    """
    heavy_users = users.filter(F.col("known") > _HISTORY_CHUNK_SIZE)
    num_salts = F.coalesce(F.ceil(F.col("known") / _HISTORY_CHUNK_SIZE), F.lit(1))
    return (
        lookup_join(candidates, heavy_users, ["user_id"], "left")
        .select(
            *candidates.columns,
            F.pmod(F.xxhash64("content_id"), num_salts).alias("lane")
        )
        .repartition(num_partitions, "user_id", "lane")
    )


def _popular_item_candidates(
    users: DataFrame, ranked_items: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    """Return the top n + `top_k` items for a user who has played n, so `top_k` are unplayed."""
    max_rank = F.col("known") + top_k
    chunks = users.withColumn(
        "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_HISTORY_CHUNK_SIZE)))
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + _HISTORY_CHUNK_SIZE - 1, max_rank)
    )
    user_ranks = chunks.repartition(num_partitions, "user_id", "start").select(
        "user_id", F.explode(ranks).alias("place")
    )
    return lookup_join(user_ranks, ranked_items.drop("listeners"), ["place"]).select(
        "user_id", "content_id", (_POPULARITY_WEIGHT / F.col("place")).alias("score")
    )
