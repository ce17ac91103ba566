"""Cluster listeners by the distribution of their plays across categories."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.plans.engagement.audience import category_plays_per_user
from crowdgauge.plans.models.features import index_features, assemble_sparse_vectors
from crowdgauge.sources.scratch import materialize


class Segmentation(NamedTuple):
    """`listeners` has (user_id, plays, segment, distance), `means` (segment, category, share)."""

    listeners: DataFrame
    means: DataFrame


def segment_listeners(
    logs: DataFrame, catalogue: DataFrame, num_segments: int = 8, seed: int = 1
) -> Segmentation:
    """Cluster users with k-means on their share of plays per category.

    `distance` is the Euclidean distance to the centroid of the user's segment.
    """
    play_counts = materialize(category_plays_per_user(logs, catalogue))
    assignments = materialize(_assign_segments(play_counts, num_segments, seed))
    shares = play_counts.withColumnRenamed("plays", "category_plays").join(
        assignments, "user_id"
    )
    shares = shares.withColumn("own", F.col("category_plays") / F.col("plays"))

    segment_sizes = F.broadcast(
        assignments.groupBy("segment").agg(F.count("*").alias("users"))
    )
    centroids = materialize(
        shares.groupBy("segment", "category")
        .agg(F.sum("own").alias("sum"))
        .join(segment_sizes, "segment")
        .select("segment", "category", (F.col("sum") / F.col("users")).alias("share"))
    )
    # |x - m|^2 = |m|^2 + sum(x * (x - 2m)), where the sum only needs the categories a user plays.
    squared_norms = F.broadcast(
        centroids.groupBy("segment").agg(F.sum(F.pow("share", 2)).alias("norm"))
    )
    user_term = F.sum(F.col("own") * (F.col("own") - 2 * F.col("share"))).alias(
        "own_part"
    )
    distance = F.sqrt(F.greatest(F.col("norm") + F.col("own_part"), F.lit(0.0)))
    listeners = (
        lookup_join(shares, centroids, ["segment", "category"])
        .groupBy("user_id", "plays", "segment")
        .agg(user_term)
        .join(squared_norms, "segment")
        .select("user_id", "plays", "segment", distance.alias("distance"))
    )
    return Segmentation(listeners, centroids)


def _assign_segments(play_counts: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Return (user_id, plays, segment), clustering sparse vectors over all categories."""
    feature_index = index_features(play_counts.select("category").distinct())
    num_features = feature_index.count()
    if not num_features:
        return play_counts.select("user_id", "plays", F.lit(1).alias("segment"))

    user_totals = play_counts.groupBy("user_id").agg(F.sum("plays").alias("total"))
    entries = lookup_join(play_counts, feature_index, ["category"]).join(
        user_totals, "user_id"
    )
    entries = entries.withColumn("value", F.col("plays") / F.col("total"))
    vectors = assemble_sparse_vectors(
        user_totals.toDF("user_id", "plays"), entries, ["user_id"], num_features
    )
    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=1e-3, solver="row").fit(
        vectors
    )
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(vectors).select("user_id", "plays", segment)
