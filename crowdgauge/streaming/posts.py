"""Maintains the latest state of each forum post from a stream of repeated fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.plans.forum.posts import normalize
from crowdgauge.streaming.upserts import UpsertJob

_CONTENT_COLUMNS = ("title", "post_text", "author", "upvotes", "community")


class LatestPosts(UpsertJob):
    """Keeps each post's latest fetched record, including nulls, regardless of arrival order."""

    COLUMNS = (
        "post_id bigint, title string, post_text string, author string, upvotes bigint, "
        "community string, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz"
    )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return normalize(stream, ["post_id", "fetched_at"]).select(
            "post_id",
            *_CONTENT_COLUMNS,
            F.col("fetched_at").alias("first_fetched_at"),
            F.col("fetched_at").alias("last_fetched_at"),
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("post_id").agg(
            F.max_by(F.struct(*_CONTENT_COLUMNS), "last_fetched_at").alias("content"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        return merged.select(
            "post_id", "content.*", "first_fetched_at", "last_fetched_at"
        )
