"""Normalise raw submissions into flat post records and compute upvote statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named
from crowdgauge.functions.dates import month_label, month_start, utc_text, utc_time
from crowdgauge.functions.parsing import read_integer, read_text
from crowdgauge.functions.text import fill_empty
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.quantiles import exact_quantiles
from crowdgauge.operators.ranking import first_per_group, top_k
from crowdgauge.sources.csv_files import read_csv_as_text, store_csv, write_csv
from crowdgauge.sources.scratch import materialize

EXPORT_FIELDS = ("title", "post_text", "author", "post_date", "upvotes", "community")


def community_name() -> Column:
    """Return the name of a submission's community."""
    return F.col("community.display_name")


def filter_named_communities(submissions: DataFrame) -> DataFrame:
    """Replace the community struct with its name and drop rows where the name is null."""
    return submissions.withColumn("community", community_name()).filter(
        F.isnotnull("community")
    )


def get_latest_fetches(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions by post ID, keeping the latest fetch."""
    return first_per_group(submissions, ["post_id"], [F.desc("fetched_at")])


def normalize(
    submissions: DataFrame, extra_cols: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Project submissions to `extra_cols` and EXPORT_FIELDS, filling empty bodies."""
    return submissions.select(
        *extra_cols,
        "title",
        fill_empty("selftext").alias("post_text"),
        "author",
        utc_text("created_utc").alias("post_date"),
        F.col("score").alias("upvotes"),
        community_name().alias("community"),
    )


def read_exported_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a previous export as normalised posts, mapping its last six columns by position."""
    raw = read_csv_as_text(spark, path)
    if len(raw.columns) < len(EXPORT_FIELDS):
        raise ValueError(
            f"{path} has the columns {raw.columns}; expected {EXPORT_FIELDS}"
        )
    records = raw.select(*map(named, raw.columns[-len(EXPORT_FIELDS) :])).toDF(
        *EXPORT_FIELDS
    )
    return records.withColumns(
        {
            "post_text": fill_empty("post_text"),
            "upvotes": read_integer(F.col("upvotes")),
        }
    )


def clean_posts(submissions: DataFrame, path: str) -> DataFrame:
    """Normalise all submissions, overwrite the CSV directory `path` and read it back.

    An empty title, author or community is stored as null.
    """
    cleaned_cols = {
        name: read_text(F.col(name)) for name in ("title", "author", "community")
    }
    return store_csv(normalize(submissions).withColumns(cleaned_cols), path)


def top_posts(
    submissions: DataFrame, communities: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` posts across `communities` by latest score, normalised.

    Posts are ranked without their text columns, which are joined back for the top posts only.
    """
    join_keys = ["post_id", "fetched_at"]
    candidates = get_latest_fetches(submissions).filter(
        community_name().isin(list(communities))
    )
    ranked = top_k(
        candidates.select(*join_keys, "score"), [F.desc("score"), "post_id"], limit
    )
    with_duplicates = lookup_join(
        submissions, materialize(ranked.drop("score")), join_keys
    )
    return normalize(with_duplicates, ["position", "post_id"]).distinct()


def export_top_posts(
    submissions: DataFrame, communities: Sequence[str], limit: int, path: str
) -> DataFrame:
    """Overwrite the CSV directory `path` with the EXPORT_FIELDS of the top posts, in rank order."""
    ranked = materialize(top_posts(submissions, communities, limit))
    write_csv(ranked.orderBy("position").select(*EXPORT_FIELDS), path)
    return ranked


def upvote_totals(
    posts: DataFrame, group_cols: Sequence[str] = ("community",)
) -> DataFrame:
    """Aggregate post counts and upvotes of normalised posts by `group_cols`, keeping null keys.

    Both the overall and the per-community means are derived from the result.
    """
    return posts.groupBy(*group_cols).agg(
        F.count("*").alias("posts"),
        F.count("upvotes").alias("scored"),
        F.sum(F.col("upvotes").cast("double")).alias("upvotes"),
    )


def mean_upvotes(totals: DataFrame) -> DataFrame:
    """Return one row with the mean of all non-null upvotes, from `upvote_totals`."""
    return totals.agg(
        F.try_divide(F.sum("upvotes"), F.sum("scored")).alias("mean_upvotes")
    )


def community_upvotes(totals: DataFrame) -> DataFrame:
    """Return the post count and mean upvotes per non-null community, from `upvote_totals`."""
    mean = F.try_divide("upvotes", "scored").alias("mean_upvotes")
    return totals.filter(F.isnotnull("community")).select("community", "posts", mean)


def monthly_activity(submissions: DataFrame) -> DataFrame:
    """Report post and author counts, upvote statistics and the top post per community and month."""
    group_cols = ["community", "month"]
    projected = submissions.select(
        "post_id",
        "fetched_at",
        "community",
        month_start(utc_time("created_utc")).alias("month"),
        "author",
        "score",
        read_text(F.col("selftext")).isNull().alias("is_empty"),
    )
    posts = materialize(
        filter_named_communities(get_latest_fetches(projected)).drop("fetched_at")
    )
    # Break ties by lowest ID. Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    sort_key = F.when(F.isnotnull("score"), F.struct("score", F.bitwise_not("post_id")))
    totals = posts.groupBy(group_cols).agg(
        F.count("*").alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.count_if("is_empty").alias("empty_posts"),
        F.avg("score").alias("mean_upvotes"),
        F.max_by("post_id", sort_key).alias("top_post_id"),
    )
    medians = exact_quantiles(posts, group_cols, "score", {"median_upvotes": 0.5})
    return totals.join(medians, group_cols, "left").select(
        "community",
        month_label("month").alias("month"),
        "posts",
        "authors",
        "empty_posts",
        "mean_upvotes",
        "median_upvotes",
        "top_post_id",
    )


def compare_revisions(submissions: DataFrame) -> DataFrame:
    """Compare the first and last fetch of each post with at least two distinct fetch times."""
    first_fetched_at = F.min("fetched_at")
    last_fetched_at = F.max("fetched_at")
    # Hash the body to avoid shuffling the full text.
    fetches = submissions.withColumn(
        "body", F.xxhash64(F.coalesce("selftext", F.lit("")))
    )
    diffs = fetches.groupBy("post_id").agg(
        first_fetched_at.alias("first_fetched_at"),
        last_fetched_at.alias("last_fetched_at"),
        (F.max_by("score", "fetched_at") - F.min_by("score", "fetched_at")).alias(
            "upvotes_gained"
        ),
        (F.max_by("body", "fetched_at") != F.min_by("body", "fetched_at")).alias(
            "body_changed"
        ),
    )
    return diffs.filter(F.col("first_fetched_at") < F.col("last_fetched_at"))
