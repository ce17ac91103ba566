"""Individual steps of the forum jobs, each run over the whole archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions import text
from crowdgauge.functions.dates import utc_text
from crowdgauge.operators import words
from crowdgauge.operators.stop_words import remove_stop_words_from_arrays
from crowdgauge.plans.forum import posts, summary
from crowdgauge.plans.forum.queries import COMMUNITIES, TOP_POSTS
from crowdgauge.sources.csv_files import store_csv
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table


def fill_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null or empty submission bodies with the 'No text' placeholder."""
    return _select_per_fetch(
        spark, data_dir, text.fill_empty("selftext").alias("post_text")
    )


def epoch_to_utc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each submission's creation time as a UTC string."""
    return _select_per_fetch(
        spark, data_dir, utc_text("created_utc").alias("post_date")
    )


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every submission to its ID and the six fields of a post record."""
    return posts.normalize(read_table(spark, data_dir, "forum_posts", spread=True))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six fields of all post records as quoted CSV, and read them back unchanged."""
    records = normalize_posts(spark, data_dir).select(*posts.EXPORT_FIELDS)
    return store_csv(records, scratch_path(spark, "posts"))


def top_posts(
    spark: SparkSession,
    data_dir: str,
    communities: Sequence[str] = COMMUNITIES,
    limit: int = TOP_POSTS,
) -> DataFrame:
    """Return the top posts across `communities` without exporting them."""
    return posts.top_posts(
        read_table(spark, data_dir, "forum_posts"), communities, limit
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean upvotes across all submissions."""
    return posts.mean_upvotes(_upvote_totals(spark, data_dir))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission count and mean upvotes per community."""
    return posts.community_upvotes(_upvote_totals(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each body into words and compounds, returned as a space-separated string."""
    return _concat_tokens(_body_tokens(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each body's tokens, ignoring case."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return _concat_tokens(
        remove_stop_words_from_arrays(
            _body_tokens(spark, data_dir), stop_words, ["tokens"]
        )
    )


def keep_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the alphanumeric tokens of each body."""
    tokenized = _body_tokens(spark, data_dir)
    return _concat_tokens(
        tokenized.withColumn("tokens", F.filter("tokens", text.is_word))
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent words in bodies and in titles."""
    return words.top_k_words(
        _field_counts(spark, data_dir), summary.TOP_WORDS, ["field"]
    )


def word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the archive's top body words relative to the most frequent one."""
    return summary.body_word_weights(_field_counts(spark, data_dir))


def _select_per_fetch(
    spark: SparkSession, data_dir: str, column: Column, spread: bool = False
) -> DataFrame:
    submissions = read_table(spark, data_dir, "forum_posts", spread=spread)
    return submissions.select("post_id", "fetched_at", column)


def _upvote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.upvote_totals(
        posts.normalize(read_table(spark, data_dir, "forum_posts"))
    )


def _body_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = text.tokens(text.fill_empty("selftext")).alias("tokens")
    return _select_per_fetch(spark, data_dir, tokens, spread=True)


def _concat_tokens(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("tokens", F.concat_ws(" ", "tokens"))


def _field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stop_words = read_table(spark, data_dir, "stop_words")
    return summary.field_word_counts(normalize_posts(spark, data_dir), stop_words)
