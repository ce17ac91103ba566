"""Entry points that run the forum jobs against a data directory, writing to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdgauge import schemas
from crowdgauge.functions.text import fill_empty
from crowdgauge.plans.forum import posts, summary, vocabulary, word_cloud
from crowdgauge.plans.forum.search import PostIndex
from crowdgauge.sources.csv_files import store_csv
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table

# Default communities and post limit for the export.
COMMUNITIES = ("remotework", "workfromhome")
TOP_POSTS = 200
TRACKED_PHRASES = tuple(keyword.replace("_", " ") for keyword in schemas.KEYWORDS)


def export_top_posts(
    spark: SparkSession,
    data_dir: str,
    communities: Sequence[str] = COMMUNITIES,
    limit: int = TOP_POSTS,
) -> DataFrame:
    """Export the top posts across `communities` as six-field CSV records."""
    submissions = read_table(spark, data_dir, "forum_posts")
    return posts.export_top_posts(
        submissions, communities, limit, scratch_path(spark, "top_posts")
    )


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the whole archive, store it as CSV and read it back."""
    return posts.clean_posts(
        _read_posts(spark, data_dir), scratch_path(spark, "cleaned_posts")
    )


def summarize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the normalised archive as CSV, then summarise upvotes and words from that output."""
    submissions, stop_words = _read_posts_and_stop_words(spark, data_dir)
    stored_posts = store_csv(posts.normalize(submissions), scratch_path(spark, "posts"))
    return summary.summarize(stored_posts, stop_words).stacked()


def community_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post and author counts, upvote statistics and the top post per community and month."""
    return posts.monthly_activity(read_table(spark, data_dir, "forum_posts"))


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report score and body changes in refetched posts, to gauge how stale a single fetch gets."""
    return posts.compare_revisions(read_table(spark, data_dir, "forum_posts"))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the content words from every title and body."""
    return vocabulary.extract_content_words(
        *_read_posts_and_stop_words(spark, data_dir)
    )


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank out everything but ASCII letters and hash signs in titles and bodies."""
    return vocabulary.strip_non_letters(_read_posts(spark, data_dir))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute body and title word frequencies over the whole archive."""
    return vocabulary.word_frequency(*_read_posts_and_stop_words(spark, data_dir))


def community_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word-cloud weights of each community's most frequent body words."""
    return vocabulary.community_word_weights(
        *_read_posts_and_stop_words(spark, data_dir)
    )


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted words and phrases for a word cloud of all post bodies."""
    submissions, stop_words = _read_posts_and_stop_words(spark, data_dir)
    return word_cloud.compute_cloud_terms(
        submissions, fill_empty("selftext"), stop_words
    )


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 words that best distinguish each community from the others."""
    return vocabulary.distinctive_words(
        *_read_posts_and_stop_words(spark, data_dir, spread=False)
    )


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams in post bodies and score their frequency relative to chance."""
    return vocabulary.word_pairs(
        *_read_posts_and_stop_words(spark, data_dir, spread=False)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among body words without keeping counts for the whole vocabulary."""
    return vocabulary.frequent_words(*_read_posts_and_stop_words(spark, data_dir))


def search_posts(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = TRACKED_PHRASES,
    limit: int = TOP_POSTS,
    target: str | None = None,
) -> DataFrame:
    """Index the whole archive and find the most relevant posts for each keyword."""
    index = PostIndex(spark, target or scratch_path(spark, "post_index"))
    index.rebuild(*_read_posts_and_stop_words(spark, data_dir, spread=False))
    return index.search(keywords, limit)


def _read_posts(
    spark: SparkSession, data_dir: str, *, spread: bool = True
) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts", spread=spread)


def _read_posts_and_stop_words(
    spark: SparkSession, data_dir: str, *, spread: bool = True
) -> tuple[DataFrame, DataFrame]:
    return _read_posts(spark, data_dir, spread=spread), read_table(
        spark, data_dir, "stop_words"
    )
