"""Word frequency and vocabulary analysis of forum posts.

Jobs that profile the raw archive count every row and fill empty bodies with 'No text'.
Jobs that analyse what people write deduplicate posts and leave empty bodies unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions import text
from crowdgauge.operators import words
from crowdgauge.operators.ranking import top_k_per_group
from crowdgauge.operators.reshape import unpivot_columns
from crowdgauge.operators.stop_words import remove_stop_words_from_arrays
from crowdgauge.plans.forum.posts import filter_named_communities, get_latest_fetches
from crowdgauge.sources.scratch import materialize

# Default number of terms in a word cloud.
CLOUD_SIZE = 150


def strip_non_letters(submissions: DataFrame) -> DataFrame:
    """Blank out all characters but ASCII letters and '#' in titles and bodies, keeping length."""
    return submissions.select(
        "post_id",
        "fetched_at",
        text.blank_non_letters("title").alias("title_letters"),
        text.blank_non_letters(text.fill_empty("selftext")).alias("body_letters"),
    )


def extract_content_words(submissions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize titles and bodies, remove stop words and rejoin the tokens with single spaces."""
    fields = {"title_words": F.col("title"), "body_words": text.fill_empty("selftext")}
    tokenized = submissions.select(
        "post_id",
        "fetched_at",
        *(text.words(field).alias(name) for name, field in fields.items())
    )
    filtered = remove_stop_words_from_arrays(tokenized, stop_words, list(fields))
    return filtered.withColumns({name: F.concat_ws(" ", name) for name in fields})


def word_frequency(submissions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each word's occurrences and the rows containing it, per `field` ('title' or 'body')."""
    filled = submissions.withColumn("body", text.fill_empty("selftext"))
    fields = unpivot_columns(
        filled, ["title", "body"], "string", names=("field", "text")
    )
    return words.count_words_and_rows(fields, "text", stop_words, ["field"])


def community_word_weights(
    submissions: DataFrame, stop_words: DataFrame, size: int = CLOUD_SIZE
) -> DataFrame:
    """Weight each community's top lower-cased body words relative to its most frequent word."""
    posts = filter_named_communities(submissions)
    body = text.fill_empty("selftext")
    counts = words.count_words(posts, body, stop_words, ["community"], lower_case=True)
    weighted = words.word_weights(counts, size, ["community"])
    return weighted.select("community", "word", "position", "occurrences", "weight")


def distinctive_words(
    submissions: DataFrame, stop_words: DataFrame, size: int = 10
) -> DataFrame:
    """Rank each community's words by TF-IDF, treating each community as one document."""
    posts = filter_named_communities(get_latest_fetches(submissions))
    full_text = F.concat_ws(" ", "title", "selftext")
    counts = materialize(
        words.count_words(posts, full_text, stop_words, ["community"], lower_case=True)
    )
    community_count = counts.agg(F.count_distinct("community")).scalar()
    doc_freq = counts.groupBy("word").agg(F.count("*").alias("communities"))
    tf_idf = F.round(
        F.col("occurrences") * F.ln(community_count / F.col("communities")), 6
    )
    scored = (
        counts.join(doc_freq, "word")
        .withColumn("score", tf_idf)
        .filter(F.col("score") > 0)
    )
    ranked = top_k_per_group(scored, ["community"], [F.desc("score"), "word"], size)
    return ranked.select(
        "community", "position", "word", "occurrences", "communities", "score"
    )


def word_pairs(
    submissions: DataFrame, stop_words: DataFrame, min_occurrences: int = 5
) -> DataFrame:
    """Return the bigrams in post bodies with their `lift` (observed over expected frequency)."""
    counts = materialize(
        words.count_bigrams(get_latest_fetches(submissions), "selftext", stop_words)
    )
    first_word_counts = counts.groupBy("first_word").agg(
        F.sum("occurrences").alias("starts")
    )
    second_word_counts = counts.groupBy("second_word").agg(
        F.sum("occurrences").alias("ends")
    )
    total_bigrams = counts.agg(F.sum("occurrences")).scalar()
    lift = F.col("occurrences") / F.col("starts") * total_bigrams / F.col("ends")
    return (
        counts.filter(F.col("occurrences") >= min_occurrences)
        .join(first_word_counts, "first_word")
        .join(second_word_counts, "second_word")
        .select("first_word", "second_word", "occurrences", lift.alias("lift"))
    )


def frequent_words(
    submissions: DataFrame,
    stop_words: DataFrame,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Estimate the heavy hitters (at least `share` of all body words) without a full word count."""
    return words.find_heavy_hitter_words(
        submissions, text.fill_empty("selftext"), stop_words, share, error
    )
