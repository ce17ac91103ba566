"""Forum summary: mean upvotes, post counts per community, top words and word-cloud weights."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.text import EMPTY_BODY, blank_non_letters
from crowdgauge.operators import words
from crowdgauge.operators.reshape import union_tables
from crowdgauge.plans.forum.posts import community_upvotes, mean_upvotes, upvote_totals
from crowdgauge.plans.forum.vocabulary import CLOUD_SIZE
from crowdgauge.sources.scratch import materialize

# Number of top words reported per field (body and title).
TOP_WORDS = 20


class Summary(NamedTuple):
    """The tables of a forum summary."""

    overall: DataFrame
    communities: DataFrame
    top_words: DataFrame
    word_weights: DataFrame

    def stacked(self) -> DataFrame:
        """Union all tables into one long-format DataFrame of (section, label, value)."""
        sections = (
            (self.overall, F.lit("mean_upvotes"), F.lit(None), "mean_upvotes"),
            (
                self.communities,
                F.lit("community_mean_upvotes"),
                F.col("community"),
                "mean_upvotes",
            ),
            (self.communities, F.lit("community_posts"), F.col("community"), "posts"),
            (
                self.top_words,
                F.concat("field", F.lit("_words")),
                F.col("word"),
                "occurrences",
            ),
            (self.word_weights, F.lit("word_weights"), F.col("word"), "weight"),
        )
        return union_tables(
            table.select(
                section.alias("section"),
                label.cast("string").alias("label"),
                F.col(value_col).cast("double").alias("value"),
            )
            for table, section, label, value_col in sections
        )


def _aggregate_chunks(
    posts: DataFrame, *, ascii_only: bool = False, skip_placeholder: bool = False
) -> DataFrame:
    """Aggregate counts and upvotes per field and text chunk.

    Titles and bodies are split on spaces; the community name is treated as a single chunk.
    """
    body = (
        F.nullif("post_text", F.lit(EMPTY_BODY))
        if skip_placeholder
        else F.col("post_text")
    )
    text_cols = {"title": F.col("title"), "body": body}
    chunk_cols = [
        F.split(blank_non_letters(text) if ascii_only else text, " ").alias(field)
        for field, text in text_cols.items()
    ]
    # Unpivot takes element nullability from the first array, so the nullable community goes first.
    community = F.array("community").alias("community")
    unpivoted = posts.unpivot("upvotes", [community, *chunk_cols], "field", "pieces")
    exploded = unpivoted.select("field", F.explode("pieces").alias("piece"), "upvotes")
    return upvote_totals(exploded, ["field", "piece"])


def _word_counts(totals: DataFrame, stop_words: DataFrame) -> DataFrame:
    chunks = totals.filter(F.col("field") != "community").withColumnRenamed(
        "posts", "occurrences"
    )
    return words.count_words_from_chunks(chunks, stop_words, ["field"])


def field_word_counts(
    posts: DataFrame, stop_words: DataFrame, **text_options: bool
) -> DataFrame:
    """Return (field, word, occurrences) for the 'title' and 'body' of normalised posts.

    The `ascii_only` option first blanks out everything but ASCII letters. `skip_placeholder`
    prevents the empty-body placeholder from being counted as the word 'text'.
    """
    return _word_counts(_aggregate_chunks(posts, **text_options), stop_words)


def body_word_weights(
    field_counts: DataFrame, max_words: int = CLOUD_SIZE
) -> DataFrame:
    """Compute weights for the most frequent body words from `field_word_counts`, ignoring case."""
    lowercase_counts = (
        field_counts.filter(F.col("field") == "body")
        .groupBy(F.lower("word").alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return words.word_weights(lowercase_counts, max_words)


def summarize(posts: DataFrame, stop_words: DataFrame, **text_options: bool) -> Summary:
    """Summarise normalised posts in a single scan. See `field_word_counts` for `text_options`."""
    totals = materialize(_aggregate_chunks(posts, **text_options))
    upvotes = totals.filter(F.col("field") == "community").withColumnRenamed(
        "piece", "community"
    )
    word_counts = materialize(_word_counts(totals, stop_words))
    return Summary(
        mean_upvotes(upvotes),
        community_upvotes(upvotes),
        words.top_k_words(word_counts, TOP_WORDS, ["field"]),
        body_word_weights(word_counts),
    )
