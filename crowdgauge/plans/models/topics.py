"""Extract topics from forum posts with latent Dirichlet allocation (LDA)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions import text
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.stop_words import filter_stop_word_rows
from crowdgauge.plans.forum.posts import get_latest_fetches
from crowdgauge.plans.models import lda
from crowdgauge.plans.models.features import index_features, assemble_sparse_vectors
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import literal_table

# Placeholders that the forum substitutes for a removed or deleted post body.
_DELETED_BODY_MARKERS = ("[removed]", "[deleted]")
_MIN_POSTS_PER_WORD = 5
_TOPIC_SCHEMA = "topic int, leading_words string"


class Topics(NamedTuple):
    """`themes` has (topic, leading_words), and `mixes` has (post_id, topic, share)."""

    themes: DataFrame
    mixes: DataFrame

    def joined(self) -> DataFrame:
        """Join each post's topic shares with the top words of each topic."""
        joined_df = self.mixes.join(F.broadcast(self.themes), "topic")
        return joined_df.select("post_id", "topic", "share", "leading_words")


def fit_post_topics(
    submissions: DataFrame,
    stop_words: DataFrame,
    topics: int = 10,
    num_top_words: int = 10,
    iterations: int = 20,
    seed: int = 1,
) -> Topics:
    """Fit an LDA model with `topics` topics on titles and bodies. Each post's shares sum to 1.

    Every iteration scans all posts. A post with no vocabulary words gets a uniform distribution.
    """
    spark = submissions.sparkSession
    body = F.when(~F.col("selftext").isin(*_DELETED_BODY_MARKERS), F.col("selftext"))
    words = text.words(F.lower(F.concat_ws(" ", "title", body)))
    posts = materialize(
        get_latest_fetches(submissions).select("post_id", words.alias("words"))
    )
    vocabulary = index_features(_select_informative_words(posts, stop_words))

    shares = F.array_repeat(F.lit(1 / topics), topics)
    topic_words = literal_table(
        spark, ((topic, "") for topic in range(topics)), _TOPIC_SCHEMA
    )
    if vocab_size := vocabulary.count():
        grouped_words = posts.select(
            "post_id", F.explode("words").alias("word")
        ).groupBy("post_id", "word")
        entries = lookup_join(
            grouped_words.agg(F.count("*").alias("value")), vocabulary, ["word"]
        )
        posts = assemble_sparse_vectors(
            posts.select("post_id"), entries, ["post_id"], vocab_size
        )
        topics_matrix = lda.fit(posts, topics, iterations, seed)
        topic_words = _decode_topic_words(
            _describe_topics(spark, topics_matrix, num_top_words), vocabulary
        )
        posts = lda.with_topic_distributions(posts, topics_matrix)
        shares = F.when(F.array_max("mix") > 0, F.col("mix")).otherwise(shares)

    distributions = posts.select("post_id", shares.alias("shares")).select(
        "post_id", F.posexplode_outer("shares").alias("topic", "share")
    )
    return Topics(
        *(
            df.withColumn("topic", F.col("topic") + 1)
            for df in (topic_words, distributions)
        )
    )


def _select_informative_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the words within the document frequency bounds, excluding numbers and stop words."""
    doc_freqs = (
        posts.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    in_freq_range = F.col("count").between(_MIN_POSTS_PER_WORD, posts.count() / 4)
    candidate_words = doc_freqs.filter(in_freq_range & F.col("word").rlike(r"\p{L}"))
    return filter_stop_word_rows(candidate_words, stop_words, F.col("word")).select(
        "word"
    )


def _describe_topics(
    spark: SparkSession, topics_matrix: np.ndarray, num_top_words: int
) -> DataFrame:
    """Return the vocabulary indices of each topic's top words, by descending weight."""
    word_indices = np.argsort(-topics_matrix, axis=0, kind="stable")[:num_top_words]
    return literal_table(
        spark, enumerate(word_indices.T.tolist()), "topic int, slots array<int>"
    )


def _decode_topic_words(
    top_word_indices: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Map each topic's top word indices back to a space-separated string of words."""
    ranked_indices = top_word_indices.select(
        "topic", F.posexplode("slots").alias("place", "slot")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    by_topic = vocabulary.join(F.broadcast(ranked_indices), "slot").groupBy("topic")
    return materialize(
        by_topic.agg(F.array_join(sorted_words, " ").alias("leading_words"))
    )
