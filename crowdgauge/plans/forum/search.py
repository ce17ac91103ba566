"""A persisted inverted index of forum posts, with BM25 keyword search."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions import text
from crowdgauge.operators.ranking import top_k_per_group
from crowdgauge.operators.stop_words import remove_stop_words_from_arrays
from crowdgauge.plans.forum.posts import get_latest_fetches
from crowdgauge.sources.scratch import temporary_tables
from crowdgauge.sources.snapshots import Snapshot
from crowdgauge.sources.tables import literal_table

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75
_POSTING_SCHEMA = "word string, post_id bigint, length int, occurrences bigint"
# Keep Parquet pages small, because a search reads at least one full page per term in every file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


def _extract_terms(column: Column | str) -> Column:
    return F.transform(text.words(column), lambda word: F.lower(word))


def _build_postings(posts: DataFrame) -> DataFrame:
    """Convert (post_id, words, length) rows into one posting per post and distinct word.

    Each post is a single row, so term frequencies need no shuffle: they are the run lengths in
    the sorted word array.
    """

    def is_run_boundary(index: Column) -> Column:
        return ~F.get("words", index).eqNullSafe(F.get("words", index - 1))

    term_freq = (F.col("end") - F.col("start")).cast("bigint").alias("occurrences")
    return (
        posts.withColumn("words", F.sort_array("words"))
        .withColumn(
            "changes", F.filter(F.sequence(F.lit(0), "length"), is_run_boundary)
        )
        .select("*", F.inline(text.adjacent_pairs(F.col("changes"), "start", "end")))
        .select(F.get("words", "start").alias("word"), "post_id", "length", term_freq)
    )


@dataclass(frozen=True)
class PostIndex:
    """Inverted index at `path`. Each postings file is sorted by word to enable data skipping."""

    spark: SparkSession
    path: str

    def rebuild(self, submissions: DataFrame, stop_words: DataFrame) -> None:
        """Index the title and body of each post's latest fetch, replacing the index atomically."""
        words = _extract_terms(F.concat_ws(" ", "title", "selftext")).alias("words")
        tokenized = get_latest_fetches(submissions).select("post_id", words)
        with temporary_tables(
            self.spark
        ) as checkpoint, self._snapshot().replacement() as index_dir:
            posts = checkpoint(
                remove_stop_words_from_arrays(tokenized, stop_words, ["words"])
            )
            posts = posts.withColumn("length", F.size("words"))
            postings = _build_postings(posts).sortWithinPartitions("word", "post_id")
            stats = posts.agg(
                F.count("*").alias("posts"), F.avg("length").alias("mean_length")
            )
            postings.write.options(**_SMALL_PAGE_OPTIONS).mode("overwrite").parquet(
                f"{index_dir}/postings"
            )
            stats.write.mode("overwrite").parquet(f"{index_dir}/totals")

    def search(self, keywords: Sequence[str], limit: int) -> DataFrame:
        """Return (keyword, position, post_id, relevance) for the top `limit` posts per keyword.

        A post matches if it contains any term of the keyword, ignoring case. Ties are broken by
        lowest post ID.
        """
        index_dir = self._snapshot().current()
        num_posts, mean_length = self.spark.read.parquet(f"{index_dir}/totals").first()
        queries = literal_table(
            self.spark, ([keyword] for keyword in keywords), "keyword string"
        )
        terms = queries.select(
            "keyword", F.explode(_extract_terms("keyword")).alias("word")
        ).distinct()
        postings = self.spark.read.schema(_POSTING_SCHEMA).parquet(
            f"{index_dir}/postings"
        )
        postings = postings.filter(
            F.col("word").isin([term.word for term in terms.collect()])
        )

        doc_freq = F.col("count")
        term_freq = F.col("occurrences")
        idf = F.log(1 + (num_posts - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - _BM25_B + _BM25_B * F.col("length") / mean_length
        tf_weight = (_BM25_K1 + 1) * term_freq / (term_freq + _BM25_K1 * length_norm)
        # Small enough to broadcast: one row per term of each keyword.
        term_stats = F.broadcast(terms.join(postings.groupBy("word").count(), "word"))
        scored = (
            postings.join(term_stats, "word")
            .groupBy("keyword", "post_id")
            .agg(F.round(F.sum(idf * tf_weight), 6).alias("relevance"))
        )
        ranked = top_k_per_group(
            scored, ["keyword"], [F.desc("relevance"), "post_id"], limit
        )
        return ranked.select("keyword", "position", "post_id", "relevance")

    def _snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.path)
