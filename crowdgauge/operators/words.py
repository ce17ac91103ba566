"""Word and bigram counts for a text column, excluding stop words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions import text as texts
from crowdgauge.operators.ranking import top_k, top_k_per_group
from crowdgauge.operators.sketches import heavy_hitters
from crowdgauge.operators.stop_words import filter_stop_word_rows


def count_words(
    df: DataFrame,
    text: Column | str,
    stop_words: DataFrame,
    keys: Sequence[str] = (),
    *,
    lower_case: bool = False,
) -> DataFrame:
    """Return (*keys, word, occurrences), case-sensitive unless `lower_case` is set.

    Words never contain spaces, so space-delimited chunks are counted first, which is cheap. The
    word pattern and stop word filter then run only once per distinct chunk.
    """
    by_chunk = df.select(*keys, F.explode(F.split(text, " ")).alias("piece")).groupBy(
        *keys, "piece"
    )
    chunk_counts = by_chunk.agg(F.count("*").alias("occurrences"))
    return count_words_from_chunks(
        chunk_counts, stop_words, keys, lower_case=lower_case
    )


def count_words_from_chunks(
    chunk_counts: DataFrame,
    stop_words: DataFrame,
    keys: Sequence[str] = (),
    *,
    lower_case: bool = False,
) -> DataFrame:
    """Convert space-delimited chunk counts (*keys, piece, occurrences) to `count_words` output."""
    word = F.lower("word") if lower_case else F.col("word")
    counts = (
        chunk_counts.select(
            *keys, "occurrences", F.explode(texts.words("piece")).alias("word")
        )
        .groupBy(*keys, word.alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return filter_stop_word_rows(counts, stop_words, F.lower("word"))


def count_words_and_rows(
    df: DataFrame, text: Column | str, stop_words: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `count_words` output plus `row_count`, the number of rows containing each word.

    Each row's distinct words are prepended to its full word list, so one shuffle gives both counts.
    """
    tokens = (
        df.select(*keys, texts.words(text).alias("words"))
        .withColumn("once", F.array_distinct("words"))
        .select(
            *keys,
            F.size("once").alias("different"),
            F.concat("once", "words").alias("listed"),
        )
        .select(*keys, "different", F.posexplode_outer("listed").alias("place", "word"))
    )
    counts = tokens.groupBy(*keys, "word").agg(
        F.count_if(F.col("place") >= F.col("different")).alias("occurrences"),
        F.count_if(F.col("place") < F.col("different")).alias("row_count"),
    )
    return filter_stop_word_rows(
        counts.filter(F.col("occurrences") > 0), stop_words, F.lower("word")
    )


def count_bigrams(
    df: DataFrame, text: Column | str, stop_words: DataFrame
) -> DataFrame:
    """Return (first_word, second_word, occurrences) for lower-cased words separated by one space."""
    phrases = df.select(F.explode(texts.phrases(text)).alias("phrase"))
    tokenized = phrases.select(F.split(F.lower("phrase"), " ").alias("words"))
    bigrams = tokenized.select(
        F.inline(texts.adjacent_pairs(F.col("words"), "first_word", "second_word"))
    )
    filtered = filter_stop_word_rows(
        bigrams, stop_words, F.col("first_word"), F.col("second_word")
    )
    return filtered.groupBy("first_word", "second_word").agg(
        F.count("*").alias("occurrences")
    )


def top_k_words(counts: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's `k` most frequent words, ranked in `position` with ties broken by word."""
    order_by = [F.desc("occurrences"), "word"]
    return (
        top_k_per_group(counts, keys, order_by, k)
        if keys
        else top_k(counts, order_by, k)
    )


def word_weights(counts: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return `top_k_words` output plus `weight`, each word's count over its group's maximum."""
    max_count = F.max("occurrences").over(Window.partitionBy(*keys))
    return top_k_words(counts, k, keys).withColumn(
        "weight", F.col("occurrences") / max_count
    )


def find_heavy_hitter_words(
    df: DataFrame,
    text: Column | str,
    stop_words: DataFrame,
    min_share: float,
    error: float,
) -> DataFrame:
    """Return (word, occurrences, total_words) for the `heavy_hitters` among the words."""
    tokens = df.select(F.explode(texts.words(text)).alias("word"))
    filtered = filter_stop_word_rows(tokens, stop_words, F.lower("word"))
    return heavy_hitters(filtered, "word", min_share, error).toDF(
        "word", "occurrences", "total_words"
    )
