"""Stop word removal, using a stop word table with a lower-case `word` column.

Short lists are inlined in the filter expression to avoid a join or shuffle. Lists longer than
INLINE_LIMIT use an anti join instead.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import literal_table

INLINE_LIMIT = 5000


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's English stop words, split on apostrophes to match how text is tokenized."""
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = sorted({token for word in default_words for token in word.split("'")})
    return literal_table(spark, ([token] for token in tokens), "word string")


def _collect_if_small(stop_words: DataFrame) -> list[str] | None:
    words = [row.word for row in stop_words.take(INLINE_LIMIT + 1)]
    return words if len(words) <= INLINE_LIMIT else None


def filter_stop_word_rows(
    df: DataFrame, stop_words: DataFrame, *word_cols: Column
) -> DataFrame:
    """Drop rows with a stop word in any of `word_cols`, which must be non-null and lower-case."""
    inline_words = _collect_if_small(stop_words)
    for word in word_cols:
        if inline_words is None:
            keyed = df.withColumn("_word", word)
            stop_keys = stop_words.select("word").toDF("_word")
            df = lookup_join(keyed, stop_keys, ["_word"], "left_anti").drop("_word")
        else:
            df = df.filter(~word.isin(inline_words))
    return df


def remove_stop_words_from_arrays(
    df: DataFrame, stop_words: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Remove stop words from arrays case-insensitively, preserving order, case and duplicates."""
    inline_words = _collect_if_small(stop_words)
    for name in columns:
        if inline_words is None:
            df = _remove_stop_words_by_join(df, stop_words, name)
        else:
            df = df.withColumn(
                name, F.filter(name, lambda word: ~F.lower(word).isin(inline_words))
            )
    return df


def _remove_stop_words_by_join(
    df: DataFrame, stop_words: DataFrame, column: str
) -> DataFrame:
    """Explode and filter each distinct array once, then join the result back to the input rows."""
    keyed = materialize(df.withColumn("_digest", F.sha2(F.to_json(column), 256)))
    distinct_arrays = keyed.select("_digest", column).dropDuplicates(["_digest"])
    tokens = distinct_arrays.select(
        "_digest", F.posexplode(column).alias("place", "word")
    )
    filtered_arrays = (
        filter_stop_word_rows(tokens, stop_words, F.lower("word"))
        .groupBy("_digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "_kept"
            )
        )
    )
    joined = lookup_join(keyed, filtered_arrays, ["_digest"], "left", fits=False)
    return joined.withColumn(column, F.coalesce("_kept", F.slice(column, 1, 0))).select(
        df.columns
    )
