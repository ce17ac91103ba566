"""Word cloud terms, with case and plural normalization and collocation detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators import words
from crowdgauge.operators.joins import lookup_joins
from crowdgauge.plans.forum.vocabulary import CLOUD_SIZE
from crowdgauge.session import run_concurrently
from crowdgauge.sources.scratch import materialize

# In a large corpus even a weak association scores high, so a phrase must also account for at
# least this share of the occurrences of its less frequent word.
_MIN_PHRASE_SHARE = 0.2


def compute_cloud_terms(
    posts: DataFrame,
    text: Column | str,
    stop_words: DataFrame,
    size: int = CLOUD_SIZE,
    min_phrase_score: float = 30.0,
) -> DataFrame:
    """Return (position, term, kind, occurrences, weight) for the `size` most frequent terms.

    Numeric tokens are excluded. A bigram becomes one term of kind 'phrase' if its log-likelihood
    ratio exceeds `min_phrase_score`; its occurrences are then subtracted from both words' counts.
    """
    vocabulary, bigrams = run_concurrently(
        posts.sparkSession,
        lambda: materialize(
            _build_vocabulary(words.count_words(posts, text, stop_words))
        ),
        lambda: materialize(words.count_bigrams(posts, text, stop_words)),
    )
    phrases = materialize(_find_collocations(bigrams, vocabulary, min_phrase_score))
    count_adjustments = phrases.select(
        F.explode(F.array("first_term", "second_term")).alias("term"),
        (-F.col("occurrences")).alias("occurrences"),
    )
    unigram_counts = (
        vocabulary.select("term", "occurrences")
        .unionByName(count_adjustments)
        .groupBy(F.col("term").alias("word"))
        .agg(F.lit("word").alias("kind"), F.sum("occurrences").alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )
    phrase_counts = phrases.select(
        F.concat_ws(" ", "first_term", "second_term").alias("word"),
        F.lit("phrase").alias("kind"),
        "occurrences",
    )
    return words.word_weights(
        unigram_counts.unionByName(phrase_counts), size
    ).withColumnRenamed("word", "term")


def _build_vocabulary(word_counts: DataFrame) -> DataFrame:
    """Map each lower-case `word` to its normalized `term`, with occurrence counts for both.

    A word ending in a single 's' is treated as a plural if it also occurs without the 's'. Each
    term uses the most frequent spelling of its singular form.
    """
    top_spelling = F.min(F.struct(-F.col("occurrences"), "word"))["word"]
    case_folded = materialize(
        word_counts.filter(~F.col("word").rlike(r"\A\p{N}+\z"))
        .groupBy(F.lower("word").alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"), top_spelling.alias("spelling"))
    )
    singular = F.when(
        F.col("word").rlike(r"[^s]s\z"), F.left("word", F.length("word") - 1)
    )
    stems = case_folded.select(
        F.col("word").alias("stem"), F.col("spelling").alias("stem_spelling")
    )
    return (
        case_folded.withColumn("stem", F.coalesce(singular, "word"))
        .join(stems, "stem", "left")
        .select(
            "word", F.coalesce("stem_spelling", "spelling").alias("term"), "occurrences"
        )
        .withColumn("term_count", F.sum("occurrences").over(Window.partitionBy("term")))
    )


def _find_collocations(
    bigrams: DataFrame, vocabulary: DataFrame, min_score: float
) -> DataFrame:
    terms = vocabulary.select("word", "term", "term_count")
    term_lookups = {
        f"{side}_word": terms.toDF(f"{side}_word", f"{side}_term", f"{side}_count")
        for side in ("first", "second")
    }
    counts = (
        lookup_joins(bigrams, term_lookups)
        .groupBy("first_term", "second_term", "first_count", "second_count")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("total", vocabulary.agg(F.sum("occurrences")).scalar())
    )
    count_columns = ("occurrences", "first_count", "second_count", "total")
    joint, first, second, total = (F.col(name).cast("double") for name in count_columns)
    meets_min_share = joint >= _MIN_PHRASE_SHARE * F.least(first, second)
    is_candidate = meets_min_share & (joint * total > first * second)
    collocations = counts.filter(
        is_candidate & (_log_likelihood_ratio(joint, first, second, total) > min_score)
    )
    return collocations.select("first_term", "second_term", "occurrences")


def _log_likelihood_ratio(
    joint: Column, first: Column, second: Column, total: Column
) -> Column:
    """Return G-squared for a 2x2 contingency table (Dunning, Computational Linguistics 1993)."""

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.ln(count / total)).otherwise(0)
            for count in counts
        )

    joint_ll = log_likelihood(
        joint, first - joint, second - joint, total - first - second + joint
    )
    return 2 * (
        joint_ll
        - log_likelihood(first, total - first)
        - log_likelihood(second, total - second)
    )
