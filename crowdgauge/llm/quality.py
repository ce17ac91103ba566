"""Quality filtering: two fixed rules, then an isolation forest over the rules' statistics.

The texts are scanned once. All later steps use only a few statistics per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.isolation_forest import IsolationForest
from crowdgauge.llm.labels import join_labels
from crowdgauge.llm.words import (
    Words,
    window_coverage_mask,
    first_occurrence_mask,
    factorize,
)
from crowdgauge.sources.scratch import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_punctuated_words",
    "n_stutters",
)

# Pseudo-count of unique lines, so that one duplicate line in a short text has little weight.
_PRIOR_LINES = 10
_LONG_WORD_CHARS = 10
# Similar low-quality documents cluster together and would mask each other in a larger subsample.
_POINTS_PER_TREE = 48
_THRESHOLD_STEPS = 1000


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` counts, replacing columns of those names; all are 0 for null text.

    `word_chars` counts the code points in words and `n_symbols` the characters `#*$%&|<>`. Blank
    lines are ignored, and `n_dup_lines` counts lines equal to an earlier one.
    `n_repeat_words` counts words in trigrams that occur more than once in the text. Punctuated
    words end in a non-alphanumeric character, and `n_stutters` counts consecutive word repeats.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return tasks.add_columns(docs, _count, schema, tasks.text_or_empty())


def _count(texts: pa.Array) -> tasks.Columns:
    words = Words(texts)
    vocab_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]"),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_punctuated_words": pc.match_substring_regex(
            words.vocabulary, r"[^\pL\pM\pN]$"
        ),
    }
    word_stats = {
        name: values.to_numpy(zero_copy_only=False)[words.ids]
        for name, values in vocab_stats.items()
    }
    starts = np.flatnonzero(words.starts_window(3))
    trigram_ids = factorize((words.rows << 32 | words.window_numbers(3))[starts])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    word_stats["n_repeat_words"] = window_coverage_mask(
        repeated_starts, 3, len(words.ids)
    )
    word_stats["n_stutters"] = (words.ids == np.roll(words.ids, 1)) & (
        words.positions > 0
    )
    totals = {name: words.sum_by_text(values) for name, values in word_stats.items()}
    return {"n_words": words.counts} | totals | _count_lines(texts)


def _count_lines(texts: pa.Array) -> tasks.Columns:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    rows = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    is_first_occurrence = first_occurrence_mask(factorize(rows << 32 | line_ids))
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[~is_first_occurrence], minlength=len(texts)),
    }


def _build_features() -> Column:
    """Normalize the counts to ratios, so that length alone does not make a document anomalous."""
    word_count = F.greatest("n_words", F.lit(1))
    word_kinds = (
        "repeat_words",
        "upper_words",
        "letterless_words",
        "punctuated_words",
        "stutters",
    )
    return F.array(
        F.col("n_dup_lines") / (F.col("n_lines") + _PRIOR_LINES),
        F.col("word_chars") / (word_count * _LONG_WORD_CHARS),
        F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        *(F.col(f"n_{kind}") / word_count for kind in word_kinds),
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        sample_size: int = 20_000,
        n_trees: int = 400,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit on rows with `doc_id`, the rule statistics and a `label` that is 1 for good quality.

        The forest is trained unsupervised on at most `sample_size` rows, sampled by hash.
        The threshold minimizes misclassifications over all the examples.
        """
        # Downsample first so that each of many tasks does not send a full-sized sample of its own.
        sample_modulus = max(1, examples.count() // (2 * sample_size))
        sample = (
            examples.select(
                F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
                _build_features().alias("x"),
            )
            .filter(F.col("lot") % sample_modulus == 0)
            .orderBy("lot", "x")
            .limit(sample_size)
            .collect()
        )
        features = np.array([row.x for row in sample]) if sample else np.zeros((0, 0))
        forest = IsolationForest.grow(features, n_trees, _POINTS_PER_TREE, seed)
        return cls(forest, _best_threshold(_with_anomaly_score(examples, forest)))

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add an `anomaly` score from 0 to 1 and flag rows meeting the threshold as `anomalous`."""
        scored = _with_anomaly_score(statistics, self.forest)
        return scored.withColumn("anomalous", F.col("anomaly") >= self.threshold)


def _with_anomaly_score(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(features: pa.Array) -> tasks.Columns:
        return {
            "anomaly": forest.anomaly(
                features.flatten().to_numpy().reshape(len(features), -1)
            )
        }

    return tasks.add_columns(
        statistics, score_batch, "anomaly double", _build_features()
    )


def _best_threshold(scored: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, or infinity if none helps."""
    score_bin = F.floor(F.col("anomaly") * _THRESHOLD_STEPS)
    bad_minus_good = np.zeros(_THRESHOLD_STEPS + 1)
    for bin_index, net_count in (
        scored.groupBy(score_bin).agg(F.sum(1 - 2 * F.col("label"))).collect()
    ):
        bad_minus_good[bin_index] = net_count
    # A path of at least average length (score <= 0.5) is never anomalous, regardless of the labels.
    min_bin = _THRESHOLD_STEPS // 2 + 1
    gain = np.cumsum(bad_minus_good[::-1])[::-1][min_bin:]
    if gain.max() <= 0:
        return np.inf
    best_indices = np.flatnonzero(gain == gain.max())
    return float(min_bin + best_indices[len(best_indices) // 2]) / _THRESHOLD_STEPS


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, the rule statistics, `base_failed`, `anomaly` and `kept` for every row.

    A document fails the base rules with fewer than `min_words` words, as null and empty texts
    do, or with more than `max_repeat_percent` of them in repeated trigrams. The others are kept
    unless the forest flags them as anomalous. It is fitted on up to `sample_size` of those with
    an entry in `labels` (doc_id, quality). If none is labelled bad, the forest rejects nothing.

    Rows are scored independently, so rows with null or duplicate ids are preserved, and identical
    texts get identical results. Other columns are ignored, and empty input gives no rows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    statistics = materialize(
        rule_statistics(docs).select("doc_id", *STATISTICS)
    ).withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
    examples = join_labels(statistics.filter(~F.col("base_failed")), labels, "quality")
    scored = QualityModel.fit(examples, sample_size).judge(statistics)
    return scored.withColumn("kept", ~F.col("base_failed") & ~F.col("anomalous")).drop(
        "anomalous"
    )
