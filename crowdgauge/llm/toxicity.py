"""Score toxicity from the clauses matched by the abuse grammar, calibrated on labels.

Training uses all labelled rows to learn insults missing from the lexicon and to fit a logistic
regression on clause features. Scoring requires no shuffle unless the learned insults are too
large to broadcast, in which case they are joined to the tokens of each text.

Built-in abuse is scored by its most severe clause, regardless of text length. A learned insult may
also have a harmless meaning, so the clause density needed to flag a text is fitted from the labels.
"""

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.abuse_grammar import WORD_TOKEN, Grammar, folded
from crowdgauge.llm.labels import join_labels
from crowdgauge.llm.minhash import CirculantMinHash, Shingles
from crowdgauge.llm.words import Words, first_occurrence_mask, factorize
from crowdgauge.operators.joins import add_lookup_columns, fits_broadcast, lookup_join
from crowdgauge.sources.scratch import Checkpointer, materialize, temporary_tables

# Default intercept and feature coefficients without labels: a single insult scores 0.6, and one
# directed at the reader scores 0.8.
_PRIOR_CURVE = (-3.0, 4.5, 0.0, 4.5)
_PRIOR_PRECISION = 0.05
_MAX_NEWTON_STEPS = 100
_GRID_STEP = 0.025
# Pseudocount added to the text length, so one word in a very short text does not inflate density.
_PRIOR_CHARS = 200

# A new insult needs this many independent toxic occurrences above a multiple of its clean rate.
_MIN_OCCURRENCES = 5
_MIN_RATE_RATIO = 20
# Minimum log-likelihood ratio against the null hypothesis of equal rates under both labels.
_MIN_EVIDENCE = math.log(10_000)
# Stems aggregate word counts, so they need more occurrences, in several forms from several texts.
_STEM_LENGTHS = range(3, 9)
_STEM_COUNT_FACTOR = 2
_MIN_STEM_EXAMPLES = 3
# Tuned for recall: even loose near-duplicates almost always share an LSH band.
_DEDUP_MINHASH = CirculantMinHash(bands=20, rows_per_band=3)

_CLAUSES_SCHEMA = "clauses array<struct<start: bigint, end: bigint, weight: double, learned: boolean>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse grammar and the logistic regression that maps its matches to a probability.

    If the learned insults are too large to broadcast with the grammar, they are stored in
    `insults`, a scratch table of (word, is_stem) that persists until the application ends.
    """

    grammar: Grammar = field(default_factory=Grammar)
    curve: tuple[float, ...] = _PRIOR_CURVE
    insults: DataFrame | None = None

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> "ToxicityModel":
        """Fit on the documents in `labels` (doc_id, toxic); return the default model if none."""
        examples_df = join_labels(docs.select("doc_id", "text"), labels, "toxic")
        with temporary_tables(docs.sparkSession) as checkpoint:
            indexed_df = examples_df.withColumn("row", F.monotonically_increasing_id())
            clauses_df = checkpoint(_with_clauses(indexed_df, Grammar()))
            insults = checkpoint(_learn_insults(clauses_df, checkpoint))
            if insults.isEmpty():
                return cls(curve=_fit_logistic_regression(clauses_df))
            if fits_broadcast(insults):
                model = cls(_build_grammar(insults.toArrow()))
            else:
                model = cls(insults=materialize(insults))
            return replace(
                model, curve=_fit_logistic_regression(model._match(clauses_df))
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the matched `clauses` and `score`, the probability that `text` is toxic.

        The score depends only on `text`, which is never truncated. Null and empty texts score the
        same as any text without abuse. All rows are preserved, including duplicates. Existing
        `clauses` and `score` columns are replaced.
        """
        intercept, *coefs = self.curve
        log_odds = intercept + sum(
            coef * feature for coef, feature in zip(coefs, _build_features())
        )
        return self._match(docs).withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def _match(self, docs: DataFrame) -> DataFrame:
        if self.insults is None:
            return _with_clauses(docs, self.grammar)
        return _with_joined_clauses(docs, self.insults)


def _build_grammar(insults: pa.Table) -> Grammar:
    words = insults["word"]
    is_stem = insults["is_stem"]
    return Grammar(
        words.filter(pc.invert(is_stem)).to_pylist(), words.filter(is_stem).to_pylist()
    )


def _extract_clauses(texts: pa.Array, grammar: Grammar) -> tasks.Columns:
    return {"clauses": [grammar.abusive_clauses(text) for text in texts.to_pylist()]}


def _with_clauses(docs: DataFrame, grammar: Grammar) -> DataFrame:
    match_batch = partial(_extract_clauses, grammar=grammar)
    return tasks.add_columns(docs, match_batch, _CLAUSES_SCHEMA, tasks.text_or_empty())


def _with_joined_clauses(docs: DataFrame, insults: DataFrame) -> DataFrame:
    """Add `clauses`, building each batch's grammar from only the insults joined to its tokens."""

    def match_batch(texts: pa.Array, entries: pa.Array) -> tasks.Columns:
        batch_insults = pa.table(entries.flatten().flatten(), names=["word", "is_stem"])
        return _extract_clauses(texts, _build_grammar(batch_insults))

    key_col = tasks.temp_column_name()
    entries_col = tasks.temp_column_name()
    text = tasks.text_or_empty()
    digest = F.unhex(F.sha2(text, 256))
    candidates_df = _insults_per_text(
        docs.select(digest.alias("digest"), text.alias("text")), insults
    )
    joined_df = add_lookup_columns(
        docs.withColumn(key_col, digest),
        candidates_df.toDF(key_col, entries_col),
        [key_col],
    )
    return tasks.add_columns(
        joined_df, match_batch, _CLAUSES_SCHEMA, text, F.col(entries_col)
    ).drop(key_col, entries_col)


def _insults_per_text(texts: DataFrame, insults: DataFrame) -> DataFrame:
    """Materialize (digest, entries): the candidate `insults` rows for each text that has any."""

    def extract_distinct_tokens(batch: pa.RecordBatch) -> tasks.Columns:
        words, is_first = _mark_first_occurrences(batch)
        counts = np.bincount(words.rows[is_first], minlength=len(batch))
        tokens = tasks.list_array(counts, words.vocabulary.take(words.ids[is_first]))
        return {"digest": batch["digest"], "tokens": tokens}

    tokenized_df = tasks.map_texts(
        texts, extract_distinct_tokens, "digest binary, tokens array<string>"
    )
    tokens_df = tokenized_df.select("digest", F.explode("tokens").alias("token"))
    prefixes = (
        F.substring("token", 1, length) for length in range(1, _STEM_LENGTHS.stop)
    )
    token_keys = F.explode(F.array_distinct(F.array("token", *prefixes)))
    # A stem may extend past an apostrophe that ends the token, so join on the part before it.
    insult_key = F.when(F.col("is_stem"), F.substring_index("word", "'", 1)).otherwise(
        F.col("word")
    )
    with temporary_tables(texts.sparkSession) as checkpoint:
        vocabulary_df = checkpoint(tokens_df.select("token").distinct()).withColumn(
            "key", token_keys
        )
        token_insults_df = (
            lookup_join(vocabulary_df, insults.withColumn("key", insult_key), ["key"])
            .filter(F.col("is_stem") | (F.col("word") == F.col("token")))
            .select("token", F.struct("word", "is_stem").alias("entry"))
        )
        matches_df = lookup_join(tokens_df, checkpoint(token_insults_df), ["token"])
        return materialize(
            matches_df.groupBy("digest").agg(F.collect_set("entry").alias("entries"))
        )


def _build_features() -> list[Column]:
    """Return the severity of built-in clauses, and the severity and density of learned clauses."""
    builtin_weights = F.filter("clauses", lambda clause: ~clause.learned)["weight"]
    learned_weights = F.filter("clauses", lambda clause: clause.learned)["weight"]
    return [
        _severity(builtin_weights),
        _severity(learned_weights),
        _density(learned_weights),
    ]


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def _severity(weights: Column) -> Column:
    """Score clauses from 0 to 1 by their maximum weight, with diminishing returns for the rest."""
    max_weight = F.zeroifnull(F.array_max(weights))
    return F.tanh(max_weight * (1 + F.log1p(_sum_weights(weights) - max_weight) / 4))


def _density(weights: Column) -> Column:
    """Return the total clause weight per 1,000 characters of text, on a log scale."""
    per_thousand = 1000 * _sum_weights(weights) / (F.length("text") + _PRIOR_CHARS)
    return F.when(F.size(weights) > 0, F.log1p(per_thousand)).otherwise(0.0)


def _learn_insults(clauses_df: DataFrame, checkpoint: Checkpointer) -> DataFrame:
    """Find words and stems that separate toxic from clean examples among those with no clauses.

    Near-duplicate texts count once, as do occurrences followed by the same words, so that benign
    words in spam are not learned. Returns every significant term as (word, is_stem), with no limit.
    """
    unmatched_df = clauses_df.filter(F.size("clauses") == 0).withColumn(
        "text", tasks.text_or_empty()
    )
    word_counts_df = checkpoint(
        _count_by_word(_drop_near_duplicates(unmatched_df, checkpoint))
    )
    toxic_total, clean_total = (
        total or 0
        for total in word_counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    baseline_odds = (toxic_total + 1) / (clean_total + 1)

    def filter_significant(counts_df: DataFrame, is_stem: bool) -> DataFrame:
        factor = _STEM_COUNT_FACTOR if is_stem else 1
        significant_df = counts_df.filter(
            _is_significant(
                baseline_odds, factor * _MIN_OCCURRENCES, factor * _MIN_EVIDENCE
            )
        )
        return significant_df.select("word", F.lit(is_stem).alias("is_stem"))

    return filter_significant(word_counts_df, is_stem=False).unionByName(
        filter_significant(_count_by_stem(word_counts_df), is_stem=True)
    )


def _is_significant(
    baseline_odds: float, min_occurrences: float, min_evidence: float
) -> Column:
    """Test whether a word's `toxic` count is significantly high relative to its `clean` count.

    A benign word has `baseline_odds` toxic occurrences per clean one. With fewer clean texts,
    absence from them is weaker evidence, so the likelihood-ratio test needs more toxic occurrences.
    """
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_ratio_term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_share)
        ).otherwise(0.0)

    log_likelihood_ratio = log_ratio_term(
        toxic, baseline_odds / (1 + baseline_odds)
    ) + log_ratio_term(clean, 1 / (1 + baseline_odds))
    return (toxic >= min_occurrences + _MIN_RATE_RATIO * baseline_odds * clean) & (
        log_likelihood_ratio >= min_evidence
    )


def _count_by_word(examples_df: DataFrame) -> DataFrame:
    """Return (word, toxic, clean, witness); `witness` is the ID of a toxic text with the word."""
    toxic_df, clean_df = (
        examples_df.filter(F.col("label") == label) for label in (1, 0)
    )
    toxic_texts_df = toxic_df.select("doc_id", "text")
    toxic_counts_df = (
        tasks.map_texts(
            toxic_texts_df,
            _first_contexts,
            "doc_id bigint, word string, context bigint",
        )
        .groupBy("word", "context")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("word")
        .agg(
            F.count("*").alias("toxic"), F.min_by("doc_id", "context").alias("witness")
        )
    )
    clean_counts_df = (
        tasks.map_texts(
            clean_df.select("text"), _document_frequencies, "word string, texts bigint"
        )
        .groupBy("word")
        .agg(F.sum("texts").alias("clean"))
    )
    return toxic_counts_df.join(clean_counts_df, "word", "full").fillna(
        0, ["toxic", "clean"]
    )


def _count_by_stem(word_counts_df: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix, since inflection spreads an insult over many rare forms."""
    length = F.explode(F.lit(list(_STEM_LENGTHS)))
    return (
        word_counts_df.withColumn("length", length)
        .filter(F.col("length") <= F.length("word"))
        .groupBy(F.left("word", "length").alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_distinct("witness").alias("witnesses"),
        )
        .filter(F.col("witnesses") >= _MIN_STEM_EXAMPLES)
    )


def _drop_near_duplicates(
    examples_df: DataFrame, checkpoint: Checkpointer
) -> DataFrame:
    """Keep the examples that rank first by (doc_id, row) in all of their MinHash bands.

    Deduplication is per label: a clean text with an insult added is evidence, not a duplicate.
    """

    def compute_band_keys(batch: pa.RecordBatch) -> tasks.Columns:
        keys = _DEDUP_MINHASH.band_keys(Shingles(batch["text"], 3).hashed_sets())
        id_columns = {
            name: batch[name].to_numpy().repeat(keys.shape[1])
            for name in ("doc_id", "row")
        }
        return id_columns | {
            "band": (keys ^ batch["label"].to_numpy()[:, None]).ravel()
        }

    texts = examples_df.select("doc_id", "row", "label", "text")
    canonical_df = (
        tasks.map_texts(
            texts, compute_band_keys, "doc_id bigint, row bigint, band bigint"
        )
        .groupBy("band")
        .agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
        .filter(F.col("count") >= _DEDUP_MINHASH.bands)
    )
    return lookup_join(
        examples_df, checkpoint(canonical_df.select("row")), ["row"], "left_semi"
    )


def _mark_first_occurrences(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Tokenize texts as the grammar does, and flag each word's first occurrence in its text."""
    tokens = (WORD_TOKEN.findall(folded(text)) for text in batch["text"].to_pylist())
    words = Words(pa.array(map(" ".join, tokens), pa.string()))
    return words, first_occurrence_mask(factorize(words.rows << 32 | words.ids))


def _first_contexts(batch: pa.RecordBatch) -> tasks.Columns:
    words, is_first = _mark_first_occurrences(batch)
    context_hashes = words.window_hashes(3)[is_first].view(np.int64)
    return {
        "doc_id": batch["doc_id"].to_numpy()[words.rows[is_first]],
        "word": words.vocabulary.take(words.ids[is_first]),
        "context": context_hashes,
    }


def _document_frequencies(batch: pa.RecordBatch) -> tasks.Columns:
    words, is_first = _mark_first_occurrences(batch)
    return {"word": words.vocabulary, "texts": np.bincount(words.ids[is_first])}


def _fit_logistic_regression(clauses_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression to label counts over binned features, using damped Newton steps."""
    grouped = clauses_df.groupBy(
        *(F.round(feature / _GRID_STEP) for feature in _build_features())
    )
    counts = np.array(
        sorted(grouped.agg(F.count("*"), F.sum("label")).collect()), float
    )
    *feature_bins, n_examples, n_toxic = counts.reshape(-1, len(_PRIOR_CURVE) + 1).T
    features = np.column_stack(
        [np.ones_like(n_examples), *(bins * _GRID_STEP for bins in feature_bins)]
    )
    coefs = np.array(_PRIOR_CURVE)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (n_toxic - n_examples * probs) - _PRIOR_PRECISION * (
            coefs - _PRIOR_CURVE
        )
        hessian = (features.T * n_examples * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(coefs)), gradient
        )
        coefs += step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())
