"""Score document likelihood with a unigram subword model and a word-count baseline.

The model samples pieces independently from an existing vocabulary until it emits the end token.
A text's probability is the sum over all its segmentations. Pieces never cross word boundaries, so
the sum factorizes over words and each distinct word's lattice is scored only once.

Frequent words are hot keys and necessarily few, so they are broadcast and looked up map-side.
All other words get their scores through a regular join.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.lattice import Lattice, PieceTrie
from crowdgauge.llm.words import Words
from crowdgauge.sources.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-document token.
_END_TOKEN = ""
_SUM_COLUMNS = ("n_known", "log_counts", "score")
_LATTICE_BYTES = 2**17
_BYTES_PER_FREQUENT_WORD = 32


def score_documents(
    docs: DataFrame,
    pieces: Mapping[bytes, float],
    training: Column,
    prior_strength: float = 10_000.0,
    max_broadcast_words: int = 2**21,
) -> DataFrame:
    """Return (doc_id, trained_on, n_tokens, n_known, train_tokens, base_score, score) per row.

    Tokens are the ASCII-lowercased words plus one end token. `score` is the text's log10
    probability under the lattice. Weights are initialized from `pieces`, which must include every
    single byte, and re-estimated once on the rows where `training` is true, with `pieces` as a
    prior worth `prior_strength` observations. `base_score` is the log10 probability under token
    counts with add-one smoothing, `train_tokens` is the total number of training tokens, and
    `n_known` is the number of the row's tokens seen in training.

    `max_broadcast_words` limits the broadcast size and does not affect results. Null and empty
    texts contain only the end token. Without training rows, the weights are unchanged. Rows with
    null or duplicate ids are preserved, and duplicate rows are each counted. Other columns are
    ignored.
    """
    texts = docs.select(
        "doc_id",
        training.eqNullSafe(True).alias("trained_on"),
        tasks.text_or_empty().alias("text"),
    )
    counts = materialize(
        tasks.map_texts(
            texts, _count_tokens, "word string, seen bigint, trained bigint"
        )
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )
    total_tokens, train_tokens, vocab_size, n_train_docs = counts.agg(
        F.zeroifnull(F.sum("seen")),
        F.zeroifnull(F.sum("trained")),
        F.count_if(F.col("trained") > 0),
        F.zeroifnull(F.sum(F.when(F.col("word") == _END_TOKEN, F.col("trained")))),
    ).first()

    words = counts.filter(F.col("word") != _END_TOKEN)
    trie = PieceTrie.of(list(pieces))
    prior = np.array(list(pieces.values()))
    piece_counts = (
        _expected_piece_counts(words, trie, np.log(prior)) + prior_strength * prior
    )
    normalizer = piece_counts.sum() + n_train_docs + 1
    scored_words = materialize(
        _with_scores(words, trie, np.log(piece_counts / normalizer))
    )

    is_frequent = _is_frequent(total_tokens / max_broadcast_words)
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + math.log10(n_train_docs + 1)
    return _sum_word_scores(texts, scored_words, is_frequent).select(
        "doc_id",
        "trained_on",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (F.col("score") + math.log10((n_train_docs + 1) / normalizer)).alias("score"),
    )


def _is_frequent(min_count: float) -> Column:
    """Flag the words to broadcast, using a frequency threshold that scales with word length.

    This bounds the broadcast size in bytes while preventing long frequent words, such as common
    URLs, from becoming hot keys in the join.
    """
    size_factor = F.ceil(F.octet_length("word") / _BYTES_PER_FREQUENT_WORD)
    return F.col("seen") > min_count * size_factor


def _count_tokens(batch: pa.RecordBatch) -> tasks.Columns:
    words = Words(pc.ascii_lower(batch["text"]))
    trained_on = batch["trained_on"].to_numpy(zero_copy_only=False)
    return {
        "word": pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
        "seen": np.append(np.bincount(words.ids), len(batch)),
        "trained": np.append(
            np.bincount(words.ids, trained_on[words.rows]), trained_on.sum()
        ),
    }


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for rows in tasks.slice_by_size(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        yield rows, Lattice(trie, words[rows])


def _expected_piece_counts(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Count each piece over all training words, weighting each segmentation by its probability."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        total = np.zeros(len(log_weights))
        for batch in batches:
            for rows, lattice in _build_lattices(trie, batch["word"]):
                total += lattice.expected_counts(
                    log_weights, batch["trained"][rows].to_numpy()
                )
        yield {"piece": np.flatnonzero(total), "uses": total[total > 0]}

    train_words = words.filter(F.col("trained") > 0).select("word", "trained")
    partial_sums = tasks.map_partitions(
        train_words, count_partition, "piece int, uses double"
    )
    piece_counts = np.zeros(len(log_weights))
    for piece, total in partial_sums.groupBy("piece").sum("uses").collect():
        piece_counts[piece] = total
    return piece_counts


def _with_scores(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> DataFrame:
    """Compute each word's per-occurrence contribution to the document-level sums."""

    def score_batch(word_batch: pa.Array) -> tasks.Columns:
        log_probs = [
            lattice.log_marginals(log_weights)
            for _, lattice in _build_lattices(trie, word_batch)
        ]
        return {"score": np.concatenate(log_probs) / math.log(10)}

    return tasks.add_columns(words, score_batch, "score double", F.col("word")).select(
        "word",
        "seen",
        (F.col("trained") > 0).cast("bigint").alias("n_known"),
        F.log10(F.col("trained") + 1).alias("log_counts"),
        "score",
    )


def _sum_word_scores(
    texts: DataFrame, scored_words: DataFrame, is_frequent: Column
) -> DataFrame:
    """Return each row's `n_words` and its scores summed over both frequent and rare words."""
    lookup = (
        scored_words.filter(is_frequent)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)

    def sum_frequent_scores(batch: pa.Array) -> tasks.Columns:
        words = Words(pc.ascii_lower(batch))
        indices = pc.index_in(words.vocabulary, broadcast_lookup.value["word"])
        values = broadcast_lookup.value.select(_SUM_COLUMNS).take(indices)
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.ids]
        rare = words.vocabulary.take(words.ids[is_rare])
        return {
            name: words.sum_by_text(values[name].fill_null(0).to_numpy()[words.ids])
            for name in _SUM_COLUMNS
        } | {
            "n_words": words.counts,
            "rare": tasks.list_array(words.sum_by_text(is_rare), rare),
        }

    schema = "n_words bigint, n_known bigint, log_counts double, score double, rare array<string>"
    frequent_sums = materialize(
        tasks.add_columns(texts, sum_frequent_scores, schema, F.col("text"))
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        frequent_sums.select("row", F.explode("rare").alias("word"))
        .join(scored_words.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return frequent_sums.join(rare_sums, "row", "left").withColumns(totals)
