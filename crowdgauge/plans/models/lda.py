"""Latent Dirichlet allocation (LDA) by online variational Bayes, vectorized over blocks of posts.

Reproduces MLlib's `LDA(learningOffset=1, subsamplingRate=1)` with fixed priors, including its
random draws. MLlib runs inference one post at a time and repeats it each time a post is sampled.
Here each task deduplicates the sampled posts and infers hundreds at once, which is much faster.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
_GAMMA_SHAPE = 100.0
# MLlib uses this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1421925485
_CONVERGENCE_TOLERANCE = 1e-3
_EPSILON = 1e-100
# Approximate per-task limits: bytes of posts per batch, and word weights per block.
_BATCH_BYTES, _BLOCK_WEIGHTS = 2**25, 2**18
_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


class _BagOfWordsBatch(NamedTuple):
    """Flattened word indices and counts for a batch, with each post's offset and length."""

    starts: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray


def fit(posts: DataFrame, topics: int, iterations: int, seed: int) -> np.ndarray:
    """Fit the topics matrix (words as rows, topics as columns) on sparse `features`.

    Every iteration scans all posts and, as in MLlib, samples them with replacement, so each post
    is counted once on average.
    """
    spark = posts.sparkSession
    initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(posts.limit(1))
    topics_matrix = initial_model.topicsMatrix().toArray()
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()  # Skip the first value, which seeded the initial model.
    partition_ids = range(posts.rdd.getNumPartitions())
    bow_df = posts.select(
        F.monotonically_increasing_id().alias("post"), *_bag_of_words_columns()
    )

    for iteration in range(1, iterations + 1):
        sampled_df, gamma_seed = (
            bow_df.sample(True, 1.0, rng.nextLong()),
            rng.nextLong(),
        )
        initial_gammas = [
            _sample_initial_gamma(spark, topics, gamma_seed + index)
            for index in partition_ids
        ]
        expected_counts = _expected_word_topic_counts(
            sampled_df, _exp_dirichlet_expectation(topics_matrix), initial_gammas
        )
        if expected_counts.any():
            step_size = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            topics_matrix = (1 - step_size) * topics_matrix + step_size * (
                expected_counts + 1 / topics
            )
    return topics_matrix


def with_topic_distributions(posts: DataFrame, topics_matrix: np.ndarray) -> DataFrame:
    """Replace sparse `features` with `mix`: the topic distribution, or zeros for an empty post."""
    spark = posts.sparkSession
    topics = topics_matrix.shape[1]
    weights = spark.sparkContext.broadcast(_exp_dirichlet_expectation(topics_matrix))
    initial_gamma = _sample_initial_gamma(spark, topics, _INFERENCE_SEED)
    passthrough_cols = posts.drop("features").columns

    def append_distributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            bow = _to_bag_of_words(batch)
            gamma = _infer_topic_distributions(bow, weights.value, initial_gamma)
            distributions = (
                gamma / gamma.sum(axis=1, keepdims=True) * (bow.lengths > 0)[:, None]
            )
            offsets = np.arange(0, distributions.size + 1, topics, dtype=np.int32)
            distribution_array = pa.ListArray.from_arrays(
                offsets, distributions.ravel()
            )
            yield batch.select(passthrough_cols).append_column(
                "mix", distribution_array
            )

    schema = posts.drop("features").schema.add("mix", ArrayType(DoubleType()))
    return posts.select(*passthrough_cols, *_bag_of_words_columns()).mapInArrow(
        append_distributions, schema
    )


def _bag_of_words_columns() -> list[Column]:
    vector = F.unwrap_udt("features")
    return [vector["indices"].alias("slots"), vector["values"].alias("counts")]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that blocks can be filled with posts of equal length."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_bag_of_words(batch: pa.RecordBatch) -> _BagOfWordsBatch:
    lengths = batch["slots"].value_lengths().to_numpy()
    word_indices, counts = (
        batch[name].flatten().to_numpy() for name in ("slots", "counts")
    )
    return _BagOfWordsBatch(
        np.cumsum(lengths) - lengths, lengths, word_indices.astype(np.intp), counts
    )


def _sample_initial_gamma(spark: SparkSession, topics: int, seed: int) -> np.ndarray:
    """Sample the near-uniform initial gamma for inference, using the same RNG as MLlib."""
    generators = spark._jvm.org.apache.commons.math3.random
    distributions = spark._jvm.breeze.stats.distributions
    rng = generators.MersenneTwister()
    # The constructor would treat a small seed as a 32-bit int, producing a different sequence.
    generators.RandomDataGenerator(rng).reSeed(seed)
    gamma_dist = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    return np.array([gamma_dist.draw() for _ in range(topics)])


def _expected_word_topic_counts(
    sampled_df: DataFrame, weights: np.ndarray, initial_gammas: list[np.ndarray]
) -> np.ndarray:
    """Run the E-step: split each word occurrence across topics, then sum by word and topic."""
    model = sampled_df.sparkSession.sparkContext.broadcast((weights, initial_gammas))
    topic_cols = [f"topic_{topic}" for topic in range(weights.shape[1])]
    schema = ", ".join(["slot bigint", *(f"{name} double" for name in topic_cols)])
    partition_stats = sampled_df.mapInArrow(
        partial(_compute_partition_stats, model, topic_cols), schema
    )
    totals = partition_stats.groupBy("slot").sum(*topic_cols).toArrow()
    model.destroy()
    word_indices, *counts_by_topic = (column.to_numpy() for column in totals.columns)
    expected_counts = np.zeros(weights.shape)
    expected_counts[word_indices] = np.column_stack(counts_by_topic)
    return expected_counts


def _compute_partition_stats(
    model: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights, initial_gammas = model.value
    initial_gamma = initial_gammas[TaskContext.get().partitionId()]
    weights_by_topic = weights.T.copy()
    totals = np.zeros(weights_by_topic.shape)
    for batch in _coalesce_batches(batches):
        _, first_indices, sample_counts = np.unique(
            batch["post"], return_index=True, return_counts=True
        )
        bow = _to_bag_of_words(batch.take(first_indices))
        topic_weights = _exp_digamma(
            _infer_topic_distributions(bow, weights, initial_gamma).T.copy()
        )
        phi_norm = _EPSILON + sum(
            word_weights[bow.slots] * topic_weight.repeat(bow.lengths)
            for word_weights, topic_weight in zip(weights_by_topic, topic_weights)
        )
        scaled_counts = bow.counts * sample_counts.repeat(bow.lengths) / phi_norm
        # Avoid `np.add.at`: it is much slower on values derived from unpickled arrays, like these.
        for total, topic_weight in zip(totals, topic_weights):
            total += np.bincount(
                bow.slots, scaled_counts * topic_weight.repeat(bow.lengths), len(total)
            )
    word_indices = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        [word_indices, *(totals * weights_by_topic)[:, word_indices]], ["slot", *names]
    )


def _infer_topic_distributions(
    bow: _BagOfWordsBatch, weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Update each post's gamma (expected words per topic plus the prior) until it converges."""
    gamma = np.tile(start, (len(bow.lengths), 1))
    unconverged = np.argsort(bow.lengths, kind="stable")
    while len(unconverged):
        blocks = _split_into_blocks(
            unconverged, bow.lengths, _BLOCK_WEIGHTS // len(start)
        )
        unconverged = np.concatenate(
            [_update_block(bow, weights, gamma, block) for block in blocks]
        )
    return gamma


def _split_into_blocks(
    post_indices: np.ndarray, lengths: np.ndarray, max_words: int
) -> Iterator[np.ndarray]:
    """Split length-sorted posts into blocks that fit `max_words` when padded.

    A post longer than `max_words` gets its own block.
    """
    while len(post_indices):
        padded_sizes = lengths[post_indices] * np.arange(1, len(post_indices) + 1)
        block, post_indices = np.split(
            post_indices, [max(np.searchsorted(padded_sizes, max_words, "right"), 1)]
        )
        yield block


def _update_block(
    bow: _BagOfWordsBatch, weights: np.ndarray, gamma: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Update `gamma` in place until half the block converges; return the unconverged post indices.

    The caller repacks those into new blocks, so that a few slow posts do not delay a whole block.
    """
    lengths = bow.lengths[block, None]
    positions = np.arange(lengths.max())
    flat_indices = np.where(positions < lengths, bow.starts[block, None] + positions, 0)
    counts = np.where(positions < lengths, bow.counts[flat_indices], 0)[:, None]
    word_weights = (
        weights.take(bow.slots[flat_indices], axis=0).transpose(0, 2, 1).copy()
    )

    block_gamma = gamma[block]
    is_active = np.ones(len(block), bool)
    topics = gamma.shape[1]
    while 2 * np.count_nonzero(is_active) > len(block):
        topic_weights = _exp_digamma(block_gamma)
        scaled_counts = counts / (topic_weights[:, None] @ word_weights + _EPSILON)
        new_gamma = (
            topic_weights * (word_weights @ scaled_counts.transpose(0, 2, 1))[:, :, 0]
            + 1 / topics
        )
        mean_change = np.einsum("pt->p", np.abs(new_gamma - block_gamma)) / topics
        np.copyto(block_gamma, new_gamma, where=is_active[:, None])
        is_active &= mean_change > _CONVERGENCE_TOLERANCE
    gamma[block] = block_gamma
    return block[is_active]


def _exp_dirichlet_expectation(topics_matrix: np.ndarray) -> np.ndarray:
    """Return exp(E[log beta]), the geometric mean of each word's probability in each topic."""
    return np.ascontiguousarray(
        _exp_digamma(topics_matrix) / _exp_digamma(topics_matrix.sum(axis=0))
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the asymptotic series at x + 6.

    The recurrence terms 1/x + ... + 1/(x + 5) are subtracted as a single fraction.
    """
    shifted_x, endpoint_product = x + 6, x * (x + 5)
    inverse = 1 / shifted_x
    inverse_square = np.square(inverse)
    series = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    series -= 0.5 * inverse
    series -= (
        (2 * x + 5)
        * ((3 * endpoint_product + 20) * endpoint_product + 24)
        / (endpoint_product * (endpoint_product + 4) * (endpoint_product + 6))
    )
    # Match MLlib's digamma, which is low by this much (at most 3e-9); iterating amplifies the gap.
    inverse_square = 1 / np.square(np.maximum(x, x - np.floor(x) + 49))
    series -= np.square(inverse_square) * (1 / 60 - 1 / 126 * inverse_square)
    return shifted_x * np.exp(series, out=series)
