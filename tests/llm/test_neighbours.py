"""Test Hilbert keys, and approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdgauge.llm import queries
from crowdgauge.llm.hilbert import hilbert_keys
from crowdgauge.llm.neighbours import CurveIndex, nearest_neighbours
from crowdgauge.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.tables import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df, ids, vectors):
    ground_truth = brute_force.find_nearest_neighbours(
        ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0], 5
    )
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (q, r) for q in sorted(ground_truth) for r in range(1, 6)
    ]
    hits = (
        math.isclose(dict(ground_truth[row.query_id]).get(row.vec_id, 9), row.score)
        for row in rows
    )
    return sum(hits) / len(rows)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes, np.uint8).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(2 ** (axes * bits)))
    path = cells[:, np.argsort(keys)].astype(int)
    assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_recall_on_sample_embeddings(spark, medium_dir):
    ids, vectors, _ = zip(*read_table(spark, medium_dir, "embeddings").collect())
    assert (
        compute_recall(queries.similar_embeddings(spark, medium_dir), ids, vectors)
        >= 0.9
    )


def test_low_rank_vectors_reach_high_recall_with_small_window(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(6000, 6)) @ rng.normal(size=(6, 48))).tolist()
    vectors_df = table(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    index = CurveIndex.build(vectors_df, F.col("vec_id") % 50 == 0, curves=12)
    window = index.window_for(5, recall=0.98)
    assert window < 60
    assert compute_recall(index.search(5, window), list(range(6000)), vectors) >= 0.9


def test_search_is_exact_when_window_covers_all_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(2500, 16)).tolist()
    vectors_df = table(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    index = CurveIndex.build(vectors_df, F.col("vec_id") % 50 == 0, curves=1)
    assert (
        compute_recall(index.search(5, window=20_000), list(range(2500)), vectors) == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (4, [-3.0, 4.0]),
    ]
    rows += [
        (5, [0.0, 1.0]),
        (5, [4.0, 3.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).withColumns(
        {"key": F.lit(1), "point": F.lit(1)}
    )
    result_df = nearest_neighbours(vectors_df, F.expr("vec_id = 0 OR vec_id >= 10"), 5)
    assert_rows(
        result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 5, 0.8), (0, 4, 4, -0.6)]
    )


def test_duplicate_vectors_return_smallest_ids(spark, no_broadcast):
    vectors_df = table(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(3000)], VECTOR_SCHEMA
    )
    result_df = nearest_neighbours(vectors_df, F.col("vec_id").isin(1, 2999), 2)
    assert_rows(
        result_df,
        [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (2999, 1, 0, 1.0), (2999, 2, 1, 1.0)],
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(table(spark, [], VECTOR_SCHEMA), F.lit(True), 5).collect()
        == []
    )
