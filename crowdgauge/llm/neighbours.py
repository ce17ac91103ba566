"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Every vector gets a position on several Hilbert curves, by a range-partitioned sort of its keys. A
query is compared with the vectors in a window around its position on each curve, and the candidates
from all curves are merged and ranked by exact cosine similarity. Tasks get equal-sized segments of
a curve regardless of data skew, and identical vectors are deduplicated before the search.

The window is calibrated on the data: one scan finds the exact neighbours of a bounded sample, and
the window is sized to reach the target recall on it. Clustered embeddings need narrow windows.
Unstructured vectors need wide ones, which save little over a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.hilbert import ShiftedCurves
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.ranking import running_total, top_k_per_group
from crowdgauge.sources.scratch import materialize

_MATCH_SCHEMA = "point bigint, other bigint, score double"
_SEGMENT_SIZE = 2048
_QUERIES_PER_SHARD = 16_384
_MIN_WINDOW = 16
_ROWS_PER_STEP = 512


@dataclass(frozen=True)
class CurveIndex:
    """An index of `rows` (vec_id, key, asked), distinct `points` and curve positions (`places`).

    Points are numbered in order of their smallest id. `sample` is a small sample of the points.
    """

    rows: DataFrame
    points: DataFrame
    places: DataFrame
    sample: pa.Table
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        is_query: Column,
        curves: int = 32,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "CurveIndex":
        """Index `vectors` (vec_id, embedding), fitting the curves on up to `sample_size` points.

        Rows are excluded if their id or vector is null, or the vector is zero or contains a null
        or non-finite value. Shorter vectors are zero-padded. Other columns are used only to
        evaluate `is_query`.
        """
        embedding = F.col("embedding")
        valid_vectors = vectors.filter(
            F.isnotnull("vec_id")
            & F.forall(embedding, lambda value: F.abs(value) < float("inf"))
            & F.exists(embedding, lambda value: value != 0)
        ).select(
            F.col("vec_id").cast("bigint"),
            F.struct(F.xxhash64(embedding), F.xxhash64(F.lit(1), embedding)).alias(
                "key"
            ),
            is_query.eqNullSafe(True).alias("asked"),
            embedding,
        )
        deduplicated = valid_vectors.groupBy("key").agg(
            F.min("vec_id").alias("first_id"),
            F.bool_or("asked").alias("asked"),
            F.first(embedding).alias("embedding"),
        )
        points = materialize(
            running_total(deduplicated, ["first_id", "key"], F.lit(1), "point")
        )
        dimensions = points.agg(F.max(F.size(embedding))).first()[0] or 1
        sampled_points = points.orderBy(F.xxhash64(F.lit(seed), "point")).limit(
            sample_size
        )
        sample = sampled_points.select("point", "embedding").toArrow()
        unit_vectors = (
            _l2_normalize(sample["embedding"], dimensions)
            if len(sample)
            else np.ones((1, 1))
        )
        positions = _rank_along_curves(
            points, ShiftedCurves.fit(unit_vectors, curves, seed), dimensions
        )
        return cls(
            materialize(valid_vectors.drop("embedding")),
            points,
            positions,
            sample,
            dimensions,
        )

    def window_for(self, k: int, recall: float) -> int:
        """Return the window radius needed to reach the target `recall` at `k` on the sample."""
        compare = partial(_compare_with_sample, self.sample, self.dimensions, k)
        matches = tasks.map_partitions(
            self.points.select("point", "embedding"), compare, _MATCH_SCHEMA
        )
        ground_truth = materialize(_select_top_k(matches, "point", "other", k))
        # Small enough to broadcast: k rows per sampled point, each joined to one row per curve.
        query_positions = self.places.join(F.broadcast(ground_truth), "point")
        neighbour_positions = self.places.toDF("other", "curve", "other_place")
        distances = (
            neighbour_positions.join(F.broadcast(query_positions), ["other", "curve"])
            .groupBy("point", "other")
            .agg(F.min(F.abs(F.col("place") - F.col("other_place"))).alias("distance"))
        )
        required_window = distances.agg(
            F.ceil(F.percentile("distance", recall))
        ).first()[0]
        return max(required_window or 0, k, _MIN_WINDOW)

    def search(self, k: int, window: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score): each query's top `k` matches within `window`."""
        radius = F.when(F.col("asked"), window).otherwise(0)
        first_segment, last_segment = (
            F.floor((F.col("place") + offset) / _SEGMENT_SIZE)
            for offset in (-radius, radius)
        )
        visits = self.places.join(
            self.points.select("point", "asked", "embedding"), "point"
        )
        visits = _shard_queries(
            visits.withColumn(
                "stretch", F.explode(F.sequence(first_segment, last_segment))
            ),
            window,
        )
        compare = partial(_compare_in_segment, self.dimensions, k, window)
        matches = tasks.map_groups(
            visits, ["curve", "stretch", "lane"], compare, _MATCH_SCHEMA
        )
        return self._as_rows(_select_top_k(matches, "point", "other", k + 1), k)

    def _as_rows(self, matches: DataFrame, k: int) -> DataFrame:
        """Map points back to vector ids. Only the k + 1 smallest ids of a point can be returned."""
        point_lookup = self.points.select("key", "point")
        ids = top_k_per_group(
            self.rows.drop("asked").distinct(), ["key"], ["vec_id"], k + 1
        )
        ids = materialize(
            ids.join(point_lookup, "key").select(
                F.col("point").alias("other"), "vec_id"
            )
        )
        neighbours = lookup_join(materialize(matches), ids, ["other"]).join(
            point_lookup, "point"
        )
        queries = (
            self.rows.filter("asked")
            .select("key", F.col("vec_id").alias("query_id"))
            .distinct()
        )
        pairs = lookup_join(
            queries, materialize(neighbours.select("key", "vec_id", "score")), ["key"]
        )
        top_k = _select_top_k(
            pairs.filter(F.col("query_id") != F.col("vec_id")), "query_id", "vec_id", k
        )
        return top_k.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.98,
    curves: int = 32,
    sample_size: int = 256,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): each query's `k` approximate nearest neighbours.

    `score` is the exact cosine similarity in double precision, and ties go to the smaller id. A
    query never matches its own id, and gets all others if there are fewer than `k`. Duplicate ids
    count once, with their best score. The window is calibrated to reach `recall` on `sample_size`
    vectors. See `CurveIndex.build` for which rows are valid; without any, the result is empty.
    """
    index = CurveIndex.build(vectors, is_query, curves, sample_size)
    return index.search(k, index.window_for(k, recall))


def _shard_queries(visits: DataFrame, window: int) -> DataFrame:
    """Split a segment's queries into shards (`lane`), replicating its points to every shard."""
    shard_count = 1 + 2 * window // _QUERIES_PER_SHARD
    query_shard = F.col("place") % shard_count
    in_segment = F.floor(F.col("place") / _SEGMENT_SIZE) == F.col("stretch")
    target_shards = F.when(
        in_segment, F.sequence(F.lit(0), F.lit(shard_count - 1))
    ).otherwise(F.array(query_shard))
    sharded = visits.withColumn("lane", F.explode(target_shards))
    return sharded.withColumn("asked", F.col("asked") & (F.col("lane") == query_shard))


def _select_top_k(
    matches: DataFrame, query_col: str, candidate_col: str, k: int
) -> DataFrame:
    deduplicated = matches.groupBy(query_col, candidate_col).agg(
        F.max("score").alias("score")
    )
    return top_k_per_group(
        deduplicated, [query_col], [F.desc("score"), candidate_col], k
    )


def _l2_normalize(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return unit vectors, rescaling first to avoid overflow when computing the norm."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rank_along_curves(
    points: DataFrame, curves: ShiftedCurves, dimensions: int
) -> DataFrame:
    """Return (point, curve, place), where `place` is the point's 1-based position on the curve."""

    def compute_keys(embeddings: pa.Array) -> tasks.Columns:
        unit_vectors = _l2_normalize(embeddings, dimensions)
        chunk_starts = range(0, len(unit_vectors), _ROWS_PER_STEP)
        keys = np.vstack(
            [
                curves.keys(unit_vectors[start : start + _ROWS_PER_STEP])
                for start in chunk_starts
            ]
        )
        return {
            "keys": tasks.list_array(np.full(len(keys), keys.shape[1]), keys.ravel())
        }

    with_keys = tasks.add_columns(
        points, compute_keys, "keys array<bigint>", F.col("embedding")
    )
    point_keys = materialize(with_keys.select("point", "keys"))
    curve_keys = point_keys.select("point", F.posexplode("keys").alias("curve", "key"))
    ranked = running_total(curve_keys, ["key", "point"], F.lit(1), "place", ["curve"])
    return materialize(ranked.select("point", "curve", "place"))


def _top_matches(
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.RecordBatch,
    candidate_mask: np.ndarray,
    dimensions: int,
    k: int,
) -> dict[str, np.ndarray]:
    """Return each query's top `k` candidates in `candidate_mask`, breaking ties by input order."""
    query_vectors, candidate_vectors = (
        _l2_normalize(batch["embedding"], dimensions) for batch in (queries, candidates)
    )
    # Round because the low-order bits of a matrix product depend on a row's position in it.
    scores = np.where(
        candidate_mask, np.round(query_vectors @ candidate_vectors.T, 14), -np.inf
    )
    kth_score = np.sort(scores, axis=1)[:, -k:][:, :1]
    is_better = scores > kth_score
    is_tied = candidate_mask & (scores == kth_score)
    remaining_slots = k - is_better.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_better | (is_tied & (np.cumsum(is_tied, axis=1) <= remaining_slots))
    )
    return {
        "point": queries["point"].to_numpy()[rows],
        "other": candidates["point"].to_numpy()[columns],
        "score": (query_vectors[rows] * candidate_vectors[columns])
        .sum(axis=1)
        .clip(-1, 1),
    }


def _compare_with_sample(
    sample: pa.Table, dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for start in range(0, len(batch), _SEGMENT_SIZE):
            candidates = batch.slice(start, _SEGMENT_SIZE).sort_by("point")
            non_self_mask = (
                sample["point"].to_numpy()[:, None] != candidates["point"].to_numpy()
            )
            yield _top_matches(sample, candidates, non_self_mask, dimensions, k)


def _compare_in_segment(
    dimensions: int, k: int, window: int, visits: pa.RecordBatch
) -> tasks.Columns:
    """Compare a segment's points with queries whose windows overlap it, including self-matches."""
    in_segment = (
        visits["place"].to_numpy() // _SEGMENT_SIZE == visits["stretch"].to_numpy()
    )
    candidates = visits.filter(in_segment).sort_by("point")
    queries = visits.filter(visits["asked"])
    matches = []
    for start in range(0, max(len(queries), 1), _ROWS_PER_STEP):
        query_chunk = queries.slice(start, _ROWS_PER_STEP)
        distances = np.abs(
            query_chunk["place"].to_numpy()[:, None] - candidates["place"].to_numpy()
        )
        matches.append(
            _top_matches(
                query_chunk, candidates, distances <= window, dimensions, k + 1
            )
        )
    return {
        name: np.concatenate([chunk[name] for chunk in matches]) for name in matches[0]
    }
