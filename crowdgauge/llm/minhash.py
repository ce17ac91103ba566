"""Shingling, circulant MinHash LSH bands, and exact Jaccard clustering within a block of texts."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from crowdgauge.llm.words import Words, mix64

UNIVERSE_SIZE = 2**21
_SHINGLES_PER_STEP = 1024


@lru_cache(maxsize=1)
def permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a circular sliding-window view of the second."""
    indices = np.arange(UNIVERSE_SIZE)
    first, second = (
        np.argsort(mix64(indices + (2 * seed + seed_offset) * UNIVERSE_SIZE)).astype(
            np.int32
        )
        for seed_offset in range(2)
    )
    return first, sliding_window_view(np.append(second, second[: shifts - 1]), shifts)


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from two permutations.

    The first permutation removes any structure in the set. Signature element k is the set's
    minimum under the second permutation, circularly shifted by k. A shingle's values for all
    elements are therefore contiguous in memory. With the defaults, about one in eight million
    pairs with similarity 0.8 shares no band; lower thresholds need fewer `rows_per_band`.
    """

    bands: int = 40
    rows_per_band: int = 5
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of 64-bit hashes."""
        n_hashes = self.bands * self.rows_per_band
        first, shifted_second = permutations(self.seed, n_hashes)
        indices = first[shingles % UNIVERSE_SIZE]
        min_hashes = np.full(n_hashes, UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            values = shifted_second[indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a matrix of 64-bit keys with one row per set and one column per band."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows_per_band):
            keys = mix64(keys + signatures[:, row :: self.rows_per_band])
        return keys.view(np.int64)


class Shingles:
    """ASCII-lowercased shingles of `width` words. A shorter text forms a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = Words(pc.ascii_lower(texts))
        self._width = width

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted hashes that are stable across tasks."""
        return self._sets(self._words.window_hashes(self._width))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as small integer ids, valid only in this batch."""
        return self._sets(self._words.window_numbers(self._width))

    def _sets(self, windows: np.ndarray) -> list[np.ndarray]:
        counts = self._words.counts
        sizes = np.maximum(counts - self._width + 1, counts > 0)
        starts = np.cumsum(counts) - counts
        return [
            _sorted_unique(windows[start : start + size])
            for start, size in zip(starts, sizes)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def cluster_similar_sets(
    sets: list[np.ndarray],
    band_keys: np.ndarray,
    in_known_cluster: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Label sets of small integer ids by their connected component in the similarity graph.

    Two sets are connected if they share a band and their Jaccard similarity is at least
    `threshold_pct` percent. Sets flagged by `in_known_cluster` are already known to be in one
    component. Components are expanded one at a time and assigned sets are removed from the
    candidates, so a cluster of duplicates takes a single pass.
    """
    sizes = np.array([len(members) for members in sets])
    doc_freqs = np.bincount(np.concatenate(sets))
    can_match = 100 * _count_marked(doc_freqs > 1, sets) >= threshold_pct * sizes
    labels = np.where(in_known_cluster, in_known_cluster.argmax(), np.arange(len(sets)))
    frontier = np.flatnonzero(can_match & in_known_cluster).tolist()
    unvisited = np.flatnonzero(can_match & ~in_known_cluster)
    mask = np.zeros(len(doc_freqs), bool)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        indices = np.flatnonzero(
            (band_keys[unvisited] == band_keys[current]).any(axis=1)
        )
        if not len(indices):
            continue
        candidates = unvisited[indices]
        mask[sets[current]] = True
        overlap = _count_marked(mask, [sets[other] for other in candidates])
        mask[sets[current]] = False
        is_match = 100 * overlap >= threshold_pct * (
            sizes[current] + sizes[candidates] - overlap
        )
        labels[candidates[is_match]] = labels[current]
        frontier += candidates[is_match].tolist()
        unvisited = np.delete(unvisited, indices[is_match])
    return labels


def jaccard_distances_from(sets: list[np.ndarray], reference_index: int) -> np.ndarray:
    """Return the Jaccard distance of each set of small integer ids from `sets[reference_index]`."""
    sizes = np.array([len(members) for members in sets])
    mask = np.zeros(max(members[-1] for members in sets) + 1, bool)
    mask[sets[reference_index]] = True
    overlap = _count_marked(mask, sets)
    return 1 - overlap / (sizes + sizes[reference_index] - overlap)


def _count_marked(mask: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Count the members of each set for which `mask` is true. All sets must be non-empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.add.reduceat(mask[np.concatenate(sets)], starts, dtype=np.int64)
