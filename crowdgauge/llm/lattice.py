"""Vectorized log-space forward-backward algorithm over subword segmentation lattices."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_NO_PIECE = -1


class PieceTrie(NamedTuple):
    """A byte trie. Arc i has the key 256 * parent + byte and leads to node i + 1; 0 is the root."""

    arc_keys: np.ndarray
    arc_pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from `pieces`, using each piece's index in the sequence as its id."""
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # Ordering by depth and then by bytes produces sorted arc keys.
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate([b"", *ordered])}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        return cls(
            np.array([256 * nodes[prefix[:-1]] + prefix[-1] for prefix in ordered]),
            np.array(
                [piece_ids.get(prefix, _NO_PIECE) for prefix in ordered], np.int32
            ),
        )

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, piece id) arrays for all occurrences of pieces in `data`."""
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes, matches = np.zeros(len(data), np.int64), []
        while len(starts):
            keys = 256 * nodes + data[ends]
            arcs = np.searchsorted(self.arc_keys, keys).clip(max=len(self.arc_keys) - 1)
            has_arc = self.arc_keys[arcs] == keys
            ends, pieces = ends + 1, self.arc_pieces[arcs]
            is_match = has_arc & (pieces != _NO_PIECE)
            matches.append((starts[is_match], ends[is_match], pieces[is_match]))
            is_active = has_arc & (ends < len(data))
            starts = starts[is_active]
            ends = ends[is_active]
            nodes = arcs[is_active] + 1
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """Segmentation lattice for a batch of words: one node per byte boundary, one edge per piece.

    Each word is prefixed with a space. The forward and backward passes advance one byte at a time
    across all words, so the Python iteration count is bounded by the longest word's byte length.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        data = np.frombuffer(b" " + b" ".join(word_bytes), np.uint8)
        is_space = data == ord(" ")
        word_starts = np.flatnonzero(is_space)
        starts, ends, pieces = trie.matches(data)
        word_indices = (np.cumsum(is_space, dtype=np.int32) - 1)[starts]
        depths = starts - word_starts[word_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._words = word_indices[order]
        self._pieces = pieces[order]
        # Offset by the word index so a word's last node is distinct from the next word's first.
        self._tails, self._heads = (
            starts[order] + self._words,
            ends[order] + self._words,
        )
        self._first_nodes = word_starts + np.arange(len(words))
        self._last_nodes = np.append(self._first_nodes[1:], len(data) + len(words)) - 1
        self._bounds = np.append(0, np.cumsum(np.bincount(depths)))

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all of its segmentations."""
        return self._sweep(log_weights, forward=True)[self._last_nodes]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by `word_counts`."""
        log_alpha, log_beta = (
            self._sweep(log_weights, forward) for forward in (True, False)
        )
        edge_log_probs = (
            log_alpha[self._tails] + log_weights[self._pieces] + log_beta[self._heads]
        )
        posteriors = np.exp(edge_log_probs - log_alpha[self._last_nodes][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_weights)
        )

    def _sweep(self, log_weights: np.ndarray, forward: bool) -> np.ndarray:
        """Return each node's forward or backward log probability within its word."""
        sources, targets = (
            (self._tails, self._heads) if forward else (self._heads, self._tails)
        )
        log_probs = np.full(self._last_nodes[-1] + 1, -np.inf)
        log_probs[self._first_nodes if forward else self._last_nodes] = 0.0
        weights = log_weights[self._pieces]
        depths = range(len(self._bounds) - 1)
        for depth in depths if forward else reversed(depths):
            edges = slice(self._bounds[depth], self._bounds[depth + 1])
            np.logaddexp.at(
                log_probs, targets[edges], log_probs[sources[edges]] + weights[edges]
            )
        return log_probs
