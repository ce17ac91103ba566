"""Tokenize a batch of texts into flat arrays and compute hashes and ids for word n-grams."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * _MIX_SECOND
    return mixed ^ (mixed >> 31)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by `factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by `width`-long windows at `starts`."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word i is `vocabulary[ids[i]]` and belongs to text `rows[i]`; text r has `counts[r]` words.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return (
            np.arange(len(self.ids)) - (np.cumsum(self.counts) - self.counts)[self.rows]
        )

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full `width`-word window within their text."""
        return self.positions + width <= self.counts[self.rows]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, values, len(self.counts))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the window starting at each word, deterministic across tasks.

        Windows are truncated at the end of their text.
        """
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = (xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary_bytes)
        hashes = np.zeros(1, np.uint64)
        for shifted_hashes in self._shifted(
            np.fromiter(digests, np.uint64)[self.ids], width
        ):
            hashes = hashes * _GOLDEN_GAMMA + shifted_hashes
        return mix64(hashes[self._slots(width)])

    def window_numbers(self, width: int) -> np.ndarray:
        """Return a collision-free integer code for the window starting at each word."""
        codes = np.zeros(1, np.int64)
        for shifted_ids in self._shifted(self.ids + 1, width):
            codes = factorize(codes << 32 | shifted_ids)
        return codes[self._slots(width)]

    def _slots(self, width: int) -> np.ndarray:
        return np.arange(len(self.ids)) + self.rows * (width - 1)

    def _shifted(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield `values` shifted by 0 to `width` - 1 positions, zero-padded between texts."""
        size = len(values) + len(self.counts) * (width - 1)
        padded = np.zeros(size + width, values.dtype)
        padded[self._slots(width)] = values
        return (padded[shift : shift + size] for shift in range(width))
