"""Linear-time byte-level BPE using backtracking over an Aho-Corasick automaton.

BPE merging produces the unique token sequence in which every adjacent pair is compatible, meaning
that re-encoding the pair's bytes yields the same two tokens. The encoder therefore picks the
longest token compatible with the previous one and backtracks when there is none. Each token is
tried at most once per start position. Bytes are represented as Latin-1 characters because the
automaton operates on strings. Neither encoding nor decoding requires a shuffle.
"""

import sys
from array import array
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks

# Published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_NO_MERGE = 2**31
# A code point that Unicode will never assign.
_PLACEHOLDER_SYMBOL = "\uffff"


class _BoundedCache(dict):
    """Memoizes a function for keys that satisfy a predicate. The cache is cleared when full."""

    def __init__(self, compute: Callable, should_cache: Callable = lambda key: True):
        super().__init__()
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if self._worth_keeping(key):
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


@cache
def _find_chars_unknown_to_arrow() -> str:
    """Return the alphanumerics known to `regex` but missing from Arrow's older Unicode tables."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return "".join(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


class _PreTokenizer:
    """Splits texts by a regex, treating recently added Unicode letters and numbers as symbols.

    `regex` adopts new Unicode versions long before common tokenizers do. Those tokenizers treat
    the new characters as unassigned, and the tokens passed to a model must match their output.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._newest = _find_chars_unknown_to_arrow()

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokenized pieces of each text."""
        has_new_chars = pc.match_substring_regex(
            texts, f"[{self._newest}{_PLACEHOLDER_SYMBOL}]"
        )
        for text, needs_masking in zip(texts.to_pylist(), has_new_chars.to_pylist()):
            yield (
                self._split_as_symbols(text)
                if needs_masking
                else self._pattern.findall(text)
            )

    @cached_property
    def _to_symbols(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self._newest), _PLACEHOLDER_SYMBOL)

    def _split_as_symbols(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._to_symbols))
        return [text[match.start() : match.end()] for match in matches]


class Codec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily, once per process."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._splitter = _PreTokenizer(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        encode_piece = self._pieces.__getitem__
        packed = [
            b"".join(map(encode_piece, pieces))
            for pieces in self._splitter.split(texts)
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return tasks.list_array(
            np.array([len(row) // ids.itemsize for row in packed]), ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null for a null list or any null or unknown id."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._token_bytes.take(pc.if_else(in_range, ids, None))
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        joined = pc.binary_join(tasks.list_array(lengths, tokens), b"")
        return pc.if_else(token_ids.is_valid(), joined, None)

    @cached_property
    def _tokens(self) -> list[str | None]:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [token and token.encode("latin-1") for token in self._tokens], pa.binary()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, (len(token) - 1, rank))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(
            lambda pair: self._survive_merging(*divmod(pair, len(self._tokens)))
        )

    @cached_property
    def _reachable(self) -> _BoundedCache:
        return _BoundedCache(self._survive_merging)

    @cached_property
    def _shorter(self) -> _BoundedCache:
        return _BoundedCache(self._longest_prefix)

    def _longest_prefix(self, rank: int) -> int | None:
        """Return the rank of the longest proper prefix token, or None for a single byte."""
        token = self._tokens[rank]
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Return the token ids of one pre-tokenized piece, packed as C integers."""
        data = piece.encode().decode("latin-1")
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        # Matches are ordered by end offset, so the longest match at each start offset is written
        # last. All other matches at that offset are prefixes of it.
        candidates = [None] * len(data)
        for end, (offset, rank) in self._automaton.iter(data):
            candidates[end - offset] = rank
        tokens = self._tokens
        compatible = self._compatible
        longest_prefix = self._shorter
        ids, position = [], 0
        while position < len(data):
            if (rank := candidates[position]) is None:
                position -= len(tokens[ids.pop()])
                continue
            candidates[position] = longest_prefix[rank]
            if (
                compatible[ids[-1] * len(tokens) + rank]
                if ids
                else self._reachable[rank]
            ):
                ids.append(rank)
                position += len(tokens[rank])
        return array("i", ids).tobytes()

    def _survive_merging(self, *ids: int) -> bool:
        """Return whether BPE-merging these tokens' bytes, lowest rank first, reproduces them."""
        tokens = [self._tokens[rank] for rank in ids]
        get_rank = self._ranks.get
        parts = list("".join(tokens))
        merge_ranks = [
            get_rank(left + right, _NO_MERGE) for left, right in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) != _NO_MERGE:
            index = merge_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del merge_ranks[index]
            if index:
                merge_ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], _NO_MERGE
                )
            if index < len(merge_ranks):
                merge_ranks[index] = get_rank(
                    parts[index] + parts[index + 1], _NO_MERGE
                )
        return parts == tokens


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, without special tokens.

    If `with_decoded` is set, the ids are also decoded to bytes in a `decoded` column in the same
    pass. Null and empty texts produce no tokens. All rows are preserved, including duplicates and
    rows with nulls. Existing columns with the output names are overwritten.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(ranks, pattern))

    def encode_batch(texts: pa.Array) -> tasks.Columns:
        ids = codec.value.encode(texts)
        return {"token_ids": ids} | (
            {"decoded": codec.value.decode(ids)} if with_decoded else {}
        )

    schema = "token_ids array<int>" + (", decoded binary" if with_decoded else "")
    return tasks.add_columns(docs, encode_batch, schema, tasks.text_or_empty())


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` to bytes, adding or overwriting the `decoded` column.

    The bytes may end in the middle of a character. The result is empty for an empty list, and
    null if the list is null or contains a null or unknown id.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(ranks))

    def decode_batch(token_ids: pa.Array) -> tasks.Columns:
        return {"decoded": codec.value.decode(token_ids)}

    return tasks.add_columns(
        encoded, decode_batch, "decoded binary", F.col("token_ids")
    )
