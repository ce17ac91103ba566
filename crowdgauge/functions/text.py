"""Tokenization of free text.

A run is a maximal sequence of Unicode letters and numbers. Runs joined by a single hyphen, dot,
slash or underscore form one compound token, such as 'full-time' or 'example.org'. A word is a run
that is not part of a compound. The quantifiers are possessive so that a sequence of any length
matches in linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder stored for posts with no body.
EMPTY_BODY = "No text"

# The ASCII letters are redundant, but testing them first makes matching much faster.
_CHARACTER = r"[a-zA-Z\p{L}\p{N}]"
_CONNECTOR = r"[-./_]"
_TOKEN = rf"{_CHARACTER}++(?:{_CONNECTOR}{_CHARACTER}++)*+"
_WORD = rf"{_CHARACTER}++(?!{_CONNECTOR}{_CHARACTER})"


def fill_empty(text: Column | str, placeholder: str = EMPTY_BODY) -> Column:
    """Replace null or empty strings with `placeholder`. Whitespace-only strings are kept."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))


def blank_non_letters(text: Column | str) -> Column:
    """Replace each code point other than an ASCII letter or '#' with one space."""
    # Spaces are excluded only for speed: replacing them with themselves would dominate the cost.
    return F.regexp_replace(text, "[^a-zA-Z# ]", " ")


def tokens(text: Column | str) -> Column:
    """Extract the words and compound tokens from `text`, in order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def is_word(token: Column) -> Column:
    """Return whether an element of `tokens` is a word rather than a compound."""
    return ~token.rlike(_CONNECTOR)


def words(text: Column | str) -> Column:
    """Extract the words from `text` in order and in a single pass, skipping compound tokens."""
    return _matches_at_token_starts(text, _WORD)


def phrases(text: Column | str) -> Column:
    """Extract sequences of two or more words separated by single spaces."""
    return _matches_at_token_starts(text, rf"{_WORD}(?: {_WORD})++")


def _matches_at_token_starts(text: Column | str, pattern: str) -> Column:
    """Extract `pattern` matches, skipping unmatched tokens so no match starts inside a compound."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"({pattern})|{_TOKEN}"), 1), ""
    )


def adjacent_pairs(items: Column, first_field: str, second_field: str) -> Column:
    """Pair each element of an array with the next one, as structs with the given field names."""
    num_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(items, 1, num_pairs).alias(first_field),
        F.slice(items, 2, num_pairs).alias(second_field),
    )
