"""Detect and redact credentials using three regex patterns and constant propagation.

The patterns alone miss `db_pwd = "c0rrect h0rse!"`, and keys assigned to `api_key` through another
variable. To catch these, assignments are lexed, constants are propagated between variables, and
each literal is scored by the most sensitive variable name it reaches. No shuffle is required.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import assignments, tasks

# Maps each kind to (pattern, minimum secret length). The first capture group is the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
PATTERN_KINDS = tuple(_PATTERNS)
_KINDS = (*PATTERN_KINDS, "literal", "propagated")
_PREFILTER_PATTERN = f"{assignments.MARKER_PATTERN}|AKIA|[0-9a-f]{{32}}"

# Confidence that a variable holds a credential, by name suffix.
_SENSITIVE_ENDINGS = (
    (re.compile(r"(password|passwd|passphrase|secret|apikey|credentials?)$"), 1.0),
    (
        re.compile(
            r"\b(api|access|secret|private|signing|encryption|auth|master) key$"
        ),
        1.0,
    ),
    (re.compile(r"(token|\bpwd|\bpass|\bauthorization|\bbearer)$"), 0.8),
    (re.compile(r"\b(key|auth|salt)$"), 0.5),
)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Suffixes that do not change a name's meaning and are ignored when scoring it.
_NEUTRAL_SUFFIXES = frozenset("value str string hex base prod dev test staging".split())
# Placeholders and references to credentials, such as paths and URLs.
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\{.*\}|%s|(your|example|dummy|change_?me|redacted).*|[.~]?/.*|https?://.*"
    r"|(bearer|basic) ?([$<{%].*)?",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.,:!?-]"))
)
_NON_PROSE_CLASSES = frozenset(_CHARACTER_CLASSES[2:])
_MIN_LENGTH, _AMPLE_LENGTH = 6, 16

_SPAN_TYPE = (
    "struct<kind: string, start: bigint, end: bigint, secret_start: bigint, name: string, "
    "score: double>"
)


class Span(NamedTuple):
    """A finding's code point offsets [start, end) and the variable name that triggered it.

    The secret itself begins at `secret_start`; in an `assign` match, a keyword precedes it.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


class _Constant(NamedTuple):
    """Summary of a folded constant. Omits the text, which could double with every assignment."""

    length: int
    classes: frozenset
    quoted: bool

    @property
    def strength(self) -> float:
        """Return a score from 0 to 1 for how closely the value resembles a credential."""
        # An unquoted alphabetic value is more likely an identifier or an ordinary word.
        if self.length < _MIN_LENGTH or not (
            self.quoted or self.classes & _NON_PROSE_CLASSES
        ):
            return 0.0
        return min(
            1.0, 0.3 + 0.15 * len(self.classes) + 0.3 * self.length / _AMPLE_LENGTH
        )


def _score_name_sensitivity(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    while parts and parts[-1] in _NEUTRAL_SUFFIXES:
        parts.pop()
    suffix = " ".join(parts[-2:])
    return next(
        (weight for pattern, weight in _SENSITIVE_ENDINGS if pattern.search(suffix)),
        0.0,
    )


def _fold_constants(
    literals: list[assignments.Literal], referenced: list[_Constant]
) -> _Constant:
    parts = referenced + [
        _Constant(
            len(literal.text),
            frozenset(
                char_class
                for char_class in _CHARACTER_CLASSES
                if char_class.search(literal.text)
            ),
            literal.quoted,
        )
        for literal in literals
    ]
    return _Constant(
        min(sum(part.length for part in parts), _AMPLE_LENGTH),
        frozenset().union(*(part.classes for part in parts)),
        any(part.quoted for part in parts),
    )


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Span]:
    """Fold constants in a forward pass, then propagate scores back to the source literals."""
    lexed = assignments.lex(text)
    constants, scored_names = [], []
    for assignment in lexed:
        assignment.literals = [
            literal
            for literal in assignment.literals
            if not _PLACEHOLDER.fullmatch(literal.text)
        ]
        constant = _fold_constants(
            assignment.literals, [constants[index] for index in assignment.uses]
        )
        constants.append(constant)
        scored_names.append(
            (
                _score_name_sensitivity(assignment.name) * constant.strength,
                assignment.name,
            )
        )
    for assignment in reversed(lexed):
        score, name = scored_names.pop()
        if score < min_score:
            continue
        for index in assignment.uses:
            scored_names[index] = max(scored_names[index], (score, name))
        kind = "literal" if name == assignment.name else "propagated"
        for literal in assignment.literals:
            end = literal.start + len(literal.text)
            yield Span(kind, literal.start, end, literal.start, name, score)


def scan(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the secrets found in a text, sorted by start offset and then by kind.

    The kinds `assign`, `access` and `hex` are regex matches and may overlap. A `literal` is
    assigned directly to a sensitive name, and a `propagated` one reaches it through other
    variables. These two kinds are reported only if no regex matched exactly the same span.
    """
    spans = [
        Span(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    matched_offsets = {(span.start, span.end) for span in spans}
    assigned_spans = _find_assigned_secrets(text, min_score)
    spans += [
        span for span in assigned_spans if (span.start, span.end) not in matched_offsets
    ]
    return sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind)))


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Return the texts, replacing those that cannot contain a secret with an empty string."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column with the `scan` results for `text`, as an array of `Span` structs.

    Null and empty texts yield an empty array, and long texts are never truncated. All rows are
    preserved, including duplicates and rows with nulls. An existing `secrets` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> tasks.Columns:
        return {"secrets": [scan(text, min_score) for text in _prefilter_texts(texts)]}

    return tasks.add_columns(
        docs, scan_batch, f"secrets array<{_SPAN_TYPE}>", tasks.text_or_empty()
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    redacted_col = tasks.temp_column_name()

    def redact_batch(texts: pa.Array) -> tasks.Columns:
        scanned = ((text, scan(text, min_score)) for text in _prefilter_texts(texts))
        return {
            redacted_col: [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in scanned
            ]
        }

    redacted_df = tasks.add_columns(
        docs, redact_batch, f"{redacted_col} string", tasks.text_or_empty()
    )
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
