"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import arrow_schema, table, write_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ba de fi go ku la me ni or pu ra se ti vo wa zé".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows: nulls, duplicates, extreme ids, unusual whitespace, long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, "no\u00a0break\u2003here \x1cnor\x85here İ ẞ 😀 \x00"),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 70)),
        (8, generate_text(9, 70)),
        (9, generate_text(9, 70)),
        (None, generate_text(7, 80)),
        (None, None),
        (10, "  same line\r\n\nsame line\r\n  same line\r\n#*$%&|<> "),
        (11, "again " * 500),
        (12, "x" * 20_000),
        (13, generate_text(13, 60_000)),
        (-(2**63), generate_text(14, 60)),
        (2**63 - 1, generate_text(14, 60).upper()),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_cols: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with dummy columns to test for column name collisions."""
    docs_df = table(spark, rows, "doc_id bigint, text string")
    return docs_df.withColumns(
        {name: F.lit("clash") for name in ("odd.name", *conflicting_cols)}
    )


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write the `documents` and `labels` tables, assigning (doc_id, text) rows to sources by id."""
    sources = ["web", "books", None]
    document_rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], text and len(text) or None)
        for doc_id, text in rows
    ]
    write_table(data_dir, "documents", document_rows, arrow_schema(DOCUMENT_SCHEMA))
    write_table(data_dir, "labels", list(labels), arrow_schema(LABEL_SCHEMA))
    return str(data_dir)
