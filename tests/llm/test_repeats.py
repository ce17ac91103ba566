"""Test substring deduplication against a brute-force sliding window comparison."""

import random

import pyarrow as pa
import pytest

from crowdgauge.llm import queries, repeats
from crowdgauge.llm.repeats import remove_repeats
from crowdgauge.registry import load_reference_sql
from tests.comparison import assert_matches_sql, assert_rows, sort_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text


def assert_equals_brute_force(docs_df, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(brute_force.words(row.kept_text)),
        )
        for row in remove_repeats(docs_df, window).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_repeated_spans(rows, window)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "bare_dir", "small_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = queries.substring_dedup
    assert_matches_sql(query(spark, data_dir), load_reference_sql(query), data_dir)


def test_removes_only_repeats_of_at_least_twenty_words_at_any_offset(spark):
    def make_rows(side):
        return [
            (
                side * 1000 + case,
                f"{'-' * side}{case} " * (case // 10**side % 10) + passage,
            )
            for case in range(300)
            for passage in [generate_text(case, 19 + case // 100)]
        ]

    # Each side is in its own partition, so duplicates must be found by block matching across tasks.
    docs_df = (
        documents(spark, make_rows(1))
        .coalesce(1)
        .union(documents(spark, make_rows(0)).coalesce(1))
    )
    assert_equals_brute_force(docs_df, make_rows(0) + make_rows(1), 20)


@pytest.mark.parametrize("window", [1, 7])
def test_dense_repeats_with_duplicate_ids_and_no_broadcast(spark, no_broadcast, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(40))
    rows = [(rng.choice([None, *range(30)]), text) for text in texts] * 2
    docs_df = documents(
        spark, rows, "version", "starts", "anchors", "n_words", "_row", "_salt"
    )
    assert_equals_brute_force(docs_df, rows, window)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(2, " x\ta b\nc d  y\n\nb c d"), (1, "a b c d")]
    result_df = remove_repeats(documents(spark, rows), 3).select("repeats", "kept_text")
    assert_rows(result_df.filter("n_removed > 0"), [([(1, 5), (6, 9)], " x\ty\n\n")])


def test_frequent_passage_does_not_skew_buckets():
    ids = list(range(2000))
    batch = pa.record_batch({"doc_id": ids, "row": ids, "text": ["a b c"] * len(ids)})
    bucketed_probes = repeats._emit_probes(3, 100, batch)
    assert max(map(len, bucketed_probes["probe"])) < 50
