"""Tests for forum exports, text options, word clouds, search indexing and approximate word counts."""

import csv
import datetime as dt
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from crowdgauge import schemas
from crowdgauge.operators.words import find_heavy_hitter_words
from crowdgauge.plans.forum import posts, queries, summary
from crowdgauge.plans.forum.search import PostIndex
from crowdgauge.plans.forum.word_cloud import compute_cloud_terms
from tests import brute_force
from tests.comparison import assert_rows, connect
from tests.tables import table


def make_submissions(spark, *rows):
    """Build a submissions DataFrame from (post_id, body, score, community, fetch day) tuples."""
    submission_rows = [
        (
            post_id,
            "Hi",
            body,
            "ann",
            0.0,
            score,
            {"display_name": community},
            dt.datetime(2024, 4, day),
        )
        for post_id, body, score, community, day in rows
    ]
    return table(spark, submission_rows, schemas.SUBMISSION)


@pytest.fixture
def stop_words(spark):
    return table(spark, [("the",), ("no",), ("hi",)], "word string")


def test_export_writes_latest_version_of_top_posts_in_order(spark, tmp_path):
    submissions_df = make_submissions(
        spark,
        (1, "was best", 99, "a", 1),
        (1, 'now, "second"\n', 5, "a", 2),
        (2, "", 7, "b", 1),
        (2, "", 7, "b", 1),
        (3, "moved away", 50, "a", 1),
        (3, "moved away", 50, "c", 2),
        (4, "unscored", None, "a", 1),
    )
    posts.export_top_posts(submissions_df, ["a", "b"], 2, str(tmp_path))
    (path,) = tmp_path.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["title", "post_text", "author", "post_date", "upvotes", "community"],
            ["Hi", "No text", "ann", "1970-01-01 00:00:00", "7", "b"],
            ["Hi", 'now, "second"\n', "ann", "1970-01-01 00:00:00", "5", "a"],
        ]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["café", "text"]),
        ({"skip_placeholder": True}, ["café"]),
        ({"ascii_only": True}, ["caf", "full", "text", "time"]),
    ],
)
def test_field_word_counts_respect_text_options(spark, stop_words, options, expected):
    submissions_df = make_submissions(
        spark, (1, None, 1, "a", 1), (2, "The full-time café", 1, "a", 1)
    )
    counts_df = summary.field_word_counts(
        posts.normalize(submissions_df), stop_words, **options
    )
    assert_rows(counts_df, [("body", word, 1) for word in expected])


def test_word_cloud_merges_case_and_plural_variants_and_keeps_phrases(
    spark, stop_words
):
    rng = random.Random(2)
    filler_words = [f"word{i}" for i in range(20)]
    bodies = ["standing desk"] * 20 + ["Standing desks"] * 10 + ["the desk"] * 4
    bodies += ["Cat. Cat. cat. cats. 2024. boss. bos. news"] * 3
    bodies += [" ".join(rng.choices(filler_words, k=10)) for _ in range(30)]
    posts_df = table(spark, [(body,) for body in bodies], "body string")
    terms = {
        row.term: row
        for row in compute_cloud_terms(posts_df, "body", stop_words).collect()
    }

    counts = {
        term: row.occurrences for term, row in terms.items() if term not in filler_words
    }
    assert counts == {
        "standing desk": 30,
        "desk": 4,
        "Cat": 12,
        "boss": 3,
        "bos": 3,
        "news": 3,
    }
    assert tuple(terms["standing desk"]) == (1, "standing desk", "phrase", 30, 1.0)
    assert terms["Cat"].weight == 12 / 30


def test_word_cloud_ignores_weak_collocations_in_large_corpus(spark, stop_words):
    rng = random.Random(6)
    topics = [[f"{topic}{i}" for i in range(10)] for topic in "abc"]
    bodies = [(" ".join(rng.choices(rng.choice(topics), k=20)),) for _ in range(2000)]
    terms_df = compute_cloud_terms(
        table(spark, bodies, "body string"), "body", stop_words
    )
    assert_rows(terms_df.groupBy("kind").count(), [("word", 30)])


def test_word_cloud_terms_are_unique_and_ranked_by_weight(spark, any_dir):
    terms = sorted(queries.word_cloud_terms(spark, any_dir).collect())
    assert [row.position for row in terms] == list(range(1, len(terms) + 1))
    assert 0 < len({row.term.lower() for row in terms}) == len(terms) <= 150
    assert [row.weight for row in terms] == sorted(
        (row.weight for row in terms), reverse=True
    )
    assert "standing desk" in {row.term for row in terms}


@pytest.mark.parametrize("inline_limit", [10, 1])
def test_index_computes_term_frequencies_for_edge_case_posts(
    spark, stop_words, tmp_path, monkeypatch, inline_limit
):
    monkeypatch.setattr("crowdgauge.operators.stop_words.INLINE_LIMIT", inline_limit)
    # These posts are synthetic test data.
    submissions_df = make_submissions(
        spark,
        (1, "outdated", 1, "a", 1),
        *[(1, "Zoo tea the TEA teas zoo tea café", 1, "a", 2)] * 2,
        (2, None, 1, "a", 1),
        (3, "", 1, "a", 1),
        (4, "the full-time", 1, "a", 1),
        (5, "tea bag " * 50_000, 1, "a", 1),
        (None, "tea", 1, "a", 1),
    )
    PostIndex(spark, str(tmp_path)).rebuild(submissions_df, stop_words)

    expected = [
        ("café", 1, 7, 1),
        ("tea", 1, 7, 3),
        ("teas", 1, 7, 1),
        ("zoo", 1, 7, 2),
    ]
    expected += [
        ("bag", 5, 100_000, 50_000),
        ("tea", 5, 100_000, 50_000),
        ("tea", None, 1, 1),
    ]
    (index_dir,) = tmp_path.glob("slot-*")
    assert_rows(spark.read.parquet(f"{index_dir}/postings"), expected)
    assert_rows(spark.read.parquet(f"{index_dir}/totals"), [(6, 100_008 / 6)])


def test_each_postings_file_is_sorted_by_word(spark, medium_dir, tmp_path):
    queries.search_posts(spark, medium_dir, target=str(tmp_path))
    parts = [pq.read_table(path) for path in tmp_path.glob("*/postings/*.parquet")]
    sort_keys = [("word", "ascending"), ("post_id", "ascending")]
    assert parts and all(part.equals(part.sort_by(sort_keys)) for part in parts)


def assert_heavy_hitters(actual, exact_counts: Counter):
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.word for row in actual
    }
    for word, occurrences, total_words in actual:
        assert total_words == total and exact_counts[word] >= 0.004 * total
        assert abs(occurrences - exact_counts[word]) <= 0.001 * total


def test_approx_frequent_words_are_within_error_bounds(spark, any_dir):
    conn = connect(any_dir)
    stop_word_set = {
        word for (word,) in conn.sql("SELECT word FROM stop_words").fetchall()
    }
    exact_counts = Counter()
    for (body,) in conn.sql("SELECT selftext FROM forum_posts").fetchall():
        exact_counts.update(brute_force.words(body or "No text", stop_word_set))
    assert_heavy_hitters(
        queries.approx_frequent_words(spark, any_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(
    spark, stop_words, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "50")
    exact_counts = Counter({f"rare{i}": 1 for i in range(200_000)})
    exact_counts.update(top=100_000, above=1520, below=1190)
    tokens = random.Random(4).sample(
        list(exact_counts.elements()), exact_counts.total()
    )
    rows = [
        (" ".join(tokens[start : start + 500]),) for start in range(0, len(tokens), 500)
    ]
    actual_df = find_heavy_hitter_words(
        table(spark, rows, "body string"), "body", stop_words, 0.005, 0.001
    )
    assert_heavy_hitters(actual_df.collect(), exact_counts)
