"""Test lattice marginals and document scores against brute-force enumeration and counting."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdgauge.llm import language_model, queries, vocabularies
from crowdgauge.llm.language_model import score_documents
from crowdgauge.llm.lattice import Lattice, PieceTrie
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.tables import table

PIECE_PROBS = {bytes([byte]): 0.5 / 256 for byte in range(256)} | {
    piece.encode(): 0.1 for piece in (" a", "ab", " ab", "bab", "é")
}


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = (
        data[:end] for end in range(1, len(data) + 1) if data[:end] in PIECE_PROBS
    )
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def score_segmentations(word, weights):
    segmentations = enumerate_segmentations(f" {word}".encode())
    return [(path, math.prod(map(weights.get, path))) for path in segmentations]


def compute_expected_counts(words):
    piece_counts = Counter()
    for word in words:
        marginal = sum(prob for _, prob in score_segmentations(word, PIECE_PROBS))
        for path, prob in score_segmentations(word, PIECE_PROBS):
            for piece in path:
                piece_counts[piece] += prob / marginal
    return piece_counts


def test_lattice_marginals_and_counts_match_brute_force():
    words = ["abab", "b", "éa", "ababab", "😀"]
    lattice = Lattice(PieceTrie.of(list(PIECE_PROBS)), pa.array(words))
    log_probs = np.log(list(PIECE_PROBS.values()))
    marginals = [
        sum(prob for _, prob in score_segmentations(word, PIECE_PROBS))
        for word in words
    ]
    assert np.allclose(lattice.log_marginals(log_probs), np.log(marginals))
    piece_counts = compute_expected_counts(words + words[:1])
    actual = lattice.expected_counts(log_probs, np.array([2, 1, 1, 1, 1]))
    assert np.allclose(actual, [piece_counts[piece] for piece in PIECE_PROBS])


@pytest.mark.parametrize("frequent_words", [1, 4, 1000])
def test_scores_match_reference_regardless_of_broadcast_threshold(
    spark, frequent_words
):
    rows = [
        (1, "ab AB bab"),
        (2, "ab\té ab"),
        (2, "ab\té ab"),
        (3, "ab abab É"),
        (None, None),
    ]
    counts = compute_expected_counts(
        word for _, text in rows[:3] for word in brute_force.tokenize_lowercase(text)
    )
    smoothed_total = counts.total() + 5 + 3 + 1
    weights = {
        piece: (counts[piece] + 5 * prior) / smoothed_total
        for piece, prior in PIECE_PROBS.items()
    }

    def score_text(text):
        word_paths = (
            score_segmentations(word, weights)
            for word in brute_force.tokenize_lowercase(text)
        )
        return math.log10(
            4
            / smoothed_total
            * math.prod(sum(p for _, p in paths) for paths in word_paths)
        )

    baseline = brute_force.compute_laplace_scores(rows, lambda doc_id: doc_id in (1, 2))
    docs_df = documents(spark, rows, "word", "score", "row", "trained_on")
    result_df = score_documents(
        docs_df, PIECE_PROBS, F.col("doc_id") < 3, 5, frequent_words
    )
    assert_rows(
        result_df.drop("trained_on"),
        [(*b, score_text(row[1])) for b, row in zip(baseline, rows)],
    )


def test_longer_words_need_higher_frequency_to_be_broadcast(spark):
    rows = [("a", 10), ("b", 11), ("c" * 90, 30), ("d" * 90, 31)]
    words_df = table(spark, rows, "word string, seen bigint")
    assert_rows(words_df.filter(language_model._is_frequent(10)), rows[1::2])


def test_edge_case_rows_have_expected_counts_and_finite_scores(spark, odd_dir):
    result_df = queries.lattice_scores(spark, odd_dir).filter(
        "score < 0 AND score > -1e9"
    )
    baseline = brute_force.compute_laplace_scores(
        make_edge_case_rows(), lambda i: not brute_force.in_fold(i, 2, 7)
    )
    expected = [
        (doc_id, brute_force.in_fold(doc_id, 2, 7), *rest) for doc_id, *rest in baseline
    ]
    assert_rows(result_df.drop("score"), expected)


def test_held_out_text_scores_higher_than_reversed_text(spark):
    piece_probs = vocabularies.read_piece_probabilities(
        vocabularies.resolve_vocabulary_path(queries.PIECES_FILE)
    )
    assert sum(piece_probs.values()) == pytest.approx(1)
    rows = [
        (0, generate_text(0, 20_000)),
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)[::-1]),
    ]
    scores_df = score_documents(
        documents(spark, rows), piece_probs, F.col("doc_id") == 0
    )
    _, original_row, reversed_row = scores_df.orderBy("doc_id").collect()
    assert original_row.score > 0.8 * reversed_row.score


def test_falls_back_to_prior_without_training_rows(spark):
    actual = score_documents(
        documents(spark, [(1, "ab")]), PIECE_PROBS, F.lit(None), 1e12
    ).first()
    marginal = sum(prob for _, prob in score_segmentations("ab", PIECE_PROBS))
    assert actual == (1, False, 2, 0, 0, 0.0, pytest.approx(math.log10(marginal) - 12))


def test_empty_corpus_returns_no_scores(spark, bare_dir):
    assert queries.lattice_scores(spark, bare_dir).collect() == []
