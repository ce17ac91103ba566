"""Test quality rule statistics, and the isolation forest on held-out documents."""

import numpy as np

from crowdgauge.llm import queries
from crowdgauge.llm.isolation_forest import IsolationForest, expected_depth
from crowdgauge.llm.quality import STATISTICS, assess_quality, rule_statistics
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import LABEL_SCHEMA, documents, make_edge_case_rows, generate_text
from tests.tables import table


def test_edge_case_rows_have_expected_counts_and_base_rule_results(spark, odd_dir):
    expected = []
    for doc_id, text in make_edge_case_rows():
        counts = brute_force.compute_rule_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert_rows(queries.quality_verdicts(spark, odd_dir).drop("anomaly"), expected)


def test_computes_all_rule_statistics_for_single_document(spark):
    docs_df = documents(
        spark, [(1, "GO go go.\n\n42 #\nGO go go.\nno no")], "n_words", "N_LINES"
    )
    assert_rows(
        rule_statistics(docs_df).select(*STATISTICS), [(10, 21, 1, 1, 6, 4, 2, 2, 3, 1)]
    )


def test_base_rule_boundary_values(spark):
    def make_text(n_repeated, n_unique):
        return "a " * n_repeated + " ".join(f"w{i}" for i in range(n_unique))

    rows = [
        (1, make_text(0, 49)),
        (2, make_text(0, 50)),
        (3, make_text(25, 25)),
        (4, make_text(26, 25)),
    ]
    docs_df = documents(
        spark, rows, "label", "anomaly", "kept", "base_failed", "quality"
    )
    result_df = assess_quality(docs_df, table(spark, [], LABEL_SCHEMA)).select(
        "doc_id", "kept"
    )
    assert_rows(result_df, [(1, False), (2, True), (3, True), (4, False)])


def test_rejects_unlabelled_low_quality_documents_that_pass_base_rules(spark):
    # Corrupt some documents to create low-quality examples.
    corruptions = [lambda text: text.upper(), lambda text: text.replace(" ", " | ")]
    texts = {doc_id: generate_text(doc_id, 60 + 3 * doc_id) for doc_id in range(400)}
    corrupted = {
        doc_id: corruptions[doc_id // 25 % 2](texts[doc_id])
        for doc_id in range(0, 400, 25)
    }
    labels_df = table(
        spark,
        [(doc_id, int(doc_id not in corrupted), 0) for doc_id in range(200)],
        LABEL_SCHEMA,
    )
    result_df = assess_quality(
        documents(spark, list((texts | corrupted).items())), labels_df
    )
    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == set(
        corrupted
    )


def test_empty_corpus_returns_no_rows(spark, bare_dir):
    assert queries.quality_verdicts(spark, bare_dir).collect() == []


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[9, 9, 9]]])
    scores = IsolationForest.grow(points, 100, 128, seed=0).anomaly(points)
    assert scores.argmax() == 200 and scores[200] > 0.7 and np.median(scores) < 0.5


def test_identical_points_have_neutral_anomaly_scores():
    points = np.ones((10, 2))
    assert np.allclose(IsolationForest.grow(points, 5, 8, seed=0).anomaly(points), 0.5)
    assert [expected_depth(count) for count in (0, 1, 2)] == [0, 0, 1]
