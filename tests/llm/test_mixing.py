"""Test per-source budget allocation against an iterative reference, and resampling to target."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crowdgauge.llm import mixing, queries
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows
from tests.tables import table

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_capped_targets_match_iterative_redistribution(spark):
    sizes = {"": 0, "B": 10, "a": 90, "b": 4000, "\uffff": 300, "😀": 700, None: 5}
    weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
    sources_df = table(spark, list(sizes.items()), "source string, source_size bigint")
    result_df = mixing.allocate_budget(
        mixing.assign_weights_round_robin(sources_df, [1, 2, 3]), max_repeats=3
    )
    expected = brute_force.compute_capped_targets(sizes, weights, 3)
    assert_rows(result_df.select("source", "target"), expected.items())


def test_mix_approximates_targets_regardless_of_partitioning(spark, no_broadcast):
    sources = ["hot"] * 16 + [None] * 3 + ["rare"]
    rows = [(doc_id, sources[doc_id % 20], 1 + doc_id % 7) for doc_id in range(6000)]
    docs_df = table(spark, rows, DOC_SIZE_SCHEMA).withColumns(
        {"rate": F.lit("x"), "row": F.lit("y")}
    )
    weights_df = table(
        spark, [("hot", 2), (None, 1), ("rare", 5)], "source string, weight int"
    )
    mixed_rows = collect_sorted_rows(
        mixing.mix_sources(docs_df, weights_df, size=F.col("size"))
    )
    assert mixed_rows == collect_sorted_rows(
        mixing.mix_sources(docs_df.repartition(5), weights_df, size=F.col("size"))
    )

    shares = Counter()
    total_size = sum(size for *_, size in rows)
    for _, source, size, *extra_values in mixed_rows:
        shares[source] += size / total_size
        assert extra_values == ["x", "y"]
    assert shares == pytest.approx(
        {"rare": 0.15, "hot": 0.85 * 2 / 3, None: 0.85 / 3}, rel=0.03
    )
    repeat_counts = {(row[1], count) for row, count in Counter(mixed_rows).items()}
    assert repeat_counts == {("rare", 3), ("hot", 1), (None, 1), (None, 2)}


def test_source_without_weight_is_excluded_from_budget(spark):
    docs_df = table(spark, [(1, "a", 5), (2, "b", 5), (3, "a", None)], DOC_SIZE_SCHEMA)
    weights_df = table(spark, [("a", 1)], "source string, weight int")
    mixed_df = mixing.mix_sources(docs_df, weights_df, budget=10, size=F.col("size"))
    assert_rows(mixed_df, [(1, "a", 5), (3, "a", None)] * 2)


def test_edge_case_rows_are_sized_and_sampled_whole_without_python_udfs(
    spark, odd_dir, capsys
):
    result_df = queries.source_mix(spark, odd_dir)
    valid_df = result_df.filter(
        "taken IN (0, size, 2 * size, 3 * size) AND target <= 3 * source_size"
    )
    expected = [
        (doc_id, len(brute_force.words(text))) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(valid_df.select("doc_id", "size"), expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_corpus_returns_empty_mix(spark, bare_dir):
    assert queries.source_mix(spark, bare_dir).collect() == []
