"""Tests for column statistics against pandas and NumPy, and for CSV schema inference."""

import numpy as np
import pandas as pd
import pytest

from crowdgauge.operators import statistics
from crowdgauge.plans.profiling import queries
from crowdgauge.plans.profiling.profile import profile_table
from crowdgauge.plans.profiling.untyped_csv import (
    read_inferred_csv,
    parse_csv_lines,
    write_typed_table,
)
from crowdgauge.schemas import FILE_LINE
from tests.comparison import assert_is_quantile, assert_rows
from tests.tables import table


def test_describe_numeric_matches_pandas(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/lineitem.parquet").select_dtypes("number")
    expected = [
        (name, int(n), *stats) for name, n, *stats in pdf.describe().T.itertuples()
    ]
    assert_rows(queries.describe_numeric(spark, small_dir), expected)


@pytest.mark.parametrize(
    "values", [[0.0, 2.0, 12.0], [5.0, 5.0], [-3.0, -1.0, 0.5, 9.0]]
)
def test_histograms_match_numpy_and_ignore_non_finite_values(spark, values):
    rows = [
        (value,) for value in [*values, None, float("nan"), float("inf"), -float("inf")]
    ]
    counts, edges = (array.tolist() for array in np.histogram(values, bins=6))
    result = statistics.histograms(table(spark, rows, "x double"), ["x"])
    assert_rows(result.drop("column_name"), zip(range(1, 7), edges, edges[1:], counts))


def test_describe_numeric_handles_infinite_values(spark):
    rows = [(value,) for value in (-float("inf"), 1.0, 2.0, 3.0, float("inf"))]
    summary = statistics.describe_numeric(table(spark, rows, "x double")).first()
    assert (summary.value_count, summary.q25, summary.q50, summary.q75) == (5, 1, 2, 3)


def test_approx_profile_is_within_tolerance(spark, any_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pdf = pd.read_parquet(f"{any_dir}/lineitem.parquet")
    result = queries.approx_profile(spark, any_dir).collect()
    assert [row.column_name for row in result] == list(pdf.columns)
    for name, count, distinct_count, *quartiles in result:
        values = pdf[name].dropna()
        assert count == len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if name in pdf.select_dtypes("number") and count:
            for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
                assert_is_quantile(estimate, values.tolist(), probability, 0.01)
        else:
            assert quartiles == [None] * 3


def test_schema_inference_uses_all_values_and_treats_na_markers_as_null(
    spark, tmp_path
):
    lines = [
        ",age,size,ok,note.1",
        '0,NA,1,True,"two\nlines"',
        "1,40,2.5,false,None",
        "2,,3,,7",
    ]
    (tmp_path / "answers.csv").write_text("\n".join(lines))
    df = read_inferred_csv(spark, str(tmp_path))
    expected_dtypes = {
        "age": "bigint",
        "size": "double",
        "ok": "boolean",
        "note.1": "string",
    }
    assert dict(df.dtypes) == expected_dtypes
    expected = [
        (None, 1.0, True, "two\nlines"),
        (40, 2.5, False, None),
        (None, 3.0, None, "7"),
    ]
    assert_rows(df, expected)


def test_duplicate_header_names_get_unique_suffixes(spark):
    lines = table(spark, [("f", 1, "a,A,a"), ("f", 2, "1,2,3")], FILE_LINE)
    assert parse_csv_lines(lines).first().asDict() == {"a": "1", "A_1": "2", "a_2": "3"}


def test_type_report_uses_original_header_names(spark, tmp_path):
    lines = table(spark, [("f", 1, ",Age,age,code"), ("f", 2, "0,1,x,")], FILE_LINE)
    report = write_typed_table(parse_csv_lines(lines, row_index=True), str(tmp_path))
    expected = [("Age", "integer"), ("age", "string"), ("code", "empty")]
    assert_rows(report.select("column_name", "inferred_type"), expected)


def test_value_counts_are_ranked_by_descending_count_then_value(spark):
    df = table(spark, [(value,) for value in ["b", "z", "z", "a", None]], "team string")
    ranked = statistics.rank_values(statistics.value_counts(df, ["team"]))
    assert_rows(ranked, [("team", "z", 2, 1), ("team", "a", 1, 2), ("team", "b", 1, 3)])


def test_columns_are_profiled_by_type_regardless_of_name(spark):
    rows = [(1, 2.0, "x", True), (2, 4.0, "NA", True), (3, None, "x", False)]
    df = table(spark, rows, "id int, value double, column_name string, `a.b` boolean")
    profile = profile_table(df, "id", ["value", "column_name"], bins=2)
    assert_rows(profile.shape, [(3, 3)])
    assert_rows(
        profile.histogram, [("value", 1, 2.0, 3.0, 1), ("value", 2, 3.0, 4.0, 1)]
    )
    assert_rows(profile.counts, [("column_name", "x", 2)])
    assert_rows(profile.shares, [("a.b", "true", 2, 66.7), ("a.b", "false", 1, 33.3)])


@pytest.mark.parametrize(
    "columns, row, sections", [("x string", "a", 3), ("x int", 1, 3)]
)
def test_profile_supports_table_with_single_column_type(spark, columns, row, sections):
    profile = profile_table(table(spark, [(row,)], columns), None, ["x"]).stacked()
    assert profile.select("section").distinct().count() == sections


@pytest.mark.parametrize("id_column, charted", [("typo", []), ("id", ["typo"])])
def test_profiling_unknown_column_raises(spark, id_column, charted):
    with pytest.raises(ValueError, match="typo"):
        profile_table(spark.range(3).selectExpr("id", "id AS x"), id_column, charted)
