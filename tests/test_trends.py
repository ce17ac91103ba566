"""Tests for trends export requests, cleaning and both region ranking methods."""

import datetime as dt

import pytest

from crowdgauge.plans.trends import analysis, exports
from tests.comparison import assert_rows, collect_sorted_rows
from tests.tables import table


def test_write_raw_exports_selects_requested_geo_and_keywords(
    spark, awkward_dir, tmp_path
):
    raw_exports = exports.read_exports(spark, awkward_dir)
    written_exports = exports.write_raw_exports(
        raw_exports, str(tmp_path), ["remote_job"], "2024-01-01", "2024-03-01", "WORLD"
    )
    assert written_exports.series.columns == [
        "geo",
        "week_date",
        "remote_job",
        "is_partial",
    ]
    assert written_exports.regions.columns == ["geo", "geo_name", "remote_job"]
    assert_rows(written_exports.stacked().select("geo").distinct(), [("WORLD",)])


@pytest.mark.parametrize("keywords", [["remote_job", "typo"], ["geo"], []])
def test_write_raw_exports_rejects_invalid_keywords_before_writing(
    spark, awkward_dir, tmp_path, keywords
):
    raw_exports = exports.read_exports(spark, awkward_dir)
    with pytest.raises(ValueError):
        exports.write_raw_exports(
            raw_exports, str(tmp_path), keywords, "2024-01-01", "2024-03-01"
        )
    assert not list(tmp_path.iterdir())


def test_clean_regions_is_idempotent_but_clean_series_rejects_cleaned_input(
    spark, awkward_dir
):
    cleaned_exports = exports.clean(exports.read_exports(spark, awkward_dir))
    assert_rows(
        exports.clean_regions(cleaned_exports.regions),
        collect_sorted_rows(cleaned_exports.regions),
    )
    with pytest.raises(ValueError, match="is_partial"):
        exports.clean_series(cleaned_exports.series)


def test_summary_ranks_only_top_regions_of_first_keyword(spark, tmp_path):
    rows = [("W", f"region {rank:02}", 100 - rank, rank) for rank in range(1, 22)]
    regions_df = table(
        spark, rows, "geo string, geo_name string, `node.js` int, `web app` int"
    )
    series_df = table(
        spark,
        [
            ("W", dt.date(2024, 1, 7), 1, 0, True),
            *[("W", dt.date(2024, 1, 14), 0, 0, False)] * 7,
        ],
        "geo string, week_date date, `node.js` int, `web app` int, is_partial boolean",
    )
    summary = exports.summarize(exports.Exports(series_df, regions_df), str(tmp_path))

    def get_top_region(ranking_df):
        return (
            ranking_df.filter("keyword = 'web app' AND position = 1").first().geo_name
        )

    assert get_top_region(summary.leaders) == "region 20"
    assert get_top_region(exports.top_regions(regions_df)) == "region 21"
    means_df = summary.stacked().filter("section = 'mean'").select("keyword", "value")
    assert_rows(means_df, [("node.js", 0.13), ("web app", 0.0)])
    assert spark.read.parquet(str(tmp_path / "kept_regions")).count() == 20
    assert spark.read.parquet(str(tmp_path / "keyword_series")).count() == 16


def test_correlation_is_null_for_constant_series_across_partitions(spark):
    series_df = spark.range(0, 9973, 1, 7).selectExpr(
        "string(id % 57) AS geo",
        "id % 57 AS flat",
        "id % 13 AS busy",
        "false AS is_partial",
    )
    result_df = analysis.keyword_correlation(series_df).select("correlation")
    assert_rows(result_df, [(None,)] * 57)
