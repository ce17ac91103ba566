"""Search-interest jobs that read from a data directory and write any output to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.plans.trends import analysis, exports
from crowdgauge.schemas import KEYWORDS
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table

# Default twelve-month date range.
FIRST_WEEK = "2023-04-16"
LAST_WEEK = "2024-04-14"


def land_trend_exports(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = KEYWORDS,
    first: str = FIRST_WEEK,
    last: str = LAST_WEEK,
    geo: str | None = None,
) -> DataFrame:
    """Write the selected keywords and date range as two raw CSV tables, and read them back."""
    raw_exports = _read_exports(spark, data_dir)
    path = scratch_path(spark, "raw_trends")
    return exports.write_raw_exports(
        raw_exports, path, keywords, first, last, geo
    ).stacked()


def clean_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned weekly and regional tables as CSV, and read them back."""
    cleaned = exports.clean(_read_exports(spark, data_dir))
    return cleaned.store(scratch_path(spark, "cleaned_trends")).stacked()


def summarize_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each market: keyword means, and rankings within the first keyword's top regions."""
    raw_exports = _read_exports(spark, data_dir)
    return exports.summarize(
        raw_exports, scratch_path(spark, "trend_summary")
    ).stacked()


def interest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned wide table into one weekly series per market and keyword."""
    return exports.unpivot_keywords(exports.clean_series(_read_series(spark, data_dir)))


def top_regions_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions per market and keyword, ranked across all cleaned regions."""
    regions = read_table(spark, data_dir, "interest_by_region")
    return exports.top_regions(exports.clean_regions(regions))


def interest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of weeks missing from an export so they can be backfilled."""
    return analysis.find_series_gaps(_read_series(spark, data_dir))


def interest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks where interest spikes above its rolling baseline, per market and keyword."""
    return analysis.interest_spikes(_read_series(spark, data_dir))


def interest_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's interest with the same month a year earlier."""
    return analysis.year_over_year(_read_series(spark, data_dir))


def keyword_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise keyword correlations for each market."""
    return analysis.keyword_correlation(_read_series(spark, data_dir))


def mentions_vs_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each keyword's weekly forum mentions to its worldwide search interest."""
    submissions = read_table(spark, data_dir, "forum_posts")
    return analysis.mentions_vs_interest(submissions, _read_series(spark, data_dir))


def _read_exports(spark: SparkSession, data_dir: str) -> exports.Exports:
    return exports.read_exports(spark, data_dir, spread=True)


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_over_time")
