"""Individual steps of the search-interest jobs, each run on a full table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.operators import cleaning
from crowdgauge.plans.trends import exports
from crowdgauge.plans.trends.exports import read_exports
from crowdgauge.plans.trends.queries import FIRST_WEEK, LAST_WEEK
from crowdgauge.schemas import KEYWORDS


def trends_time_scan(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = KEYWORDS,
    first: str = FIRST_WEEK,
    last: str = LAST_WEEK,
    geo: str | None = None,
) -> DataFrame:
    """Select the weekly interest for the given keywords and date range."""
    return exports.select_series(
        read_exports(spark, data_dir).series, keywords, first, last, geo
    )


def trends_region_scan(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = KEYWORDS,
    geo: str | None = None,
) -> DataFrame:
    """Select the regional interest for the given keywords."""
    return exports.select_regions(read_exports(spark, data_dir).regions, keywords, geo)


def drop_columns(
    spark: SparkSession, data_dir: str, column_names: Sequence[str] = ("is_partial",)
) -> DataFrame:
    """Drop columns from the weekly table, raising an error if a column does not exist."""
    return cleaning.drop_columns(read_exports(spark, data_dir).series, *column_names)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the regional rows that have a missing value."""
    return cleaning.drop_null_rows(read_exports(spark, data_dir).regions)


def drop_all_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the regional rows in which every keyword column is 0."""
    return cleaning.drop_all_zero_rows(read_exports(spark, data_dir).regions, KEYWORDS)


def keyword_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean interest per market and keyword from the cleaned weekly series."""
    return exports.keyword_means(exports.clean(read_exports(spark, data_dir)).series)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the keyword means to two decimals for publishing, with ties rounded away from zero."""
    return keyword_means(spark, data_dir).withColumn(
        "mean_interest", F.round("mean_interest", 2)
    )


def top_regions_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top five regions among the first keyword's top twenty."""
    regions = exports.clean(read_exports(spark, data_dir)).regions
    return exports.top_regions(exports.top_regions_for_first_keyword(regions))
