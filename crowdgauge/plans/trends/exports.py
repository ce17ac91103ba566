"""Selecting, cleaning and summarising search-interest exports.

An export is a pair of wide tables with one column per keyword: a weekly series and a regional
breakdown. In both, the `geo` column identifies the market.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named
from crowdgauge.functions.dates import Day, day_literal
from crowdgauge.operators.cleaning import (
    drop_all_zero_rows,
    drop_columns,
    drop_null_rows,
)
from crowdgauge.operators.joins import fits_broadcast, lookup_join
from crowdgauge.operators.ranking import top_k_per_group
from crowdgauge.operators.reshape import unpivot_columns, union_tables
from crowdgauge.plans.profiling.untyped_csv import read_inferred_csv
from crowdgauge.session import run_concurrently
from crowdgauge.sources.csv_files import store_csv
from crowdgauge.sources.scratch import materialize, store
from crowdgauge.sources.tables import read_table

WORLD = "WORLD"

_KEY_COLUMNS = ("geo", "week_date", "geo_name")
# Maps the headers in downloaded export files to column names.
_FILE_HEADERS = {"date": "week_date", "isPartial": "is_partial", "geoName": "geo_name"}


class Exports(NamedTuple):
    """The weekly `series` and the breakdown by `regions` of one or more markets."""

    series: DataFrame
    regions: DataFrame

    def store(self, path: str) -> "Exports":
        """Overwrite the CSV directories `path/series` and `path/regions`, and read both back."""
        write_tasks = (
            partial(store_csv, df, f"{path}/{name}")
            for name, df in self._asdict().items()
        )
        return Exports(*run_concurrently(self.series.sparkSession, *write_tasks))

    def stacked(self) -> DataFrame:
        """Union both tables, with a `dataset` column set to 'time' or 'region'."""
        value_columns = [
            name for name in self.series.columns if name not in _KEY_COLUMNS
        ]
        labelled_dfs = (
            df.withColumn("dataset", F.lit(label))
            for df, label in zip(self, ("time", "region"))
        )
        return union_tables(labelled_dfs).select(
            "dataset", *_KEY_COLUMNS, *value_columns
        )


class Summary(NamedTuple):
    """Result of `summarize`: keyword `means`, top regions (`leaders`) and the underlying data."""

    means: DataFrame
    leaders: DataFrame
    series: DataFrame
    kept_regions: DataFrame

    def stacked(self) -> DataFrame:
        """Union `means` and `leaders`, with a `section` column set to 'mean' or 'top_region'."""
        means = self.means.withColumns(
            {
                "section": F.lit("mean"),
                "position": F.lit(0),
                "value": F.round("mean_interest", 2),
            }
        )
        leaders = self.leaders.withColumns(
            {"section": F.lit("top_region"), "value": F.col("interest").cast("double")}
        )
        combined = union_tables([means, leaders])
        return combined.select(
            "geo", "section", "keyword", "position", "geo_name", "value"
        )


def read_exports(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> Exports:
    """Read the exports for all markets from a data directory."""
    return Exports(
        read_table(spark, data_dir, "interest_over_time", spread=spread),
        read_table(spark, data_dir, "interest_by_region", spread=spread),
    )


def read_export_files(
    spark: SparkSession, series_path: str, regions_path: str, geo: str = WORLD
) -> Exports:
    """Read one market's downloaded export: two CSVs with a header row and a column per keyword."""
    series, regions = (
        read_inferred_csv(spark, path)
        .withColumnsRenamed(_FILE_HEADERS)
        .select(F.lit(geo).alias("geo"), "*")
        for path in (series_path, regions_path)
    )
    return Exports(series.withColumn("week_date", F.to_date("week_date")), regions)


def get_keywords(df: DataFrame) -> list[str]:
    """Return the keyword column names of a series or regional table, in order."""
    return [name for name in df.columns if name not in (*_KEY_COLUMNS, "is_partial")]


def _keyword_columns(df: DataFrame, keywords: Sequence[str]) -> list[Column]:
    available = get_keywords(df)
    if not keywords or not set(keywords) <= set(available):
        raise ValueError(
            f"cannot select the keywords {list(keywords)}; choose from {available}"
        )
    return [named(keyword) for keyword in keywords]


def _filter_by_geo(df: DataFrame, geo: str | None) -> DataFrame:
    return df if geo is None else df.filter(F.col("geo") == geo)


def select_series(
    series: DataFrame,
    keywords: Sequence[str],
    first: Day,
    last: Day,
    geo: str | None = None,
) -> DataFrame:
    """Select `keywords` for weeks from `first` to `last` inclusive, optionally for one market."""
    in_date_range = F.col("week_date").between(day_literal(first), day_literal(last))
    filtered = _filter_by_geo(series, geo).filter(in_date_range)
    return filtered.select(
        "geo", "week_date", *_keyword_columns(series, keywords), "is_partial"
    )


def select_regions(
    regions: DataFrame, keywords: Sequence[str], geo: str | None = None
) -> DataFrame:
    """Select `keywords` from the regional table, optionally for one market."""
    return _filter_by_geo(regions, geo).select(
        "geo", "geo_name", *_keyword_columns(regions, keywords)
    )


def write_raw_exports(
    exports: Exports,
    path: str,
    keywords: Sequence[str],
    first: Day,
    last: Day,
    geo: str | None = None,
) -> Exports:
    """Write the selected data as raw CSV, excluding markets missing from either table."""
    selected = Exports(
        select_series(exports.series, keywords, first, last, geo),
        select_regions(exports.regions, keywords, geo),
    )
    series_geos, region_geos = (df.select("geo").distinct() for df in selected)
    common_geos = materialize(series_geos.join(region_geos, "geo"))
    can_broadcast = fits_broadcast(common_geos)
    filtered_dfs = (
        lookup_join(df, common_geos, ["geo"], "left_semi", fits=can_broadcast)
        for df in selected
    )
    return Exports(*filtered_dfs).store(path)


def clean_series(series: DataFrame) -> DataFrame:
    """Drop the `is_partial` column, then rows with missing values. Partial weeks are kept."""
    return drop_null_rows(drop_columns(series, "is_partial"))


def clean_regions(regions: DataFrame) -> DataFrame:
    """Drop regions with a missing value or with zero interest for every keyword."""
    return drop_all_zero_rows(drop_null_rows(regions), get_keywords(regions))


def clean(exports: Exports) -> Exports:
    """Clean both tables of an export."""
    return Exports(clean_series(exports.series), clean_regions(exports.regions))


def unpivot_keywords(df: DataFrame) -> DataFrame:
    """Unpivot the keyword columns of a series or regional table into (keyword, interest) rows."""
    keys = [name for name in _KEY_COLUMNS if name in df.columns]
    return unpivot_columns(df, get_keywords(df), "int", keys, ("keyword", "interest"))


def keyword_means(series: DataFrame) -> DataFrame:
    """Return (geo, keyword, mean_interest) over all weeks."""
    keywords = get_keywords(series)
    means = series.groupBy("geo").agg(
        *(F.avg(named(name)).alias(name) for name in keywords)
    )
    return unpivot_columns(
        means, keywords, "double", ["geo"], ("keyword", "mean_interest")
    )


def top_regions(regions: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top regions per market and keyword, breaking ties by ascending region name."""
    order_by = [F.desc("interest"), "geo_name"]
    ranked = top_k_per_group(
        unpivot_keywords(regions), ["geo", "keyword"], order_by, limit
    )
    return ranked.select("geo", "keyword", "position", "geo_name", "interest")


def top_regions_for_first_keyword(regions: DataFrame, limit: int = 20) -> DataFrame:
    """Return each market's top regions by interest in the first keyword."""
    primary_sort, *tie_breakers = (
        named(keyword).desc() for keyword in get_keywords(regions)
    )
    return top_k_per_group(
        regions, ["geo"], [primary_sort, "geo_name", *tie_breakers], limit
    ).drop("position")


def summarize(exports: Exports, path: str) -> Summary:
    """Clean an export, write it as CSV under `path`, and summarise the stored tables.

    Only the first keyword's top regions are ranked, so keywords are compared where the primary one
    is most popular. For an unrestricted ranking, call `top_regions` on all cleaned regions.
    """
    cleaned = clean(exports).store(f"{path}/cleaned")
    series, candidate_regions = run_concurrently(
        exports.series.sparkSession,
        lambda: store(unpivot_keywords(cleaned.series), f"{path}/keyword_series"),
        lambda: store(
            top_regions_for_first_keyword(cleaned.regions), f"{path}/kept_regions"
        ),
    )
    return Summary(
        keyword_means(cleaned.series),
        top_regions(candidate_regions),
        series,
        candidate_regions,
    )
