"""Profile a whole table and track daily drift in value shares."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.columns import numeric_columns, require_columns, text_columns
from crowdgauge.operators import statistics
from crowdgauge.operators.cleaning import MISSING_MARKERS, drop_columns, nullify_missing
from crowdgauge.operators.reshape import unpivot_columns, union_tables
from crowdgauge.session import run_concurrently
from crowdgauge.sources.scratch import materialize

_STATISTIC_LABELS = {
    "value_count": "count",
    "mean": "mean",
    "std": "std",
    "min_value": "min",
    "q25": "25%",
    "q50": "50%",
    "q75": "75%",
    "max_value": "max",
}


class Profile(NamedTuple):
    """Profiling results, with one DataFrame per section."""

    shape: DataFrame
    describe: DataFrame
    distinct: DataFrame
    histogram: DataFrame
    counts: DataFrame
    shares: DataFrame

    def stacked(self) -> DataFrame:
        """Union all sections into one DataFrame of (section, column_name, item, value)."""
        entry_cols = ("item", "value")
        summary_stats = self.describe.withColumnsRenamed(_STATISTIC_LABELS)
        labels = list(_STATISTIC_LABELS.values())
        sections = {
            "shape": unpivot_columns(
                self.shape, ["rows", "columns"], "double", names=entry_cols
            ),
            "describe": unpivot_columns(
                summary_stats, labels, "double", ["column_name"], entry_cols
            ),
            "distinct": _entries(self.distinct, F.lit(None), "distinct_count"),
            "histogram": _entries(self.histogram, F.col("bin"), "value_count"),
            "counts": _entries(self.counts, F.col("value"), "value_count"),
            "shares": _entries(self.shares, F.col("value"), "percent"),
        }
        section_dfs = (
            df.withColumn("section", F.lit(name)) for name, df in sections.items()
        )
        return union_tables(section_dfs).select("section", "column_name", *entry_cols)


def _entries(df: DataFrame, item: Column, value_col: str) -> DataFrame:
    return df.select(
        "column_name",
        item.cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )


def profile_table(
    df: DataFrame,
    id_column: str | None,
    charted_cols: Sequence[str],
    *,
    bins: int = 6,
    missing_markers: Collection[str] = MISSING_MARKERS,
) -> Profile:
    """Profile a table, excluding its ID column and treating NaN and `missing_markers` as null.

    Computes summary statistics for numeric columns and cardinality for text columns. Each of
    `charted_cols` gets a histogram if numeric and value counts otherwise; all other columns get
    value shares. The table is scanned five times, reading only the required columns each time.
    """
    cleaned_df = nullify_missing(
        drop_columns(df, id_column) if id_column else df, missing_markers
    )
    require_columns(cleaned_df, charted_cols)
    histogram_cols = [
        name for name in numeric_columns(cleaned_df) if name in charted_cols
    ]
    value_count_cols = [
        name for name in cleaned_df.columns if name not in histogram_cols
    ]

    def profile_numeric_columns() -> tuple[DataFrame, DataFrame, DataFrame]:
        moments = statistics.numeric_moments(cleaned_df)
        return (
            statistics.table_shape(cleaned_df, moments),
            statistics.describe_numeric(cleaned_df, moments),
            statistics.histograms(cleaned_df, histogram_cols, bins, moments),
        )

    (shape, summary_stats, histogram), counts = run_concurrently(
        df.sparkSession,
        profile_numeric_columns,
        lambda: materialize(statistics.value_counts(cleaned_df, value_count_cols)),
    )
    is_charted = F.col("column_name").isin(list(charted_cols))
    return Profile(
        shape=shape,
        describe=summary_stats,
        distinct=statistics.summarize_counts(counts, text_columns(cleaned_df)),
        histogram=histogram,
        counts=counts.filter(is_charted),
        shares=statistics.value_shares(counts.filter(~is_charted)),
    )


def daily_value_shares(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's percentage of its column, both per `log_date` and over all days."""
    counts = materialize(statistics.value_counts(logs, columns, ["log_date"]))
    # Safe to broadcast: one row per column and calendar day, regardless of cardinality.
    totals = (
        counts.groupBy("log_date", "column_name")
        .agg(F.sum("value_count").alias("day_total"))
        .withColumn("total", F.sum("day_total").over(Window.partitionBy("column_name")))
    )
    value_window = Window.partitionBy("column_name", "value")
    return counts.join(F.broadcast(totals), ["log_date", "column_name"]).select(
        *counts.columns,
        statistics.percent(F.col("value_count"), "day_total").alias("day_percent"),
        statistics.percent(F.sum("value_count").over(value_window), "total").alias(
            "overall_percent"
        ),
        (F.col("log_date") == F.min("log_date").over(value_window)).alias("is_new"),
    )
