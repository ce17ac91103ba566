"""Column statistics for any table, each in a fixed number of scans regardless of column count."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.columns import (
    named,
    numeric_columns,
    require_columns,
    text_columns,
)
from crowdgauge.operators.cleaning import nullify_missing
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.quantiles import exact_quantiles
from crowdgauge.operators.ranking import number_rows
from crowdgauge.operators.reshape import unpivot_columns
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import column_names_to_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def table_shape(df: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Return one row with the `rows` and `columns` counts. Pass `numeric_moments` to skip the scan."""
    column_count = F.lit(len(df.columns)).alias("columns")
    if moments is not None and numeric_columns(df):
        return moments.agg(F.max("rows").alias("rows"), column_count)
    return df.agg(F.count("*").alias("rows"), column_count)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with its `column_name` and the aggregates from `build_aggs`.

    All aggregates are computed in a single scan, which is several times faster than unpivoting the
    columns and grouping by name.
    """

    def build_struct(name: str) -> Column:
        fields = (expr.alias(alias) for alias, expr in build_aggs(name).items())
        return F.struct(F.lit(name).alias("column_name"), *fields)

    if not columns:
        # Use a placeholder column to give the empty result the correct schema.
        placeholder = df.select(F.lit(0.0).alias("none"))
        return aggregate_per_column(placeholder, ["none"], build_aggs).limit(0)
    return df.agg(F.array(*map(build_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return nullify_missing(df).select(
        [named(name).cast("double").alias(name) for name in columns]
    )


def numeric_moments(df: DataFrame) -> DataFrame:
    """Materialize single-pass statistics for each numeric column, plus the table's `rows` count.

    `low` and `high` are the minimum and maximum finite values. Null and NaN are ignored.
    """

    def build_moments(name: str) -> dict[str, Column]:
        value = named(name)
        finite_value = F.when(F.abs(value) < math.inf, value)
        return {
            "rows": F.count("*"),
            "value_count": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "low": F.min(finite_value),
            "high": F.max(finite_value),
        }

    columns = numeric_columns(df)
    return materialize(
        aggregate_per_column(_as_doubles(df, columns), columns, build_moments)
    )


def describe_numeric(df: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Return each numeric column's count, mean, sample stddev, min, max and exact quartiles.

    Null and NaN are ignored. Passing the table's `numeric_moments` saves a scan.
    """
    moments = numeric_moments(df) if moments is None else moments
    ranges = F.broadcast(moments.select("column_name", "low", "high"))
    values = unpivot_columns(df, numeric_columns(df), "double").join(
        ranges, "column_name"
    )
    quartiles = exact_quantiles(
        values, ["column_name"], "value", QUARTILES, ("low", "high")
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 6,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Count each column's finite values in `bins` equal-width bins from its minimum to its maximum.

    Bins include their lower edge, and the last also includes its upper edge. Empty bins are kept.
    The range of a constant column is widened by 0.5 on each side, and a column without values has
    no bins. Passing the table's `numeric_moments` saves a scan.
    """
    numeric_df = _as_doubles(df, columns)
    moments = numeric_moments(numeric_df) if moments is None else moments
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in moments.select("column_name", "low", "high").collect()
        if name in columns and low is not None
    }

    def assign_bin(name: str) -> Column:
        value, (low, high) = named(name), ranges[name]
        bin_index = F.floor(F.try_divide(bins * (value - low), F.lit(high - low)))
        return F.when(
            value.between(low, high), F.least(bin_index, F.lit(bins - 1))
        ).alias(name)

    def count_per_bin(name: str) -> dict[str, Column]:
        low, high = ranges.get(name, (0.0, 0.0))
        counts = F.array(*(F.count_if(named(name) == index) for index in range(bins)))
        return {"low": F.lit(low), "width": F.lit(high - low), "counts": counts}

    def get_bin_edge(index: Column) -> Column:
        return F.col("low") + index * F.col("width") / bins

    bin_counts = aggregate_per_column(
        numeric_df.select([*map(assign_bin, ranges)]), list(ranges), count_per_bin
    )
    return bin_counts.select(
        "*", F.posexplode("counts").alias("index", "value_count")
    ).select(
        "column_name",
        (F.col("index") + 1).alias("bin"),
        get_bin_edge(F.col("index")).alias("lower_edge"),
        get_bin_edge(F.col("index") + 1).alias("upper_edge"),
        "value_count",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (*by, column_name, value, value_count) for each non-null value, cast to string."""
    values = unpivot_columns(df, columns, "string", by).filter(F.isnotnull("value"))
    return values.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("value_count")
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Add a per-column `position` to `value_counts` output, by descending count and then value."""
    return number_rows(counts, [F.desc("value_count"), "value"], keys=["column_name"])


def percent(value: Column, total_col: str) -> Column:
    """Return `value` as a percentage of `total_col`, rounded half up to one decimal place."""
    return F.round(100 * value / F.col(total_col), 1)


def with_column_totals(
    counts: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each column's total value count per `by` group to `value_counts` output.

    Uses a join because a window would shuffle all of a column's values to a single task.
    """
    keys = [*by, "column_name"]
    return lookup_join(
        counts, counts.groupBy(keys).agg(F.sum("value_count").alias(output_col)), keys
    )


def value_shares(counts: DataFrame) -> DataFrame:
    """Add each value's `percent` of its column total to `value_counts` output."""
    share = percent(F.col("value_count"), "total").alias("percent")
    return with_column_totals(counts, "total").select(*counts.columns, share)


def summarize_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate `value_counts` output into each column's count, cardinality and mode."""
    summary = counts.groupBy("column_name").agg(
        F.sum("value_count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.min(F.struct(-F.col("value_count"), "value"))["value"].alias("top_value"),
        F.max("value_count").alias("top_count"),
    )
    full_summary = column_names_to_df(counts.sparkSession, columns).join(
        summary, "column_name", "left"
    )
    return full_summary.fillna(0, ["value_count", "distinct_count", "top_count"])


def describe_text(df: DataFrame) -> DataFrame:
    """Return each text column's exact cardinality and mode, breaking ties by lowest value."""
    columns = text_columns(df)
    return summarize_counts(value_counts(df, columns), columns)


def compute_associations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute chi-square and Cramer's V between each column and `target`, ignoring nulls.

    Over all cells, including empty ones, chi-square equals n * (sum(O ** 2 / (row * column)) - 1).
    Empty cells add nothing to that sum, so the full contingency table is never built.
    """
    outcomes = df.filter(named(target).isNotNull()).withColumn(
        "_outcome", named(target)
    )
    cells = materialize(value_counts(outcomes, columns, ["_outcome"]))
    observed = F.col("value_count").cast("double")
    column_stats = (
        with_column_totals(cells, "outcome_total", ["_outcome"])
        .groupBy("column_name", "value")
        .agg(
            F.sum("value_count").alias("rows"),
            (
                F.sum(observed * observed / F.col("outcome_total")) / F.sum(observed)
            ).alias("term"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("levels"),
            F.sum("term").alias("sum"),
        )
    )
    outcome_counts = cells.groupBy("column_name").agg(
        F.count_distinct("_outcome").alias("outcomes")
    )
    min_dof = F.least("levels", "outcomes") - 1
    phi_squared = F.when(min_dof >= 1, F.greatest(F.col("sum") - 1, F.lit(0.0)))
    return (
        column_names_to_df(df.sparkSession, columns)
        .join(column_stats, "column_name", "left")
        .join(outcome_counts, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "levels",
            (phi_squared * F.col("row_count")).alias("chi_square"),
            F.sqrt(F.try_divide(phi_squared, min_dof)).alias("cramers_v"),
        )
        .fillna(0, ["row_count", "levels"])
    )
