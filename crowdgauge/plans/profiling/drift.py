"""Measure per-column distribution drift between consecutive periods of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named, numeric_columns
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.ranking import number_rows, running_total
from crowdgauge.operators.reshape import unpivot_columns
from crowdgauge.sources.scratch import materialize

_COMPARISON_KEYS = ["period", "column_name"]


def compute_drift(df: DataFrame, period_col: str, columns: Sequence[str]) -> DataFrame:
    """Compare the distribution of each of `columns` between consecutive values of `period_col`.

    Returns (period, column_name, previous, value_count, previous_count, new_values, distance).
    The distance is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance for all others. It is exact, ignores nulls, and is null if either period has no values.
    Values are counted first and then summed by range, so no single task processes a whole column.
    """
    periods = df.select(named(period_col).alias("period")).dropna().distinct()
    numbered_periods = materialize(number_rows(periods, ["period"]))
    previous_periods = numbered_periods.select("period", F.col("position") + 1).toDF(
        "previous", "position"
    )
    period_pairs = materialize(
        numbered_periods.join(previous_periods, "position").drop("position")
    )

    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    categorical_cols = [name for name in columns if name not in numeric_cols]
    numeric_counts, categorical_counts = (
        _current_and_previous_counts(
            unpivot_columns(df, names, dtype, [period_col]), period_pairs
        )
        for names, dtype in ((numeric_cols, "double"), (categorical_cols, "string"))
    )
    # Use integer numerators over a common denominator to keep the sums exact.
    operand_cols = ("now", "before", "value_count", "previous_count")
    current_freq, previous_freq, value_count, previous_count = (
        F.col(name).cast("decimal(18)") for name in operand_cols
    )
    scaled_diff = current_freq * previous_count - previous_freq * value_count
    cumulative_diffs = running_total(
        numeric_counts, ["value"], scaled_diff, "gap", _COMPARISON_KEYS
    )
    new_values = F.count_if(F.col("before") == 0).alias("new_values")
    numeric_drift, categorical_drift = (
        counts.groupBy(*_COMPARISON_KEYS, "value_count", "previous_count").agg(
            new_values, scaled_distance.cast("double").alias("size")
        )
        for counts, scaled_distance in (
            (cumulative_diffs, F.max(F.abs("gap"))),
            (categorical_counts, F.sum(F.abs(scaled_diff)) / 2),
        )
    )
    comparisons = period_pairs.withColumn(
        "column_name", F.explode(F.lit(list(columns)).cast("array<string>"))
    )
    count_cols = ["value_count", "previous_count", "new_values"]
    distance = F.try_divide("size", (value_count * previous_count).cast("double"))
    return (
        comparisons.join(
            numeric_drift.unionByName(categorical_drift), _COMPARISON_KEYS, "left"
        )
        .select(*_COMPARISON_KEYS, "previous", *count_cols, distance.alias("distance"))
        .fillna(0, count_cols)
    )


def _current_and_previous_counts(
    unpivoted_df: DataFrame, period_pairs: DataFrame
) -> DataFrame:
    """Count each value in the current (`now`) and previous (`before`) periods, with both totals."""
    keys = [*_COMPARISON_KEYS, "value"]
    counts = materialize(unpivoted_df.toDF(*keys).dropna().groupBy(keys).count())
    period_roles = period_pairs.withColumn("compared", F.col("period")).unpivot(
        "compared", ["period", "previous"], "role", "period"
    )
    current_freq, previous_freq = (
        F.sum(F.when(F.col("role") == role, F.col("count")).otherwise(0))
        for role in ("period", "previous")
    )
    paired_counts = materialize(
        lookup_join(counts, period_roles, ["period"])
        .groupBy(F.col("compared").alias("period"), "column_name", "value")
        .agg(current_freq.alias("now"), previous_freq.alias("before"))
    )
    totals = paired_counts.groupBy(_COMPARISON_KEYS).agg(
        F.sum("now").alias("value_count"), F.sum("before").alias("previous_count")
    )
    return lookup_join(paired_counts, totals, _COMPARISON_KEYS)
