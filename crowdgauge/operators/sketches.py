"""Single-pass approximate statistics over a whole table, using fixed-size sketches.

A global aggregate would send one sketch per input partition to a single task, which is a lot of
data at a million partitions. To avoid this, sketches are merged in groups first.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named, numeric_columns
from crowdgauge.operators.cleaning import nullify_missing
from crowdgauge.operators.statistics import QUARTILES, aggregate_per_column

_MERGE_GROUPS = 1024


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return (value, occurrences, total) for values that make up at least `min_share` of a column.

    Every such value is reported, and none below `min_share - error`. The estimated `occurrences`
    are within `error * total` of the true count, and `total` is exact.
    """
    # A sketch that tracks m values miscounts by at most 3.5 / m of the total; size it for error / 2.
    max_tracked = F.lit(int(7 / error))
    max_reported = F.lit(int(1 / (min_share - error)) + 1)
    partial_sketches = _group_for_merge(df).agg(
        F.call_function("approx_top_k_accumulate", named(column), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Group by a constant: without a key, Spark fails when a task has no sketches to merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_reported)
    candidates = merged.select(
        F.inline(estimates).alias("value", "occurrences"), "total"
    )
    return candidates.filter(
        F.col("occurrences") >= (min_share - error / 2) * F.col("total")
    )


def approx_profile(
    df: DataFrame, sketch_bits: int = 14, kll_size: int = 2000
) -> DataFrame:
    """Estimate each column's cardinality and, if numeric, its quartiles, ignoring null and NaN.

    Cardinalities have a standard error of about 1 / sqrt(2 ** sketch_bits). Each quartile is an
    actual column value, taken from a KLL sketch with a maximum rank error of about 3 / `kll_size`.
    """
    # Project the inputs first to use codegen; sketch aggregates would run them in interpreted mode.
    hash_cols = {name: f"hash_{index}" for index, name in enumerate(df.columns)}
    numeric_cols = {
        name: f"number_{index}" for index, name in enumerate(numeric_columns(df))
    }
    inputs = nullify_missing(df, markers=()).select(
        *(_fingerprint(named(name)).alias(alias) for name, alias in hash_cols.items()),
        *(
            named(name).cast("double").alias(alias)
            for name, alias in numeric_cols.items()
        ),
    )
    partial_sketches = _group_for_merge(inputs).agg(
        *(F.count(alias).alias(f"{alias}_count") for alias in hash_cols.values()),
        *(
            F.hll_sketch_agg(alias, sketch_bits).alias(alias)
            for alias in hash_cols.values()
        ),
        *(
            F.kll_sketch_agg_double(alias, kll_size).alias(alias)
            for alias in numeric_cols.values()
        ),
    )

    def build_estimates(name: str) -> Mapping[str, Column]:
        count = F.zeroifnull(F.sum(f"{hash_cols[name]}_count"))
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_cols:
            kll_sketch = F.kll_merge_agg_double(numeric_cols[name], kll_size)
            estimates = F.kll_sketch_get_quantile_double(
                kll_sketch, F.lit(list(QUARTILES.values()))
            )
            quartiles = F.when(count > 0, estimates)
        return {
            "value_count": count,
            "distinct_count": F.hll_sketch_estimate(F.hll_union_agg(hash_cols[name])),
            **{alias: F.get(quartiles, index) for index, alias in enumerate(QUARTILES)},
        }

    return aggregate_per_column(partial_sketches, df.columns, build_estimates)


def _fingerprint(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))
