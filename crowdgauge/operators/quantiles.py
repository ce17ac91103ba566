"""Exact quantiles for groups of any size.

Spark's `percentile` keeps every distinct value of a group in one task's memory. This module uses
two passes instead: the first builds a fine-grained histogram to find the buckets that contain the
target ranks, and the second shuffles and sorts only the values in those buckets.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.ranking import running_total
from crowdgauge.sources.scratch import materialize

_MAX_LISTED_BUCKETS = 1000
_BUCKETS_PER_RANGE = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    bound_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Return one row per group with a column for each entry of `quantiles`, e.g. 'q25': 0.25.

    For n sorted values, quantile p is linearly interpolated at zero-based rank p * (n - 1). Nulls
    and NaNs are ignored; groups with a null key or no values are omitted.

    `bound_columns` names the columns holding each group's finite minimum and maximum. They keep
    buckets narrow even when values cluster far from zero, as ids and timestamps do.
    """
    value = F.col(column).cast("double")
    bucketed = df.filter(value.isNotNull() & ~F.isnan(value)).select(
        *keys, value.alias("value"), bucket_index(value, bound_columns).alias("band")
    )
    ranks = {name: p * (F.col("total") - 1) for name, p in quantiles.items()}
    target_buckets = materialize(
        _find_quantile_buckets(bucketed, keys, list(ranks.values()))
    )
    # An IN filter on bucket ids discards most values far more cheaply than the join would.
    bucket_ids = target_buckets.agg(F.collect_set("band")).first()[0]
    if len(bucket_ids) <= _MAX_LISTED_BUCKETS:
        bucketed = bucketed.filter(F.col("band").isin(bucket_ids))

    value_counts = (
        lookup_join(bucketed, target_buckets, [*keys, "band"])
        .groupBy(*keys, "band", "below_band", "total", "value")
        .agg(F.count("*").alias("rows"))
    )
    ranked = running_total(
        value_counts, ["value"], F.col("rows"), "in_band", [*keys, "band"]
    )
    ranked = ranked.withColumn("end", F.col("below_band") + F.col("in_band"))
    quantile_exprs = (_interpolate(rank).alias(name) for name, rank in ranks.items())
    return ranked.groupBy(*keys, "total").agg(*quantile_exprs).drop("total")


def bucket_index(value: Column, bound_columns: tuple[str, str] | None = None) -> Column:
    """Return an order-preserving bucket index; all doubles fit in under 400,000 buckets.

    A bucket spans at most 0.4% of its values' magnitude and at most 1/4,096 of the given range.
    """
    log_magnitude = F.log1p(F.least(F.abs(value), F.lit(sys.float_info.max)))
    bucket = F.signum(value) * log_magnitude * 256
    if bound_columns:
        low, high = (F.col(name) / 2 for name in bound_columns)
        normalized = F.least(
            F.greatest(F.try_divide(value / 2 - low, high - low), F.lit(0)), F.lit(1)
        )
        bucket += normalized * _BUCKETS_PER_RANGE
    # A non-nullable result stops the join from inferring a null check that recomputes the bucket.
    return F.zeroifnull(bucket.try_cast("int"))


def _contains_rank(rank: Column) -> Column:
    """Return whether `rank` is in the half-open interval [`end` - `rows`, `end`)."""
    return (F.col("end") - F.col("rows") <= rank) & (rank < F.col("end"))


def _find_quantile_buckets(
    bucketed: DataFrame, keys: Sequence[str], ranks: list[Column]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    has_target_rank = F.lit(False)
    for rank in ranks:
        has_target_rank |= _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))
    return (
        bucketed.groupBy(*keys, "band")
        .agg(F.count("*").alias("rows"))
        .withColumn("end", F.sum("rows").over(group_window.orderBy("band")))
        .withColumn("total", F.sum("rows").over(group_window))
        .filter(has_target_rank)
        .select(
            *keys, "band", (F.col("end") - F.col("rows")).alias("below_band"), "total"
        )
    )


def _interpolate(rank: Column) -> Column:
    low = F.max(F.when(_contains_rank(F.floor(rank)), F.col("value")))
    high = F.max(F.when(_contains_rank(F.ceil(rank)), F.col("value")))
    return F.when(low == high, low).otherwise(
        low + (high - low) * (rank - F.floor(rank))
    )
