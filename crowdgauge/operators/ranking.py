"""Top-k selection, row numbers and running totals without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.joins import null_safe_join
from crowdgauge.sources.scratch import Checkpointer, materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int | None) -> DataFrame:
    """Return the first `k` rows by `order_by` (all if None), with `position` as the first column.

    Each task emits only its local top `k`, and only the final `k` rows are numbered.
    """
    if k is None:
        ranked = number_rows(df, order_by)
    else:
        position = F.row_number().over(Window.orderBy(*order_by))
        ranked = df.orderBy(*order_by).limit(k).withColumn("position", position)
    return ranked.select("position", *df.columns)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered in `position`.

    Spark limits each group to `k` rows per task before the shuffle (WindowGroupLimit), so even a
    skewed group shuffles few rows. If `k` exceeds the threshold for that optimization, all rows
    are numbered using range partitioning instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = number_rows(df, order_by, keys=keys)
    else:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ranked = df.withColumn("position", position)
    return ranked.filter(F.col("position") <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group by `order_by`."""
    return top_k_per_group(df, keys, order_by, 1).drop("position")


def running_total(
    df: DataFrame,
    order_by: Order,
    amount: Column,
    output_column: str,
    keys: Sequence[str] = (),
    cut: Checkpointer = materialize,
) -> DataFrame:
    """Add `output_column`, the inclusive cumulative sum of `amount` within each group.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition is
    summed locally, then offset by the group's total from preceding partitions. `cut` checkpoints
    the partitions; jobs that run indefinitely should pass their `temporary_tables` checkpointer.
    """
    by_range = df.repartitionByRange(*keys, *order_by)
    partitioned = cut(by_range.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*keys, "_slice"]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(amount).over(running_window)
    if len(partitioned.inputFiles()) > 1:
        partitioned = null_safe_join(
            partitioned,
            F.broadcast(_carried(partitioned, keys, amount)),
            partition_keys,
            "left",
        )
        total += F.zeroifnull("_carried")
    else:
        # A single partition does not need a second shuffle.
        partitioned = partitioned.coalesce(1)
    return partitioned.withColumn(output_column, total).drop("_slice", "_carried")


def _carried(partitioned: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """Return each group's total over preceding partitions.

    Only a partition's first group can have one, so there is at most one row per partition.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys, "_slice", F.sum("_amount").over(preceding_window).alias("_carried")
        )
        .filter(F.isnotnull("_carried"))
    )


def number_rows(
    df: DataFrame,
    order_by: Order,
    output_column: str = "position",
    keys: Sequence[str] = (),
    cut: Checkpointer = materialize,
) -> DataFrame:
    """Add `output_column`, the one-based row number by `order_by` within groups of any size."""
    numbered = running_total(df, order_by, F.lit(1), output_column, keys, cut)
    return numbered.withColumn(output_column, F.col(output_column).cast("int"))
