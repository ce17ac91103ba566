"""Skew-tolerant lead operations over event sequences of any length.

Regular keys use one window partition each. That would overload a task for a hot key, so its rows
are deduplicated and range-partitioned evenly, however clustered their timestamps are. Each
partition is sorted locally, and only boundary rows are combined to link adjacent partitions.
Results therefore include `copies`, the number of input rows each output row represents. The `time`
column must not contain nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.skew import Step, route_hot_keys
from crowdgauge.sources.scratch import materialize


def with_next(
    df: DataFrame,
    key: str,
    time: str,
    columns: Sequence[str],
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add `copies` and `next`, a struct of `columns` from the row following the last copy.

    Rows are ordered by `time`, then by `ties`; rows that tie on both must be identical. `next` is
    null for the last row of each key.
    """
    order_by = [time, *ties]
    value = F.struct(*columns)
    return _apply_with_skew_handling(
        df,
        key,
        lambda events: _with_lead(events, [key], order_by, value),
        lambda events: _with_lead_in_slices(events, key, order_by, value),
        "next",
    )


def with_next_time(df: DataFrame, key: str, time: str) -> DataFrame:
    """Add `copies` and `next_time`, the key's next strictly later timestamp or null if none."""

    def handle_regular_keys(events: DataFrame) -> DataFrame:
        # Descending order gives an expanding frame, which Spark evaluates in linear time.
        desc_window = Window.partitionBy(key).orderBy(F.desc(time))
        running_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        lagged = events.withColumn("_step", F.lag(time).over(desc_window))
        return lagged.withColumn(
            "next_time", F.min(F.nullif("_step", time)).over(running_window)
        )

    def handle_hot_keys(events: DataFrame) -> DataFrame:
        timestamps = _with_lead_in_slices(
            events.select(key, time).distinct(), key, [time], F.col(time)
        )
        next_times = materialize(
            timestamps.select(key, time, F.col("next").alias("next_time"))
        )
        return lookup_join(events, next_times, [key, time])

    return _apply_with_skew_handling(
        df, key, handle_regular_keys, handle_hot_keys, "next_time"
    )


def _with_lead(
    df: DataFrame, partition_keys: list[str], order_by: list, value: Column
) -> DataFrame:
    return df.withColumn(
        "next", F.lead(value).over(Window.partitionBy(partition_keys).orderBy(order_by))
    )


def _with_lead_in_slices(
    df: DataFrame, key: str, order_by: list, value: Column
) -> DataFrame:
    by_range = df.repartitionByRange(key, *order_by)
    partition_keys = [key, "_slice"]
    partitioned = materialize(by_range.withColumn("_slice", F.spark_partition_id()))
    is_first = (
        F.row_number().over(Window.partitionBy(partition_keys).orderBy(order_by)) == 1
    )
    flagged = _with_lead(partitioned, partition_keys, order_by, value).withColumns(
        {"_first": is_first, "_last": F.isnull("next")}
    )
    boundary_rows = _with_lead(
        flagged.filter(F.col("_first") | F.col("_last")), [key], order_by, value
    )
    return flagged.filter(~F.col("_last")).unionByName(boundary_rows.filter("_last"))


def _apply_with_skew_handling(
    df: DataFrame, key: str, regular_step: Step, hot_step: Step, output_column: str
) -> DataFrame:
    """Apply `hot_step` to the deduplicated rows of hot keys and `regular_step` to all other rows."""
    result_columns = [*df.columns, "copies", output_column]

    def apply_regular_step(events: DataFrame) -> DataFrame:
        return regular_step(
            events.withColumn("copies", F.lit(1).cast("bigint"))
        ).select(result_columns)

    def apply_hot_step(events: DataFrame) -> DataFrame:
        return hot_step(
            events.groupBy(df.columns).agg(F.count("*").alias("copies"))
        ).select(result_columns)

    return route_hot_keys(df, key, apply_regular_step, apply_hot_step)
