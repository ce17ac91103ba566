"""Assign surrogate keys to the distinct values of string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.joins import null_safe_join
from crowdgauge.operators.ranking import number_rows


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (dimension, value) pairs of `columns`, including nulls, in one scan."""
    return df.unpivot([], list(columns), "dimension", "value").distinct()


def new_members(
    df: DataFrame, columns: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return (dimension, id, value) for the values of `columns` that are not in `existing`.

    Ids continue from each dimension's maximum existing id: null first, then in code point order.
    """
    values = distinct_values(df, columns)
    if existing is None:
        return _assign_surrogate_keys(values)
    new_values = null_safe_join(
        values, existing.drop("id"), ["dimension", "value"], "left_anti"
    )
    # Safe to broadcast: there is only one row per dimension.
    max_ids = F.broadcast(
        existing.groupBy("dimension").agg(F.max("id").alias("highest"))
    )
    numbered = _assign_surrogate_keys(new_values).join(max_ids, "dimension", "left")
    return numbered.withColumn("id", F.col("id") + F.zeroifnull("highest")).drop(
        "highest"
    )


def _assign_surrogate_keys(values: DataFrame) -> DataFrame:
    return number_rows(values, ["value"], "id", ["dimension"]).select(
        "dimension", "id", "value"
    )


def dimension_table(members: DataFrame, name: str) -> DataFrame:
    """Extract one dimension from `members` as a (<name>_id, <name>) table."""
    return members.filter(F.col("dimension") == name).select(
        F.col("id").alias(f"{name}_id"), F.col("value").alias(name)
    )


def as_members(dimension: DataFrame, name: str) -> DataFrame:
    """Convert a (<name>_id, <name>) dimension table to (dimension, id, value) member rows."""
    return dimension.select(
        F.lit(name).alias("dimension"),
        F.col(f"{name}_id").alias("id"),
        F.col(name).alias("value"),
    )
