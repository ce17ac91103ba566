"""Helpers for referencing and selecting columns whose names come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def named(name: str) -> Column:
    """Return the column `name`, quoted so that it may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError for columns missing from `df`, which Spark's `drop` silently ignores."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of type `data_type`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType)
