"""Drop unwanted columns and empty rows, and replace missing-value markers with null."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from crowdgauge.functions.columns import named, require_columns

# Strings that represent missing values in the input tables.
MISSING_MARKERS = ("", "NA", "None", "NaN")
# For arbitrary files: adds markers exported by spreadsheets, databases and DataFrame libraries.
COMMON_MISSING_MARKERS = (
    *MISSING_MARKERS,
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "nan",
)


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising an error on unknown names since they are most likely typos."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    all_non_null = F.lit(True)
    for name in df.columns:
        all_non_null &= named(name).isNotNull()
    return df.filter(all_non_null)


def drop_all_zero_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of `columns` are 0. Nulls do not count as zero."""
    require_columns(df, columns)
    all_zero = F.lit(True)
    for name in columns:
        all_zero &= named(name).eqNullSafe(0)
    return df.filter(~all_zero)


def nullify_missing(
    df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace NaN and exact matches of `markers` with null so that aggregates skip them."""
    return df.select(
        [_null_if_missing(field, markers).alias(field.name) for field in df.schema]
    )


def _null_if_missing(field: StructField, markers: Collection[str]) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), value)
    if isinstance(field.dataType, StringType) and markers:
        return F.when(~value.isin(list(markers)), value)
    return value
