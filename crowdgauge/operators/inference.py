"""Infer the types of string columns from a full scan of their values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named
from crowdgauge.functions.parsing import read_boolean, read_double, read_integer
from crowdgauge.operators.cleaning import MISSING_MARKERS, nullify_missing

SPARK_TYPES = {
    "empty": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}

_BOOLEAN, _INTEGER, _FRACTION, _OTHER = 1, 2, 4, 8
_TYPE_BY_FLAGS = {
    None: "empty",
    _BOOLEAN: "boolean",
    _INTEGER: "integer",
    _FRACTION: "double",
    _INTEGER | _FRACTION: "double",
}


def infer_column_types(
    df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> dict[str, str]:
    """Map each column to the first key of SPARK_TYPES that fits all of its non-missing values.

    Does not sample, since a single value can change the type. Spark's built-in inference would
    treat a numeric column containing one 'NA' as a string column.
    """
    type_flags = nullify_missing(df, markers).agg(
        *(F.bit_or(_type_flag(named(c))) for c in df.columns)
    )
    column_flags = zip(df.columns, type_flags.first())
    return {name: _TYPE_BY_FLAGS.get(flags, "string") for name, flags in column_flags}


def _type_flag(value: Column) -> Column:
    return (
        F.when(value.isNull(), None)
        .when(read_integer(value).isNotNull(), _INTEGER)
        .when(read_double(value).isNotNull(), _FRACTION)
        .when(read_boolean(value).isNotNull(), _BOOLEAN)
        .otherwise(_OTHER)
    )


def cast_to_inferred_types(
    df: DataFrame,
    column_types: Mapping[str, str],
    markers: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Cast columns to the types from `infer_column_types`, replacing missing values with null."""
    casts = [
        named(name).cast(SPARK_TYPES[dtype]).alias(name)
        for name, dtype in column_types.items()
    ]
    return nullify_missing(df, markers).select(casts)
