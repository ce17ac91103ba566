"""Strict parsers for string columns; malformed values become null.

A plain cast would accept padded numbers and partial timestamps, hiding data quality problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def _cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def read_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `type_name`, returning null on overflow."""
    return _cast_if_matches(text, _INTEGER, type_name)


def read_double(text: Column) -> Column:
    """Parse a decimal number with an optional fraction and exponent."""
    return _cast_if_matches(text, _DECIMAL, "double")


def read_boolean(text: Column) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    return _cast_if_matches(text, _BOOLEAN, "boolean")


def read_time(text: Column) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format."""
    return _cast_if_matches(text, _TIME, "timestamp_ntz")


def read_text(text: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return F.nullif(text, F.lit(""))


def read_as(text: Column, type_name: str) -> Column:
    """Parse a string column as the Spark type `type_name`."""
    if type_name in ("int", "bigint"):
        return read_integer(text, type_name)
    parsers = {
        "double": read_double,
        "boolean": read_boolean,
        "timestamp_ntz": read_time,
        "string": read_text,
    }
    return parsers[type_name](text)
