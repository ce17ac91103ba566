"""Constants, predicates and filters shared by all jobs that read the player log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.dates import Day, day_literal

DIMENSIONS = ("action", "device", "region")
PLAY = "play"


def is_play() -> Column:
    """Return a predicate for play events. The match is case- and whitespace-sensitive."""
    return F.col("action") == PLAY


def is_complete() -> Column:
    """Return a predicate for fact table events: those with non-null action, device and region."""
    return F.isnotnull("action") & F.isnotnull("device") & F.isnotnull("region")


def log_date_between(start: Day, end: Day, *, include_last: bool = True) -> Column:
    """Return a log_date range predicate, which enables partition pruning on daily tables."""
    day, end_day = F.col("log_date"), day_literal(end)
    return (day >= day_literal(start)) & (
        day <= end_day if include_last else day < end_day
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def filter_plays_not_null(logs: DataFrame, *columns: str) -> DataFrame:
    """Return the play events with no nulls in `columns`."""
    return filter_not_null(logs.filter(is_play()), *columns)
