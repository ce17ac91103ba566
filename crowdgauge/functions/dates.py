"""Date arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `unix_timestamp`, `date_trunc` and `date_format` convert TIMESTAMP_NTZ values using the
session time zone, which shifts times that fall into a daylight-saving gap. The expressions here
return the same result in every time zone, so no job has to change the caller's session.
"""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = (
    dt.date(1970, 1, 1) - dt.date.min
).days * SECONDS_PER_DAY

Day = dt.date | str


def parse_day(day: Day) -> dt.date:
    """Parse and validate a strict yyyy-MM-dd string; date objects are returned unchanged."""
    if isinstance(day, dt.date):
        return day
    if not re.fullmatch(_DAY_PATTERN, day):
        raise ValueError(f"{day!r} is not written as yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a calendar date: {error}") from None


def day_literal(day: Day) -> Column:
    """Validate `day` and return it as a date literal."""
    return F.lit(parse_day(day).isoformat()).cast("date")


def consecutive_days(start: Day, num_days: int) -> list[str]:
    """Return `num_days` consecutive dates from `start` as yyyy-MM-dd strings."""
    start_date = parse_day(start)
    if num_days < 1:
        raise ValueError(f"the number of days must be at least 1, not {num_days}")
    return [
        (start_date + dt.timedelta(days=offset)).isoformat()
        for offset in range(num_days)
    ]


def date_spine(spark: SparkSession, start: Day, num_days: int) -> DataFrame:
    """Return `num_days` consecutive dates from `start` as rows of (log_date, day_path)."""
    day = F.date_add(day_literal(start), F.col("id").cast("int"))
    return spark.range(0, num_days, 1, 1).select(
        day.alias("log_date"), day_path(day.cast("string")).alias("day_path")
    )


def day_path(day_text: Column | str) -> Column:
    """Convert yyyy-MM-dd to the yyyy/MM/dd path of a nested archive."""
    return F.translate(day_text, "-", "/")


def date_status(text: Column) -> Column:
    """Validate a date directory name, returning 'ok', 'bad_format', 'bad_month' or 'bad_day'."""
    return (
        F.when(~text.rlike(rf"\A{_DAY_PATTERN}\z") | text.isNull(), "bad_format")
        .when(~F.substring(text, 6, 2).between("01", "12"), "bad_month")
        .when(text.try_cast("date").isNull(), "bad_day")
        .otherwise("ok")
    )


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(time), "week")


def sunday_week_start(time: Column | str) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return F.date_sub(F.next_day(F.to_date(time), "Sunday"), 7)


def month_start(time: Column | str) -> Column:
    """Return the first day of the month. Cheaper to group by than `month_label`."""
    return F.trunc(F.to_date(time), "month")


def month_label(time: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(F.to_date(time), "yyyy-MM")


def epoch_seconds(time: Column) -> Column:
    """Return Unix epoch seconds, treating `time` as UTC and dropping fractional seconds."""
    # Counting from year 1 keeps the interval positive, so the cast always rounds down.
    since_year_one = time - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return since_year_one.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` after truncating each to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, floored to a whole second."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.floor(seconds).cast(
        "interval second"
    )


def utc_text(seconds: Column | str) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in UTC."""
    return utc_time(seconds).cast("string")
