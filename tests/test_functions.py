"""Tests for column expressions against expected values computed by hand or in Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdgauge.functions import dates, parsing, text
from tests.tables import table


def evaluate_expression(spark, expression, values, data_type="string"):
    df = table(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("place", expression(F.col("value"))).collect())
    ]


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_date_status_validates_leap_years_and_strict_format(spark):
    expected = {
        **dict.fromkeys(["2024-02-29", "2000-02-29", "0000-02-29", "2024-12-31"], "ok"),
        **dict.fromkeys(
            ["2023-02-29", "1900-02-29", "2024-04-31", "2024-03-00"], "bad_day"
        ),
        **dict.fromkeys(["2024-13-01", "2024-00-99"], "bad_month"),
        **dict.fromkeys(
            ["2024-3-1", "2024-03-01\n", " 2024-03-01", "", None], "bad_format"
        ),
    }
    assert_expression_results(spark, dates.date_status, expected)


@pytest.mark.parametrize(
    "day", ["2024-3-1", "20240301", "2023-02-29", "2024-13-01", "2024-03-01\n"]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        dates.parse_day(day)


def test_date_ranges_follow_calendar_across_leap_day(spark):
    assert dates.consecutive_days("2024-02-28", 3) == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ]
    paths = [row.day_path for row in dates.date_spine(spark, "2024-03-09", 3).collect()]
    assert paths == ["2024/03/09", "2024/03/10", "2024/03/11"]
    with pytest.raises(ValueError):
        dates.consecutive_days("2024-02-28", 0)


def test_week_starts_match_python_datetime(spark):
    days = [dt.date(2023, 12, 20) + dt.timedelta(days=offset) for offset in range(90)]
    mondays = {day: day - dt.timedelta(days=day.weekday()) for day in days}
    sundays = {day: day - dt.timedelta(days=day.isoweekday() % 7) for day in days}
    assert_expression_results(spark, dates.week_start, mondays, "date")
    assert_expression_results(spark, dates.sunday_week_start, sundays, "date")


def test_epoch_seconds_floors_and_ignores_dst(spark):
    expected = {
        dt.datetime(2024, 3, 10, 2, 30, 0, 700_000): 1_710_037_800,
        dt.datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        None: None,
    }
    assert_expression_results(spark, dates.epoch_seconds, expected, "timestamp_ntz")


def test_epoch_seconds_are_formatted_in_utc(spark):
    expected = {
        1_704_067_200.0: "2024-01-01 00:00:00",
        1_710_037_800.9: "2024-03-10 02:30:00",
        -0.5: "1969-12-31 23:59:59",
    }
    assert_expression_results(spark, dates.utc_text, expected, "double")


def test_integer_parsing_is_strict(spark):
    invalid = ["", " 1", "1 ", "1\n", "1.0", "1e3", "٣", "+", str(2**63)]
    expected = {"+7": 7, "007": 7, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}
    assert_expression_results(spark, parsing.read_integer, expected)


def test_timestamp_parsing_is_strict(spark):
    invalid = [
        "2024-03-01",
        "2024-03-01 24:00:00",
        "2023-02-29 00:00:00",
        "2024-03-01T10:00:00",
    ]
    expected = {
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, parsing.read_time, expected)


def test_fill_empty_replaces_only_null_and_empty_strings(spark):
    assert_expression_results(
        spark, text.fill_empty, {None: "No text", "": "No text", " ": " ", "hi": "hi"}
    )


def test_tokenization_excludes_compound_words(spark):
    expected = {
        "The Work work, full-time café 2024": ["The", "Work", "work", "café", "2024"],
        "a--b end. .start don't e.g. and/or": ["a", "b", "end", "start", "don", "t"],
        "x-" * 50_000 + "x tail": ["tail"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, text.words, expected)


def test_bigrams_exclude_compounds_and_require_single_space(spark):
    expected = {"z a b-c d y, e  f\ng h. i": ["z a", "d y", "g h"], "one": []}
    assert_expression_results(spark, text.phrases, expected)


def test_blank_non_letters_emits_one_space_per_replaced_code_point(spark):
    assert_expression_results(spark, text.blank_non_letters, {"a😀é\n#1 B": "a   #  B"})
