"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import datetime as dt
import math

import pytest

from crowdgauge import schemas
from crowdgauge.registry import discover_queries
from tests.comparison import assert_rows
from tests.tables import arrow_schema, make_event, write_table

QUERIES = discover_queries()
ANSWER_SCHEMA = "employee_id bigint, survey_wave int, age int, team string, productivity_change string"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            write_table(
                tmp_path,
                table_name,
                rows,
                arrow_schema(schemas.TABLES.get(table_name, ANSWER_SCHEMA)),
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def march_date(day):
    return dt.date(2024, 3, 1) + dt.timedelta(day - 1)


def make_march_event(day, time="10:00:00", delivered=None, **overrides):
    return make_event(
        f"{march_date(day)} {time}", str(march_date(delivered or day)), **overrides
    )


def item(content_id, category=None, artist=None):
    return content_id, "title", category, 60, artist


def post(
    post_id, body, community="c", score=1, author="a", day=6, fetched=20, title="-"
):
    created_epoch = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc).timestamp()
    community_struct = {"display_name": community}
    return (
        post_id,
        title,
        body,
        author,
        created_epoch,
        score,
        community_struct,
        dt.datetime(2024, 3, fetched),
    )


def week(week_date, interest, geo="WORLD"):
    return geo, week_date, interest, None, None, None, False


def test_rolling_windows_include_start_date_and_exclude_earlier_dates(run):
    visits = [(1, 1), (1, 1), (7, 2), (8, 3), (9, None), (29, 3)]
    rows = [make_march_event(day, user_id=user_id) for day, user_id in visits]
    expected = [
        (1, 1, 1, 1, 1, 1.0),
        (7, 1, 2, 2, 1, 0.5),
        (8, 1, 2, 3, 1, 1 / 3),
        (29, 1, 1, 2, 0, 0.5),
    ]
    result_df = run("rolling_active_users", activity_logs=rows)
    assert_rows(result_df, [(march_date(day), *metrics) for day, *metrics in expected])


def test_retention_starts_weeks_on_monday_and_allows_inactive_weeks(run):
    result_df = run(
        "weekly_retention",
        activity_logs=[
            make_march_event(3),
            make_march_event(3, user_id=2),
            make_march_event(4),
            make_march_event(18),
            make_march_event(19),
        ],
    )
    cohort_week = dt.date(2024, 2, 26)
    assert_rows(
        result_df,
        [
            (cohort_week, 0, 2, 2, 1.0),
            (cohort_week, 1, 1, 2, 0.5),
            (cohort_week, 3, 1, 2, 0.5),
        ],
    )


def test_engagement_cube_counts_distinct_users_across_regions(run):
    rows = [
        make_march_event(1),
        make_march_event(1, region="EU", action="skip", session_id=None),
        make_march_event(1, device=None),
    ]
    counts_by_region = {"US": (1, 1, 1, 1), "EU": (1, 0, 1, 0), None: (2, 1, 1, 1)}
    grouping_keys = [
        (month, device) for month in ("2024-03", None) for device in ("mobile", None)
    ]
    expected = [
        (m, region, d, *counts)
        for m, d in grouping_keys
        for region, counts in counts_by_region.items()
    ]
    assert_rows(run("engagement_cube", activity_logs=rows), expected)


def test_user_summary_breaks_ties_by_lowest_value_and_handles_null_timestamps(run):
    rows = [
        make_march_event(1),
        make_march_event(2),
        make_march_event(4, device="TV", content_id=2),
        make_march_event(4, device="TV", content_id=2),
    ]
    rows.append(
        make_event(
            None, "2024-03-01", user_id=2, action="skip", device=None, session_id=None
        )
    )
    result_df = run(
        "user_summary",
        activity_logs=rows,
        content_metadata=[item(1, "b"), item(2, "a")],
    )
    first_and_last_seen = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 4, 10)
    assert_rows(
        result_df,
        [
            (1, *first_and_last_seen, 3, 2, 1, 4, "TV", "a"),
            (2, None, None, 0, 0, 0, 0, None, None),
        ],
    )


def test_content_engagement_includes_unplayed_and_uncatalogued_items(run):
    rows = [
        make_march_event(1, user_id=None),
        *[make_march_event(1, action="skip")] * 2,
        make_march_event(1, action="Play"),
    ]
    result_df = run(
        "content_engagement", activity_logs=rows, content_metadata=[item(2), item(2)]
    )
    assert_rows(
        result_df, [(1, False, 1, 0, 2, 0, 0, 2.0), (2, True, 0, 0, 0, 0, 0, None)]
    )


def test_artist_chart_takes_previous_rank_from_prior_week_only(run):
    rows = [
        make_march_event(4),
        make_march_event(4, content_id=2),
        make_march_event(11),
        make_march_event(25),
    ]
    items = [item(1, artist="b"), item(1, artist="b"), item(2, artist="a")]
    expected = [
        (4, 1, "a", None),
        (4, 2, "b", None),
        (11, 1, "b", 2),
        (25, 1, "b", None),
    ]
    result_df = run("weekly_artist_chart", activity_logs=rows, content_metadata=items)
    assert_rows(
        result_df,
        [
            (march_date(day), "US", rank, artist, 1, prev_rank)
            for day, rank, artist, prev_rank in expected
        ],
    )


def test_trending_content_requires_week_over_week_growth(run):
    rows = [
        make_march_event(4),
        make_march_event(4),
        make_march_event(4, content_id=2),
        make_march_event(11),
        make_march_event(25),
        make_march_event(25, user_id=2),
    ]
    expected = [
        (march_date(4), 1, 1, 1, 0, 1),
        (march_date(4), 2, 2, 1, 0, 1),
        (march_date(25), 1, 1, 2, 0, 2),
    ]
    assert_rows(run("trending_content", activity_logs=rows), expected)


def test_category_plays_uses_only_snapshot_effective_on_play_date(run):
    snapshots = [
        (*item(1, "a"), march_date(2)),
        (*item(1, "b"), march_date(2)),
        (*item(2, "c"), march_date(5)),
    ]
    rows = [
        make_march_event(1),
        make_march_event(2),
        make_march_event(2),
        make_march_event(5),
    ]
    result_df = run(
        "category_plays_as_of", activity_logs=rows, content_snapshots=snapshots
    )
    assert_rows(
        result_df,
        [(march_date(1), None, 1), (march_date(2), "b", 2), (march_date(5), None, 1)],
    )


def test_daily_peak_hour_breaks_ties_by_earliest_hour(run):
    rows = [make_march_event(1, "23:59:59"), make_march_event(1, "08:00:00")] * 2 + [
        make_march_event(1, "00:00:00"),
        make_march_event(1, region=None),
    ]
    assert_rows(
        run("daily_peak_hour", activity_logs=rows), [(march_date(1), "US", 8, 2, 5)]
    )


def test_sessions_active_in_same_second_are_concurrent(run):
    session_times = [
        ("a", "10:00:00"),
        ("a", "10:00:09.1"),
        ("b", "10:00:09.9"),
        ("c", "23:59:59"),
    ]
    rows = [
        make_march_event(1, time, session_id=session_id)
        for session_id, time in session_times
    ]
    expected = (
        march_date(1),
        "US",
        3,
        2,
        dt.datetime(2024, 3, 1, 10, 0, 9),
        11,
        12 / 86400,
    )
    assert_rows(run("concurrent_sessions", activity_logs=rows), [expected])


def test_interest_spike_requires_eight_week_baseline_and_50_percent_increase(run):
    series_by_geo = {"a": [10] * 4 + [30] * 5, "b": [10] * 7 + [99], "c": [0] * 8 + [9]}
    rows = [
        week(march_date(7 * n), value, geo)
        for geo in series_by_geo
        for n, value in enumerate(series_by_geo[geo])
    ]
    expected = ("a", "remote_work", march_date(56), 30, 20.0, 8, 1.5)
    assert_rows(run("interest_spikes", interest_over_time=rows), [expected])


def test_year_over_year_ratio_is_null_when_prior_year_is_zero(run):
    weeks = [(2021, 7, 0), (2022, 6, 10), (2022, 6, 4), (2022, 13, 20), (2023, 5, 30)]
    rows = [week(dt.date(year, 3, day), interest) for year, day, interest in weeks]
    result_df = run("interest_year_over_year", interest_over_time=rows).drop(
        "geo", "keyword", "month"
    )
    assert_rows(
        result_df, [(1, 0.0, None, None), (2, 15.0, 0.0, None), (1, 30.0, 15.0, 2.0)]
    )


def test_interest_gaps_treats_all_null_week_as_missing(run):
    rows = [
        week(march_date(day), value)
        for day, value in [(3, 1), (10, 1), (17, None), (31, 1)]
    ]
    result_df = run("interest_gaps", interest_over_time=rows)
    assert_rows(
        result_df, [("WORLD", "remote_work", march_date(10), march_date(31), 2)]
    )


def test_mentions_count_once_per_post_using_latest_fetch(run):
    posts = [
        post(1, "Remote Worker, remote work"),
        post(2, None),
        post(2, "remote job", fetched=9),
    ]
    weeks = [week(march_date(3), 40), week(march_date(3), 99, geo="US")]
    result_df = run("mentions_vs_interest", forum_posts=posts, interest_over_time=weeks)
    zero_mention_rows = [
        (march_date(3), keyword, 2, 0, None) for keyword in schemas.KEYWORDS[1:]
    ]
    assert_rows(
        result_df, [(march_date(3), "remote_work", 2, 1, 40), *zero_mention_rows]
    )


def test_distinctive_words_excludes_words_common_to_all_communities(run):
    posts = [post(1, "desk Tea tea the full-time cup bag"), post(2, "desk", "d")]
    posts.append(post(3, "lamp", community=None))
    result_df = run("distinctive_words", forum_posts=posts, stop_words=[("the",)])
    expected = [
        (1, "tea", 2, 1.386294),
        (2, "bag", 1, 0.693147),
        (3, "cup", 1, 0.693147),
    ]
    assert_rows(
        result_df,
        [
            ("c", rank, word, term_count, 1, score)
            for rank, word, term_count, score in expected
        ],
    )


def test_rare_bigrams_contribute_to_lift_but_are_excluded_from_output(run):
    body = "Home office, " * 5 + "home desk, " * 4 + "hot tea, home  office, the office"
    result_df = run("word_pairs", forum_posts=[post(1, body)], stop_words=[("the",)])
    assert_rows(result_df, [("home", "office", 5, 5 * 10 / (9 * 5))])


def test_search_counts_tokenless_posts_in_corpus_and_breaks_ties_by_id(run):
    posts = [
        post(2, "the JOB"),
        post(1, None, title="job"),
        post(3, "remote-job"),
        post(4, "a b"),
    ]
    result_df = run("search_posts", forum_posts=posts, stop_words=[("the",)])
    assert_rows(
        result_df,
        [("remote job", rank, rank, round(math.log(2), 6)) for rank in (1, 2)],
    )


def test_monthly_activity_handles_tied_and_null_scores(run):
    posts = [post(2, "", score=9), post(1, None, score=9), post(3, " ", author=None)]
    posts += [post(4, "x", score=-3), post(5, "x", "d", score=None)]
    expected = [
        ("c", "2024-03", 4, 1, 2, 4.0, 5.0, 1),
        ("d", "2024-03", 1, 1, 0, None, None, None),
    ]
    assert_rows(run("community_monthly_activity", forum_posts=posts), expected)


def test_post_revisions_compares_only_first_and_last_fetch(run):
    posts = [
        post(1, None, fetched=7),
        post(1, "x", fetched=8),
        post(1, "", score=5, fetched=9),
    ]
    result_df = run("post_revisions", forum_posts=[*posts, post(2, "x"), post(2, "x")])
    assert_rows(
        result_df, [(1, dt.datetime(2024, 3, 7), dt.datetime(2024, 3, 9), 4, False)]
    )


def test_survey_associations_include_empty_contingency_cells_and_skip_missing_answers(
    run,
):
    answer_pairs = (
        [("a", "Lower")] * 2 + [("b", "Higher")] * 2 + [("NA", "Lower"), ("a", None)]
    )
    result_df = run(
        "survey_associations",
        employee_survey=[(1, 1, 30, *pair) for pair in answer_pairs],
    )
    assert_rows(result_df, [("team", 4, 2, 4.0, 1.0)])


def test_survey_drift_uses_type_specific_metric_against_previous_wave(run):
    previous_wave = [(1, 1, age, team, "Same") for age, team in [(9, "a"), (30, "b")]]
    current_wave = [
        (1, 4, age, team, "NA")
        for age, team in [(10, "a"), (20, "c"), (20, "c"), (40, "A")]
    ]
    expected = [
        ("age", 4, 3, 0.5),
        ("team", 4, 2, 0.75),
        ("productivity_change", 0, 0, None),
    ]
    result_df = run("survey_wave_drift", employee_survey=previous_wave + current_wave)
    assert_rows(
        result_df,
        [
            (4, column, 1, count, 2, new_values, distance)
            for column, count, new_values, distance in expected
        ],
    )


def test_daily_shares_round_half_up_and_flag_new_values(run):
    rows = [make_march_event(1)] * 15 + [
        make_march_event(1, device=""),
        make_march_event(2, device=""),
        make_march_event(2, device=None),
    ]
    result_df = run("daily_value_shares", activity_logs=rows).filter(
        "column_name = 'device'"
    )
    first_day_rows = [("mobile", 15, 93.8, 88.2, True), ("", 1, 6.3, 11.8, True)]
    assert_rows(
        result_df.drop("log_date", "column_name"),
        [*first_day_rows, ("", 1, 100.0, 11.8, False)],
    )


def test_reconciliation_counts_are_not_mutually_exclusive(run):
    rows = [make_march_event(1, delivered=2, device=None)] * 2 + [
        make_march_event(3, delivered=2, region="", content_id=9)
    ]
    rows.append(make_event(None, "2024-03-02", content_id=None))
    result_df = run(
        "reconcile_daily_load", activity_logs=rows, content_metadata=[item(1), item(1)]
    )
    assert_rows(result_df, [(march_date(2), 4, 2, 2, 1, 2, 1, 1, 1)])


def test_quarantine_reports_first_failed_validation(run):
    reason_by_line = {
        "": "empty_line",
        "x,y": "field_count",
        "9223372036854775808,x,,,,,": "bad_user_id",
        "+1, 2,,,,,": "bad_content_id",
        "1,2,,2024-02-30 10:00:00,,,": "bad_timestamp",
        "1,2,play,,tv,,s": "missing_dimension",
    }
    lines = ["header", ",,play,,tv,US,", *reason_by_line]
    rows = [("any", 1, "f", line_no, line) for line_no, line in enumerate(lines, 1)]
    result_df = run("quarantine_log_lines", log_lines=rows)
    assert_rows(result_df.select("line", "reason"), reason_by_line.items())


def test_dedupe_events_keeps_earliest_log_date(run):
    original_event = make_march_event(1, user_id=None)
    distinct_event = make_march_event(1, user_id=None, action="Play")
    result_df = run(
        "dedupe_events",
        activity_logs=[
            make_march_event(1, delivered=3, user_id=None),
            original_event,
            distinct_event,
        ],
    )
    assert_rows(result_df, [(*original_event, 2), (*distinct_event, 1)])


def test_delivery_lag_cumulative_share_includes_negative_lags(run):
    rows = [
        make_march_event(2, delivered=1),
        make_march_event(1),
        make_march_event(1),
        make_march_event(1, delivered=4),
        make_event(None, "2024-03-01"),
    ]
    expected = [("mobile", -1, 1, 0.25), ("mobile", 0, 2, 0.75), ("mobile", 3, 1, 1.0)]
    assert_rows(run("delivery_lag", activity_logs=rows), expected)


def test_canonical_spelling_breaks_frequency_ties_lexicographically(run):
    rows = [
        make_march_event(1),
        make_march_event(1, region="us "),
        make_march_event(1, region="U S"),
        make_march_event(1, region=None),
    ]
    assert_rows(
        run("spelling_variants", activity_logs=rows), [("region", "us ", 1, "US", 1)]
    )


def test_catalogue_conflicts_reports_plays_inflated_by_duplicate_entries(run):
    items = [
        item(1, "a"),
        item(1, "a"),
        item(1),
        item(2),
        item(2),
        item(3),
        item(None),
        item(None),
    ]
    rows = [make_march_event(1), make_march_event(28), make_march_event(29)]
    result_df = run("catalogue_conflicts", activity_logs=rows, content_metadata=items)
    assert_rows(result_df, [(1, 3, 2, 2, 4), (2, 2, 1, 0, 0)])
