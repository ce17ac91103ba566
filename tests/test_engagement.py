"""Tests for engagement jobs without reference SQL: exact graph results and approximation bounds."""

from collections import Counter
from itertools import groupby, pairwise

import pytest

from crowdgauge.plans.engagement import audience, content, queries, sessions
from crowdgauge.plans.models.queries import predict_churn
from tests import brute_force
from tests.comparison import assert_is_quantile, assert_rows, connect
from tests.tables import make_event, logs


def test_linked_accounts_match_brute_force(spark, any_dir):
    edges = connect(any_dir).sql("""SELECT user_id,
                  if(session_id IS NULL, user_id, max(user_id) OVER (PARTITION BY session_id))
           FROM activity_logs WHERE user_id IS NOT NULL""")
    components = brute_force.find_connected_components(set(edges.fetchall()))
    sizes = Counter(components.values())
    expected = [
        (user, component, sizes[component]) for user, component in components.items()
    ]
    assert_rows(queries.linked_accounts(spark, any_dir), expected)


def test_null_session_id_does_not_link_accounts(spark):
    visits = [
        (1, None),
        (2, None),
        (3, "a"),
        (4, "a"),
        (4, "b"),
        (5, "b"),
        (6, "B"),
        (None, "B"),
    ]
    events_df = logs(
        spark,
        *(make_event(user_id=user, session_id=session) for user, session in visits),
    )
    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1)]
    assert_rows(audience.find_linked_accounts(events_df), expected)


def test_content_pagerank_matches_brute_force(spark, any_dir):
    plays = connect(any_dir).sql("""SELECT * FROM (
               SELECT session_id, event_timestamp, content_id
               FROM activity_logs WHERE action = 'play'
           ) WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL""")
    sequences = [
        [row[2] for row in rows]
        for _, rows in groupby(plays.fetchall(), lambda row: row[0])
    ]
    edge_weights = Counter(
        edge for items in sequences for edge in pairwise(items) if edge[0] != edge[1]
    )
    expected = brute_force.page_rank(
        {item for items in sequences for item in items}, edge_weights, 20
    )
    assert_rows(queries.content_rank(spark, any_dir), expected.items())


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    times = ["10:00:00", "10:30:00", "11:00:00.000001", "11:00:00.000001"]
    events_df = logs(
        spark, *(make_event(f"2024-03-01 {time}", session_id=time) for time in times)
    )
    actual_df = sessions.gap_sessions(events_df).select(
        "session_no", "events", "session_labels"
    )
    assert_rows(actual_df, [(1, 2, 2), (2, 2, 1)])


def test_approx_active_users_are_within_tolerance(spark, any_dir):
    exact_counts = connect(any_dir).sql(
        """SELECT grain, CAST(date_trunc(grain, event_timestamp) AS DATE), region,
                  count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_logs)
           WHERE user_id IS NOT NULL AND region IS NOT NULL AND event_timestamp IS NOT NULL
           GROUP BY ALL"""
    )
    estimates = {
        row[:3]: row[3] for row in queries.approx_active_users(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts.fetchall()}, rel=0.05, abs=2
    )


def test_sketches_have_bounded_size_and_count_returning_users_once(spark):
    events_df = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id",
        "'US' AS region",
        "CAST(DATE '2024-03-04' + CAST(id DIV 300000 AS INT) AS TIMESTAMP_NTZ) AS event_timestamp",
    )
    sketches_df = audience.build_daily_user_sketches(events_df)
    header_bytes, register_bytes = 40, 2**15
    assert all(
        len(row.sketch) <= header_bytes + register_bytes
        for row in sketches_df.collect()
    )
    for row in audience.estimate_active_users(sketches_df).collect():
        assert row.active_users == pytest.approx(
            3e5 if row.grain == "day" else 4e5, rel=0.03
        )


def test_approx_session_percentiles_are_within_tolerance(spark, any_dir):
    weekly_durations = connect(any_dir).sql("""SELECT week, list(span) FROM (
               SELECT session_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week,
                      floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp)))
                          AS span
               FROM activity_logs WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
               GROUP BY ALL
           ) GROUP BY week""")
    durations = dict(weekly_durations.fetchall())
    actual = queries.approx_session_percentiles(spark, any_dir).collect()
    assert {row.week_start: row.sessions for row in actual} == {
        w: len(d) for w, d in durations.items()
    }
    for week, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert_is_quantile(estimate, durations[week], quantile, 0.005)


def test_co_plays_ignore_duplicates_and_null_keys(spark):
    keys = [(session, item) for session in ("a", "", None) for item in (1, 2, None)]
    plays = [make_event(session_id=session, content_id=item) for session, item in keys]
    events_df = logs(
        spark,
        *plays,
        *plays,
        make_event(session_id="b"),
        make_event(session_id="c", action=None),
    )
    assert_rows(
        content.find_co_played_content(events_df),
        [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)],
    )


@pytest.mark.parametrize("events", [[], [make_event(session_id=None)], [make_event()]])
def test_co_plays_are_empty_without_content_pairs(spark, events):
    assert_rows(content.find_co_played_content(logs(spark, *events)), [])


def test_model_fits_after_co_plays_in_same_spark_session(spark, small_dir):
    assert queries.co_played_content(spark, small_dir).collect()
    assert predict_churn(spark, small_dir).collect()
