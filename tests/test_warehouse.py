"""Tests for star schema rebuilds, incremental loads, failure recovery and report edge cases."""

import datetime as dt

import pytest

from crowdgauge import schemas
from crowdgauge.plans.warehouse import catalogue, publish, queries, reports
from crowdgauge.plans.warehouse.star import Warehouse
from crowdgauge.sources.daily import DailyTable
from crowdgauge.sources.snapshots import SnapshotTable
from crowdgauge.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.tables import make_event, logs, table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def items(spark, *entries):
    rows = [
        (content_id, "Title", category, 60, None) for content_id, category in entries
    ]
    return table(spark, rows, schemas.CATALOGUE)


def read_decoded_devices(star_schema):
    return sorted(
        row.device
        for row in star_schema.decode(star_schema.fact.read(), "device").collect()
    )


def stop(*_, **__):
    raise InterruptedError


def test_null_dimension_value_gets_first_surrogate_key_but_no_fact_rows(
    spark, warehouse
):
    events_df = logs(
        spark,
        make_event(device="tv"),
        make_event(device=None),
        make_event(device="car", content_id=9),
    )
    star_schema = warehouse.rebuild(events_df, items(spark, (1, "Jazz"), (1, "Jazz")))
    assert_rows(star_schema.dimension("device"), [(1, None), (2, "car"), (3, "tv")])
    assert read_decoded_devices(star_schema) == ["car", "tv"]
    assert_rows(
        star_schema.wide_events("2024-03-01", "2024-03-01").select("device"),
        [("tv",), ("tv",)],
    )


def test_denormalized_events_match_star_join_query(spark, awkward_dir, warehouse):
    events_df = read_table(spark, awkward_dir, "activity_logs")
    star_schema = warehouse.rebuild(
        events_df, read_table(spark, awkward_dir, "content_metadata")
    )
    denormalized_df = star_schema.wide_events(queries.FIRST_DAY, queries.LAST_DAY)
    assert_rows(
        denormalized_df, collect_sorted_rows(queries.star_join(spark, awkward_dir))
    )


def test_interrupted_rebuild_preserves_previous_version(spark, warehouse, monkeypatch):
    warehouse.rebuild(logs(spark, make_event(device="tv")), items(spark))
    key_shifting_events_df = logs(
        spark, make_event(device="car"), make_event(device="tv")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyTable, "replace_all", stop)
        warehouse.rebuild(key_shifting_events_df, items(spark))
    assert read_decoded_devices(warehouse.open()) == ["tv"]

    warehouse.rebuild(key_shifting_events_df, items(spark))
    assert read_decoded_devices(warehouse.open()) == ["car", "tv"]


def test_incremental_load_preserves_keys_and_files_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    events_df = logs(
        spark,
        make_event(day="2024-03-01", device="tv"),
        *(
            make_event(day="2024-03-02", device=device)
            for device in ("tv", "car", None)
        ),
    )
    initial_files = (
        warehouse.extend(events_df, "2024-03-01", "2024-03-01").fact.read().inputFiles()
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyTable, "replace_days", stop)
        warehouse.extend(events_df, "2024-03-02", "2024-03-02")

    for _ in range(2):
        star_schema = warehouse.extend(events_df, "2024-03-02", "2024-03-02")
        assert_rows(star_schema.dimension("device"), [(1, "tv"), (2, None), (3, "car")])
        assert read_decoded_devices(star_schema) == ["car", "tv", "tv"]
    assert star_schema.fact.read(["2024-03-01"]).inputFiles() == initial_files


def test_merge_catalogue_is_idempotent(spark, tmp_path):
    dimension = SnapshotTable(spark, str(tmp_path), schemas.CATALOGUE)
    dimension.replace(items(spark, (1, "Jazz"), (2, "Pop"), (3, None)))
    source_df = items(
        spark, (2, "pop"), (2, "Pop"), (3, None), (4, "Folk"), (None, "Ska")
    )

    def run_merge():
        return catalogue.merge_catalogue(dimension, source_df).select(
            "content_id", "change"
        )

    assert_rows(
        run_merge(), [(1, "retired"), (2, "updated"), (3, "unchanged"), (4, "inserted")]
    )
    assert_rows(
        run_merge(),
        [(1, "retired"), (2, "unchanged"), (3, "unchanged"), (4, "unchanged")],
    )
    stored_df = dimension.read().select("content_id", "category")
    assert_rows(stored_df, [(1, "Jazz"), (2, "pop"), (3, None), (4, "Folk")])


def test_content_history_closes_version_when_item_is_missing_from_snapshot(spark):
    week1, week2, week3, week4 = (dt.date(2024, 3, day) for day in (1, 8, 15, 22))
    snapshot_entries = [(1, week1), (1, week2), (None, week3), (1, week4)]
    rows = [
        (content_id, "Title", None, 60, None, day)
        for content_id, day in snapshot_entries
    ]
    history_df = catalogue.content_history(
        table(spark, rows, schemas.TABLES["content_snapshots"])
    )
    assert_rows(
        history_df.select("version", "valid_from", "valid_to"),
        [(1, week1, week3), (2, week4, None)],
    )


def test_session_spans_split_at_week_boundary(spark):
    spans_df = reports.session_spans(
        logs(
            spark, make_event("2024-03-03 23:50:00"), make_event("2024-03-04 00:10:00")
        )
    )
    assert_rows(
        spans_df, [("s", dt.date(2024, 2, 26), 1, 0), ("s", dt.date(2024, 3, 4), 1, 0)]
    )


def test_peak_hours_breaks_ties_by_hour_and_applies_optional_limit(spark):
    events_df = logs(
        spark, *(make_event(f"2024-03-01 {hour:02}:00:00") for hour in range(12))
    )
    for limit, expected_count in ((10, 10), (None, 12)):
        ranked_df = reports.peak_hours(events_df, limit).select("position", "peak_hour")
        assert_rows(ranked_df, [(hour + 1, hour) for hour in range(expected_count)])


def test_only_monthly_active_users_report_excludes_end_date(spark, warehouse, tmp_path):
    events_df = logs(
        spark,
        make_event("2024-03-01 10:00:00"),
        make_event("2024-03-02 10:00:00", user_id=2),
    )
    star_schema = warehouse.rebuild(events_df, items(spark, (1, "Jazz")))
    results = reports.run_reports(
        star_schema.tables(), "2024-03-01", "2024-03-02", str(tmp_path / "out")
    )
    assert_rows(results["top_categories"], [(1, "Jazz", 2)])
    assert_rows(results["monthly_active_users"], [("2024-03", "US", 1, 1)])


def test_run_reports_propagates_report_failure(spark, warehouse, tmp_path, monkeypatch):
    star_schema = warehouse.rebuild(logs(spark, make_event()), items(spark))
    monkeypatch.setattr(reports, "weekly_session_length", stop)
    with pytest.raises(InterruptedError):
        reports.run_reports(
            star_schema.tables(), "2024-03-01", "2024-03-02", str(tmp_path / "reports")
        )


def test_sql_on_published_tables_matches_report_across_rebuilds(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "star schema"))
    tables = [
        read_table(spark, small_dir, name)
        for name in ("activity_logs", "content_metadata")
    ]
    top_categories_sql = """
        SELECT category, count(*) AS plays
        FROM named.fact_logs JOIN named.dim_action USING (action_id)
        JOIN named.dim_content USING (content_id)
        WHERE action = 'play' GROUP BY category ORDER BY plays DESC, category LIMIT 10"""
    for date_range in [("2024-03-01", "2024-03-28"), ("2024-03-20", "2024-03-22")]:
        publish.rebuild_and_publish(warehouse, *tables, *date_range, "named")
        publish.publish(warehouse, "named")
        expected_df = queries.top_categories(spark, small_dir, *date_range).drop(
            "position"
        )
        assert_rows(spark.sql(top_categories_sql), collect_sorted_rows(expected_df))
    assert spark.sql("SHOW PARTITIONS named.fact_logs").count() == 3


def test_publish_refuses_to_overwrite_unrelated_table(spark, warehouse):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_region")
    warehouse.rebuild(logs(spark, make_event()), items(spark))
    with pytest.raises(FileExistsError):
        publish.publish(warehouse, "taken")
    assert spark.table("taken.dim_region").count() == 3


def test_describe_published_returns_exact_column_statistics(spark, warehouse):
    events_df = logs(
        spark,
        make_event(),
        make_event(),
        make_event(user_id=None),
        make_event(device=None),
    )
    warehouse.rebuild(events_df, items(spark))
    publish.publish(warehouse, "counted")
    result_df = publish.describe_published(spark, "counted")
    assert_rows(
        result_df.filter("column_name IN ('user_id', 'log_date', 'device', 'length')"),
        [
            ("fact_logs", "user_id", 1, "bigint", False, 3, 2, 1),
            ("fact_logs", "log_date", 8, "date", True, 3, 3, 1),
            ("dim_device", "device", 2, "string", False, 2, 1, 1),
            ("dim_content", "length", 4, "int", False, 0, 0, 0),
        ],
    )
