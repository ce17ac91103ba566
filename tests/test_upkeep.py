"""Tests for event appends, user erasure and compaction, including recovery from interrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdgauge.plans.ingest import event_table, upkeep
from crowdgauge.plans.ingest.raw_zone import RawZone, append_hourly
from crowdgauge.sources import files
from crowdgauge.sources.daily import DailyTable
from tests.comparison import assert_rows
from tests.tables import make_event, logs


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path))


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def stop(*arguments, **options):
    raise InterruptedError


def interrupt_after_clearing_partitions(monkeypatch, job):
    original_replace_days = DailyTable.replace_days

    def clear_and_interrupt(table, df, days, **options):
        original_replace_days(table, df.limit(0), days)
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyTable, "replace_days", clear_and_interrupt)
        job()


def test_append_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    initial_events = [make_event(), make_event(None, "2024-03-01")]
    late_events = [make_event(day="2024-03-09")] * 2
    table = event_table.event_table(spark, path)
    event_table.append_load(path, logs(spark, *initial_events), 1)
    initial_files = list_parquet_files(path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create", stop)
        event_table.append_load(path, logs(spark, *late_events), 2)
    assert table.read().count() == 2
    for _ in range(2):
        event_table.append_load(path, logs(spark, *late_events), 2)
    assert_rows(
        table.read().drop("event_date", "load_no"), initial_events + late_events
    )
    assert initial_files < list_parquet_files(path)


def test_append_load_rejects_schema_mismatch_before_writing(spark, tmp_path):
    valid_df = logs(spark, make_event())
    for invalid_df in (
        valid_df.drop("device"),
        valid_df.withColumn("user_id", F.lit("1")),
    ):
        with pytest.raises(ValueError, match="columns"):
            event_table.append_load(str(tmp_path), invalid_df, 1)
    assert not any(tmp_path.iterdir())


def test_erasure_recovers_from_interruption_and_purges_user_from_all_files(
    spark, zone, tmp_path, monkeypatch
):
    retained_events = [
        make_event(),
        make_event(user_id=None),
        make_event(day="2024-03-15"),
    ]
    erased_events = [make_event(user_id=2), make_event(day="2024-03-14", user_id=2)]
    zone.logs.replace_all(logs(spark, *retained_events, *erased_events))
    untouched_files = list_parquet_files(zone.logs.day_folder("2024-03-15"))

    def run_erasure():
        return upkeep.erase_dormant_users(zone, "2024-03-15")

    interrupt_after_clearing_partitions(monkeypatch, run_erasure)
    run_erasure()
    stored_files = list_parquet_files(tmp_path)
    assert_rows(zone.logs.read(), retained_events)
    assert all(
        2 not in pq.read_table(path)["user_id"].to_pylist() for path in stored_files
    )
    assert run_erasure().filter(
        "rewritten"
    ).isEmpty() and untouched_files < stored_files == list_parquet_files(tmp_path)


def test_compaction_minimizes_file_count_and_recovers_from_interruption(
    spark, zone, tmp_path, monkeypatch
):
    busy_day_events = [
        make_event(f"2024-03-01 {i % 7:02}:00:00", device="") for i in range(45)
    ]
    append_hourly(zone, logs(spark, *busy_day_events, make_event(day="2024-03-02")))
    untouched_files = list_parquet_files(zone.logs.day_folder("2024-03-02"))

    interrupt_after_clearing_partitions(monkeypatch, lambda: upkeep.compact(zone, 10))
    assert_rows(
        upkeep.compact(zone, 10).drop("log_date", "files_before"),
        [(5, 45, 7), (1, 1, 1)],
    )
    stored_files = list_parquet_files(tmp_path)
    assert sorted(pq.read_metadata(path).num_rows for path in stored_files) == [
        1,
        5,
        10,
        10,
        10,
        10,
    ]
    assert_rows(zone.logs.read(["2024-03-01"]), busy_day_events)
    upkeep.compact(zone, 10)
    assert untouched_files < stored_files == list_parquet_files(tmp_path)
