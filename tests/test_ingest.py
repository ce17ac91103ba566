"""Tests for ingesting drops from files on disk and from line tables."""

import datetime as dt

import pytest

from crowdgauge.plans.ingest import day_folders, raw_zone
from crowdgauge.plans.ingest.raw_zone import RawZone
from crowdgauge.sources.drops import FolderDropSource, LineDrops, MissingDelivery
from tests.comparison import assert_rows, collect_sorted_rows
from tests.drop_files import log_line, write_day, write_drops
from tests.tables import make_event, logs


@pytest.fixture
def root(tmp_path):
    return write_drops(tmp_path / "drops")


@pytest.fixture
def drops(spark, root):
    return FolderDropSource(spark, str(root))


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


def read_day_user_pairs(raw_tables):
    return sorted(
        (row.log_date.day, row.user_id) for row in raw_tables.logs.read().collect()
    )


def test_fields_are_parsed_by_position_and_malformed_values_become_null(
    root, drops, zone
):
    # The malformed lines are synthetic.
    write_day(
        root,
        "2024-03-05",
        ['x,7,"play,yesterday,,EU', "", f"{log_line(1, '2024-02-01')},9"],
    )
    day = dt.date(2024, 3, 5)
    assert_rows(
        raw_zone.ingest_day(drops, zone, day),
        [
            (None, 7, '"play', None, None, "EU", None, day),
            (1, 1000, "play", dt.datetime(2024, 2, 1, 10), "mobile", "US", "s1", day),
        ],
    )
    assert_rows(zone.catalogue.read(), [(1000, 'Blue, "live"', "Jazz", 180, "Trio")])


def test_ingest_ignores_nested_copy_of_day_folder(root, drops, zone):
    write_day(root, "2024-03-01/2024-03-01", [log_line(1, "2024-03-01")])
    assert raw_zone.ingest_day(drops, zone, "2024-03-01").count() == 2


def test_ingest_supports_nested_date_folder_layout(root, drops, zone):
    write_day(root, "2024/03/03", [log_line(7, "2024-02-01")])
    raw_zone.ingest_range(drops, zone, "2024-03-02", 2)
    assert read_day_user_pairs(zone) == [(2, 3), (3, 7)]


def test_reingesting_day_overwrites_only_its_partition(root, drops, zone):
    raw_zone.ingest_range(drops, zone, "2024-03-01", 4)
    write_day(root, "2024-03-01", [log_line(9, "2024-03-01")])
    raw_zone.ingest_day(drops, zone, "2024-03-01")
    assert read_day_user_pairs(zone) == [(1, 9), (2, 3), (4, 4)]

    write_day(root, "2024-03-02", [])
    raw_zone.ingest_day(drops, zone, "2024-03-02")
    assert read_day_user_pairs(zone) == [(1, 9), (4, 4)]


def test_backfill_reports_gaps_and_is_idempotent(root, drops, zone):
    write_day(root, "2024-03-05", [])
    expected = [
        ("2024/03/01", "loaded", 1, 1, 2),
        ("2024/03/02", "loaded", 1, 1, 1),
        ("2024/03/03", "missing", None, 0, 0),
        ("2024/03/04", "loaded", 1, 1, 1),
        ("2024/03/05", "empty", 1, 1, 0),
    ]
    raw_zone.ingest_range(drops, zone, "2024-03-01", 2)
    for _ in range(2):
        assert_rows(
            raw_zone.ingest_range(drops, zone, "2024-03-01", 5).drop("log_date"),
            expected,
        )


@pytest.mark.parametrize(
    "day, error",
    [
        ("2024-02-30", ValueError),
        ("2024-3-1", ValueError),
        ("2024-03-03", MissingDelivery),
    ],
)
def test_invalid_or_missing_day_raises_without_writing(
    tmp_path, drops, zone, day, error
):
    with pytest.raises(error):
        raw_zone.ingest_day(drops, zone, day)
    assert not (tmp_path / "raw").exists()


def test_missing_catalogue_raises_without_writing(spark, tmp_path, zone):
    write_day(tmp_path / "bare", "2024-03-01", [log_line(1, "2024-03-01")])
    with pytest.raises(MissingDelivery):
        raw_zone.ingest_day(
            FolderDropSource(spark, str(tmp_path / "bare")), zone, "2024-03-01"
        )
    assert not (tmp_path / "raw").exists()


def test_applying_corrections_is_idempotent(spark, awkward_dir, zone):
    zone.logs.replace_all(
        logs(spark, make_event(day="2024-03-10"), make_event(day="2024-03-02"))
    )
    raw_zone.replace_corrected_days(LineDrops(spark, awkward_dir), zone)
    first_run_rows = collect_sorted_rows(zone.logs.read())
    rerun_report = raw_zone.replace_corrected_days(
        LineDrops(spark, awkward_dir), zone
    ).collect()
    assert collect_sorted_rows(zone.logs.read()) == first_run_rows
    assert all(row.events_before == row.events_after for row in rerun_report)


def test_external_table_reads_only_attached_partitions_without_duplicates(spark, root):
    write_day(root, "2024-03-01/2024-03-01", [log_line(8, "2024-03-01")])
    write_day(root, "2024-3-2", [log_line(9, "2024-03-02")])
    paths_before = set(root.rglob("*"))
    external_table = day_folders.ExternalLogTable(spark, "attached_logs", str(root))

    assert_rows(external_table.attach("2024-03-01", 1).select("user_id"), [(1,), (2,)])
    assert_rows(
        external_table.attach("2024-03-01", 3).select("user_id"), [(1,), (2,), (3,)]
    )

    external_table.undeclare()
    assert set(root.rglob("*")) == paths_before


def test_split_by_day_overwrites_all_partitions(spark, tmp_path, either_overwrite_mode):
    day_folders.split_by_day(
        logs(spark, make_event("2024-01-01 00:00:00")), str(tmp_path)
    )
    events = logs(
        spark, make_event("2024-03-10 02:30:00.500"), make_event(None, "2024-03-10")
    )
    timestamp = dt.datetime(2024, 3, 10, 2, 30)
    assert_rows(
        day_folders.split_by_day(events, str(tmp_path)),
        [(timestamp.date(), 1, timestamp, timestamp), (None, 1, None, None)],
    )
    csv_by_partition = {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/*.csv")
    }
    assert set(csv_by_partition) == {"event_date=2024-03-10", "event_date=undated"}
    assert csv_by_partition["event_date=2024-03-10"].splitlines() == [
        "user_id,content_id,action,timestamp,device,region,session_id",
        "1,1,play,2024-03-10 02:30:00,mobile,US,s",
    ]


def test_reads_only_visible_top_level_csv_files_in_day_folder(spark, tmp_path):
    root = tmp_path / "odd [name] 100%"
    day = "2024-03-01"
    for folder in ("", "copy=1", "nested.csv", day, "03/01"):
        write_day(root / day, folder, [log_line(len(folder), day)])
    for name in ("notes.txt", "_hidden.csv", ".hidden.csv"):
        (root / day / name).write_text("header\n99")
    source = FolderDropSource(spark, str(root))
    assert [delivery.files for delivery in source.deliveries([day])] == [1]
    assert_rows(source.events(source.deliveries([day])).select("user_id"), [(0,)])


def test_planning_avoids_per_file_py4j_calls(spark, root, drops, monkeypatch):
    for i in range(2000):
        (root / "2024-03-01" / f"{i}.csv").write_text("header")
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda *args: calls.append(args) or send(*args)
    )
    (delivery,) = drops.deliveries(["2024-03-01"])
    drops.events([delivery])
    assert delivery.files == 2001 and len(calls) < 2000
