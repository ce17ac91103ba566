"""Tests for table storage, CSV round trips and scratch tables."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from crowdgauge import schemas
from crowdgauge.sources import scratch
from crowdgauge.sources.csv_files import store_csv
from crowdgauge.sources.daily import DailyTable, is_clustered_by_day
from crowdgauge.sources.snapshots import SnapshotTable, commit_version
from tests.comparison import assert_rows
from tests.tables import make_event, logs, table


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "#",
        "a",
        "😀",
        "\x00",
        "\ufeff",
        "\t",
        "NA",
    ]

    def random_field():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    rows = [(random_field(), i, random_field()) for i in range(3000)]
    stored_df = store_csv(
        table(spark, rows, "first string, number int, last string"), str(tmp_path)
    )
    assert_rows(stored_df, rows)

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["first", "number", "last"]
        records += data_rows
    assert sorted(records) == sorted(
        [first or "", str(n), last or ""] for first, n, last in rows
    )


def test_store_csv_overwrites_existing_files(spark, tmp_path):
    store_csv(spark.range(100), str(tmp_path))
    assert_rows(store_csv(spark.range(2), str(tmp_path)), [(0,), (1,)])


@pytest.mark.parametrize("write", [store_csv, scratch.store])
def test_write_refuses_to_overwrite_non_table_path(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_is_clustered_by_day_distinguishes_sorted_from_interleaved_dates(spark):
    df = spark.range(0, 6000, 1, spark.sparkContext.defaultParallelism + 6)
    assert is_clustered_by_day(
        df.selectExpr("date_from_unix_date(int(id DIV 100)) AS log_date")
    )
    assert not is_clustered_by_day(
        df.selectExpr("date_from_unix_date(int(id % 60)) AS log_date")
    )


def test_replace_days_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, either_overwrite_mode
):
    daily_table = DailyTable(spark, str(tmp_path), schemas.ACTIVITY_LOG)
    retained_event, stale_event, deleted_event = (
        make_event(day=f"2024-03-0{day}") for day in (1, 2, 3)
    )
    daily_table.replace_all(
        logs(spark, retained_event, stale_event, stale_event, deleted_event)
    )
    untouched_files = list_parquet_files(daily_table.day_folder("2024-03-01"))

    new_event = make_event(day="2024-03-02", user_id=9)
    daily_table.replace_days(
        logs(spark, new_event), ["2024-03-02", "2024-03-03", "2024-03-04"]
    )

    assert_rows(daily_table.read(), [retained_event, new_event])
    assert_rows(daily_table.read(["2024-03-02", "2024-03-09"]), [new_event])
    assert list_parquet_files(daily_table.day_folder("2024-03-01")) == untouched_files


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), StructType.fromDDL("id bigint")
    )
    assert_rows(snapshot_table.read(), [])
    snapshot_table.replace(spark.range(2))
    with pytest.raises(InterruptedError), snapshot_table.replacement() as version_dir:
        spark.range(5, 9).write.parquet(version_dir)
        raise InterruptedError
    assert_rows(snapshot_table.read(), [(0,), (1,)])

    for _ in range(3):
        snapshot_table.replace(snapshot_table.read().selectExpr("id + 10 AS id"))
    assert_rows(snapshot_table.read(), [(30,), (31,)])
    assert len([path for path in tmp_path.iterdir() if path.is_dir()]) == 2


def test_commit_version_rejects_duplicate_version(spark, tmp_path):
    commit_version(spark, str(tmp_path), 1)
    commit_version(spark, str(tmp_path), 2)
    with pytest.raises(OSError):
        commit_version(spark, str(tmp_path), 2)


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(shared_dir in path for path in paths)


def test_temporary_tables_cleans_up_only_its_own_files(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    scratch.materialize(spark.range(3))
    files_before = list_parquet_files(shared_dir)
    with scratch.temporary_tables(spark) as materialize:
        materialize(spark.range(3))
        assert list_parquet_files(shared_dir) > files_before
    assert list_parquet_files(shared_dir) == files_before


def test_shared_directory_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
