"""Tests for streaming jobs under restarts, crashes and late or out-of-order data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crowdgauge import schemas
from crowdgauge.sources import snapshots
from crowdgauge.sources.tables import read_table
from crowdgauge.streaming import queries, upserts
from crowdgauge.streaming.engagement import (
    ActiveUsers,
    CategoryRanking,
    HourlyPlays,
    Sessions,
)
from crowdgauge.streaming.ingest import LogIngest
from crowdgauge.streaming.posts import LatestPosts
from crowdgauge.streaming.replay import batch_by_date, replay
from tests.comparison import assert_rows
from tests.tables import make_event, logs, table

# Query -> (job class, source table, SQL expression assigning each row to micro-batch 0-2).
CASES = {
    queries.stream_ingest_logs: (
        LogIngest,
        "log_lines",
        "if(delivery < 3, line_no % 3, 1 + line_no % 2)",
    ),
    queries.stream_hourly_plays: (
        HourlyPlays,
        "activity_logs",
        "int(log_date > '2024-03-10') + int(log_date > '2024-03-16')",
    ),
    queries.stream_category_plays: (
        CategoryRanking,
        "activity_logs",
        "pmod(hash(session_id), 3)",
    ),
    queries.stream_sessions: (Sessions, "activity_logs", "pmod(hash(log_date), 3)"),
    queries.stream_active_users: (
        ActiveUsers,
        "activity_logs",
        "pmod(hash(session_id), 3)",
    ),
    queries.stream_post_upserts: (
        LatestPosts,
        "forum_posts",
        "2 - day(fetched_at) DIV 10",
    ),
}


def crash_at_commit(patch, after_commit):
    original_commit = snapshots.commit_version

    def failing_commit(*args):
        if after_commit:
            original_commit(*args)
        raise RuntimeError("simulated crash")

    patch.setattr(snapshots, "commit_version", failing_commit)
    patch.setattr(upserts, "commit_version", failing_commit)


def test_hourly_plays_deduplicates_within_week_and_quarantines_out_of_range_events(
    spark, tmp_path
):
    start_ts = "2024-03-01 00:00:00"
    out_of_range_events = [
        make_event(start_ts, "2024-03-09"),
        make_event("2030-01-01 00:00:00", "2024-03-01"),
    ]
    valid_events = [
        make_event(start_ts),
        make_event("2024-03-08 23:59:59"),
        make_event(start_ts, "2024-03-08"),
    ]
    valid_events.append(make_event(start_ts, "2024-03-08", user_id=2))
    # The March 8 23:59:59 event advances the watermark before that day's late plays arrive.
    batch_no = F.expr("day(log_date) * 2 + int(to_date(event_timestamp) < log_date)")
    job = HourlyPlays(spark, str(tmp_path))
    counts_df = replay(logs(spark, *valid_events, *out_of_range_events), batch_no, job)
    assert_rows(counts_df.select(F.day("hour_start"), "plays"), [(1, 2), (8, 1)])
    assert_rows(job.untimely_plays(), out_of_range_events)


@pytest.mark.parametrize("batch_no", ["delivery", "3 - delivery"])
def test_empty_redelivery_clears_partition_regardless_of_arrival_order(
    spark, tmp_path, either_overwrite_mode, batch_no
):
    rows = [("2024-03-01", 1, "f", 2, "7"), ("2024-03-01", 2, "f", 1, "header")]
    lines_df = table(spark, [*rows, ("2024-03-02", 1, "f", 2, "8")], schemas.LOG_LINE)
    stored_df = replay(lines_df, F.expr(batch_no), LogIngest(spark, str(tmp_path)))
    assert_rows(stored_df.select("user_id"), [(8,)])


def test_ingest_quarantines_lines_with_invalid_folder_names(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "log_lines")
    job = LogIngest(spark, str(tmp_path))
    replay(lines_df, F.col("line_no") % 2, job)
    folder_counts_df = job.misnamed_lines().groupBy("folder").count()
    assert [row["count"] for row in folder_counts_df.collect()] == [52] * 11


def test_replay_runs_multiple_batches_and_restores_session_config(
    spark, small_dir, tmp_path
):
    conf_before = spark.conf.getAll
    events_df = read_table(spark, small_dir, "activity_logs")
    replay(
        events_df,
        batch_by_date(events_df, "log_date", 5),
        Sessions(spark, str(tmp_path)),
    )
    assert snapshots.committed_version(spark, str(tmp_path / "table")) == 5
    assert spark.conf.getAll == conf_before


def make_unit_totals(spark, start, stop):
    return spark.range(start, stop).withColumn("total", F.lit(1).cast("bigint"))


def make_sum_table(spark, path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return upserts.UpsertTable(
        spark, str(path), make_unit_totals(spark, 0, 0).schema, sum_by_id, fan_in=3
    )


def test_upsert_compaction_preserves_totals_and_bounds_directory_count(spark, tmp_path):
    totals_table = make_sum_table(spark, tmp_path)
    for i in range(8):
        totals_table.upsert(make_unit_totals(spark, i, i + 2))
        assert_rows(
            totals_table.read(), [(0, 1), *((n + 1, 2) for n in range(i)), (i + 1, 1)]
        )
    assert len([path for path in tmp_path.iterdir() if path.is_dir()]) == 4


def test_small_upserts_do_not_rewrite_large_base_files(spark, tmp_path):
    totals_table = make_sum_table(spark, tmp_path)
    totals_table.upsert(make_unit_totals(spark, 0, 100_000))
    base_files = set(tmp_path.rglob("*.parquet"))
    for i in range(18):
        totals_table.upsert(make_unit_totals(spark, i, i + 1))
    new_files = set(tmp_path.rglob("*.parquet")) - base_files
    assert (
        all(path.exists() for path in base_files)
        and sum(p.stat().st_size for p in new_files) < 20_000
    )
    assert totals_table.read().agg(F.sum("total")).first()[0] == 100_018


def test_category_ranking_does_not_leak_scratch_tables(spark, tmp_path):
    def list_scratch_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    catalogue_df = table(spark, [(1, "Jazz")], "content_id bigint, category string")
    job = CategoryRanking(spark, str(tmp_path / "job"), catalogue_df)
    input_dir = str(tmp_path / "inbox")
    logs(spark, *[make_event()] * 3).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(input_dir)
    files_before = list_scratch_files()
    reader = spark.readStream.schema(schemas.ACTIVITY_LOG).option(
        "maxFilesPerTrigger", 1
    )
    job.catch_up(reader.parquet(input_dir))
    assert_rows(job.read(), [("Jazz", 3, 1)])
    assert list_scratch_files() == files_before
