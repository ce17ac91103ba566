"""Tests for the physical plan properties that the jobs rely on to scale."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crowdgauge.operators.partitions import TASK_ROWS_SETTING
from crowdgauge.plans.engagement.audience import engagement_cube
from crowdgauge.plans.engagement.content import find_co_played_content
from crowdgauge.plans.events import log_date_between
from crowdgauge.plans.models.recommendations import recommend
from crowdgauge.plans.models.topics import fit_post_topics
from crowdgauge.plans.profiling.profile import profile_table
from crowdgauge.plans.warehouse import reports
from crowdgauge.plans.warehouse.star import Warehouse
from crowdgauge.registry import discover_queries
from crowdgauge.schemas import SUBMISSION
from crowdgauge.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.tables import make_event, logs, table

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["top_categories"](spark, small_dir))
    assert (
        "EqualTo(action,play)" in plan
        and "GreaterThanOrEqual(log_date,2024-03-01)" in plan
    )
    assert "session_id" not in plan and "artist" not in plan
    assert "TakeOrderedAndProject" in plan


def test_reports_prune_partitions_and_broadcast_only_required_dimensions(
    spark, small_dir, tmp_path, plan_of
):
    tables = (
        read_table(spark, small_dir, name)
        for name in ("activity_logs", "content_metadata")
    )
    warehouse = Warehouse(spark, str(tmp_path)).rebuild(*tables)
    facts = warehouse.fact.read().filter(log_date_between("2024-03-01", "2024-03-07"))
    plan = plan_of(warehouse.decode(facts, "region"))
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert (
        plan.count("BroadcastHashJoin") == 1 and "Exchange hashpartitioning" not in plan
    )


def test_large_catalogue_uses_salted_join(spark, small_dir, no_broadcast, plan_of):
    lines = plan_of(QUERIES["star_join"](spark, small_dir)).splitlines()
    (sort_merge_join,) = (line for line in lines if "SortMergeJoin" in line)
    assert "_salt" in sort_merge_join


@pytest.mark.parametrize(
    "name",
    ["top_regions_per_keyword", "community_word_weights", "mentions_vs_interest"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    lines = plan_of(QUERIES[name](spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_text_is_tokenized_once(spark, small_dir, plan_of):
    for name in ("word_frequency", "community_word_weights", "approx_frequent_words"):
        assert plan_of(QUERIES[name](spark, small_dir)).count("regexp_extract_all") == 1


def test_postings_are_counted_and_sorted_without_a_shuffle(
    spark, small_dir, plan_of, monkeypatch
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans[path.rpartition("/")[2]] = plan_of(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    QUERIES["search_posts"](spark, small_dir)
    assert "Exchange" not in plans["postings"]
    assert plans["postings"].count("sort_array") == 1


def test_play_filter_is_pushed_down_to_fact_scan(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    tables = (
        read_table(spark, small_dir, name)
        for name in ("activity_logs", "content_metadata")
    )
    warehouse = Warehouse(spark, str(tmp_path)).rebuild(*tables)
    monkeypatch.setattr(reports, "store", lambda report, path: report)
    report_dfs = reports.run_reports(
        warehouse.tables(), "2024-03-01", "2024-03-07", "unused"
    )
    for name in ("top_categories", "peak_hours"):
        assert "EqualTo(action_id," in plan_of(report_dfs[name])


def test_profile_scans_input_five_times(spark):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        yield from batches

    df = spark.range(0, 100, 1, 1).withColumn("team", F.expr("string(id % 3)"))
    profile_table(
        df.mapInArrow(count_scans, df.schema), None, ["id"]
    ).stacked().collect()
    assert scans.value == 5


def test_topic_inference_uses_arrow_batches(spark, plan_of):
    rows = [
        (n, f"w{n % 8}", None, None, 0.0, 1, None, dt.datetime(2024, 4, 1))
        for n in range(40)
    ]
    posts = table(spark, rows, SUBMISSION)
    stop_words = table(spark, [], "word string")
    topic_dists = fit_post_topics(posts, stop_words, topics=2, iterations=2).mixes
    assert (plan := plan_of(topic_dists)).count(
        "MapInArrow"
    ) == 1 and "UDF(" not in plan
    assert topic_dists.count() == 80


def get_fixed_partition_counts(plan, key):
    """Return the partition counts of the shuffles on `key` that AQE cannot coalesce."""
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    return [
        int(num_partitions) for keys, num_partitions in shuffles if f"{key}#" in keys
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_recommender_partitions_scale_with_candidates(
    spark, configure, plan_of, request, salted
):
    plays = [(user, item) for user in (1, 2) for item in range(1500)]
    plays += [(3, item) for item in range(1490, 1520)]
    events = logs(
        spark, *(make_event(user_id=user, content_id=item) for user, item in plays)
    )
    expected = collect_sorted_rows(recommend(events))
    if salted:
        request.getfixturevalue("no_broadcast")
    configure(TASK_ROWS_SETTING, "1000")

    result = recommend(events)
    cores = spark.sparkContext.defaultParallelism
    # 3,030 played items, 3,060 popularity candidates and 30,025 related-item candidates.
    assert get_fixed_partition_counts(plan := plan_of(result), "lane") == [
        max(37, cores)
    ]
    assert set(get_fixed_partition_counts(plan, "content_id")) == {max(31, cores)}
    assert_rows(result, expected)
    user_recs = result.filter("user_id = 1").select("position", "content_id")
    assert_rows(user_recs, enumerate(range(1500, 1510), 1))


def test_cube_partitions_scale_with_expanded_row_count(spark, configure, plan_of):
    configure(TASK_ROWS_SETTING, "40")
    events = logs(
        spark, *(make_event(user_id=n // 2, session_id=str(n)) for n in range(200))
    )
    cube = engagement_cube(events)
    cores = spark.sparkContext.defaultParallelism
    assert get_fixed_partition_counts(plan := plan_of(cube), "user_id") == [
        max(20, cores)
    ]
    assert get_fixed_partition_counts(plan, "session_id") == [max(40, cores)]
    assert_rows(
        cube.select("events", "plays", "users", "sessions"), [(200, 200, 100, 200)] * 8
    )


def test_co_play_partitions_scale_with_pair_count(
    spark, configure, no_broadcast, plan_of
):
    configure(TASK_ROWS_SETTING, "100")
    plays = (
        make_event(session_id=session, content_id=n)
        for session in "abc"
        for n in range(30)
    )
    result = find_co_played_content(logs(spark, *plays), size=1)
    num_partitions = max(27, spark.sparkContext.defaultParallelism)
    assert set(get_fixed_partition_counts(plan := plan_of(result), "basket")) == {
        num_partitions
    }
    assert get_fixed_partition_counts(plan, "other") == [num_partitions]
    assert_rows(result, [(n, 1, 0 if n else 1, 3, 1.0) for n in range(30)])
