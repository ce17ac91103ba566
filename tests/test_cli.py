"""End-to-end CLI tests, from input files to printed or persisted results."""

import pytest

from crowdgauge.cli import main
from crowdgauge.plans.warehouse.star import Warehouse
from tests.comparison import assert_rows
from tests.drop_files import log_line, write_day, write_drops


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(command):
        output_path = tmp_path_factory.mktemp("command") / "result"
        assert main([*command.split(), "--output", str(output_path)]) == 0
        return spark.read.parquet(str(output_path))

    return run_command


def test_pipeline_from_drop_folders_to_reports(run, tmp_path):
    drops_arg = f"--drops {write_drops(tmp_path / 'drops')}"
    raw_zone_arg = f"--raw-zone {tmp_path}/raw"
    warehouse_arg = f"--warehouse {tmp_path}/star"
    run(f"build-warehouse 2024-03-01 3 {drops_arg} {raw_zone_arg} {warehouse_arg}")
    run(f"ingest-day 2024-03-04 {drops_arg} {raw_zone_arg}")
    run(f"extend-warehouse 2024-03-04 1 {raw_zone_arg} {warehouse_arg}")
    assert_rows(
        run(
            f"run-reports 2024-03-01 2024-03-28 {warehouse_arg} --to {tmp_path}/reports"
        ),
        [
            ("top_categories", None, "Jazz", 4.0),
            ("weekly_session_length", "2024-02-26", None, 0.0),
            ("weekly_session_length", "2024-03-04", None, 0.0),
            ("monthly_active_users", "2024-03", "US", 4.0),
            ("peak_hours", "2024-03-01 10", "US", 2.0),
            ("peak_hours", "2024-03-02 10", "US", 1.0),
            ("peak_hours", "2024-03-04 10", "US", 1.0),
        ],
    )


def test_extend_warehouse_preserves_data_missing_from_raw_zone(spark, run, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/star"
    new_drops_dir = tmp_path / "later"
    drops_dir = write_drops(tmp_path / "drops")
    run(
        f"build-warehouse 2024-03-01 4 --drops {drops_dir} --raw-zone {tmp_path}/raw {warehouse_arg}"
    )
    write_day(new_drops_dir, "2024-03-01", [log_line(9, "2024-03-01")])
    write_day(new_drops_dir, "2024-03-04", [])
    run(
        f"ingest-range 2024-03-01 4 --drops {new_drops_dir} --raw-zone {tmp_path}/other"
    )
    run(f"extend-warehouse 2024-03-01 4 --raw-zone {tmp_path}/other {warehouse_arg}")
    star_schema = Warehouse(spark, f"{tmp_path}/star").open()
    assert_rows(
        star_schema.fact.read().selectExpr("day(log_date)", "user_id"), [(1, 9), (2, 3)]
    )
    assert star_schema.content.read().count() == 1


def test_reports_from_published_tables_are_printed_in_order(run, tmp_path, capsys):
    path_args = f"--raw-zone {tmp_path}/raw --warehouse {tmp_path}/star"
    run(
        f"build-warehouse 2024-03-01 4 --drops {write_drops(tmp_path / 'drops')} {path_args}"
    )
    assert (
        run(f"publish-warehouse --warehouse {tmp_path}/star --database printed").count()
        == 19
    )
    command = (
        f"run-reports 2024-03-01 2024-03-28 --database printed --to {tmp_path}/reports"
    )
    assert main(command.split()) == 0
    peak_hour_lines = capsys.readouterr().out.split("peak_hours")[1].splitlines()[4:7]
    assert [line.replace(" ", "")[:13] for line in peak_hour_lines] == [
        f"|{position}|2024-03-0{day}" for position, day in enumerate((1, 2, 4), 1)
    ]


def test_maintenance_commands(run, tmp_path):
    raw_zone_arg = f"--raw-zone {tmp_path}/raw"
    run(
        f"ingest-range 2024-03-01 4 --drops {write_drops(tmp_path / 'drops')} {raw_zone_arg}"
    )
    assert (
        run(
            f"append-load 1 --parquet {tmp_path}/raw/logs --table {tmp_path}/all"
        ).count()
        == 3
    )
    assert (
        run(f"compact-raw-zone {raw_zone_arg} --max-rows 1")
        .filter("files_after = 2")
        .count()
        == 1
    )
    assert (
        run(f"erase-dormant-users 2024-03-02 {raw_zone_arg}")
        .filter("rewritten")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_log_lines",
        "dedupe_events",
        "content_history",
        "merge_content_snapshot",
        "approx_active_users",
    ],
)
def test_query_writes_parquet_to_target_dir(run, awkward_dir, tmp_path, name):
    run(f"query {name} --data {awkward_dir} --target {tmp_path}")
    assert any(tmp_path.rglob("*.parquet"))


def test_table_sink_appends_on_rerun(run, awkward_dir, tmp_path):
    command = f"query parquet_table_sink --data {awkward_dir} --target {tmp_path}"
    first_run_rows = run(command).collect()
    assert_rows(run(command), map(tuple, first_run_rows * 2))


def test_search_posts_uses_persisted_index(run, small_dir, tmp_path):
    ranked_df = run(f"query search_posts --data {small_dir} --target {tmp_path}")
    actual_df = run(f"search-posts JOB,remote --index {tmp_path} --limit 3").drop(
        "keyword"
    )
    expected = (
        ranked_df.filter("keyword = 'remote job' AND position <= 3")
        .drop("keyword")
        .collect()
    )
    assert len(expected) == 3
    assert_rows(actual_df, map(tuple, expected))


def test_summarize_trends_reads_csv_exports(run, tmp_path):
    series_path = tmp_path / "series.csv"
    regions_path = tmp_path / "regions.csv"
    series_path.write_text(
        "date,home office,isPartial\n2024-01-07,10,False\n2024-01-14,15,True\n"
    )
    regions_path.write_text('geoName,home office\n"Isle, North",80\nNowhere,0\n')
    assert_rows(
        run(
            f"summarize-trends --export {series_path} {regions_path} --to {tmp_path}/out"
        ),
        [
            ("WORLD", "mean", "home office", 0, None, 12.5),
            ("WORLD", "top_region", "home office", 1, "Isle, North", 80.0),
        ],
    )


def test_summarize_posts_reads_existing_csv_export(run, tmp_path):
    # These posts are synthetic test data.
    lines = [
        ",Title,Body,By,When,Votes,Where",
        '0,Desk,"I\'ve a\ndesk",a,,4,c',
        "1,Hi,,b,,8,c",
    ]
    (tmp_path / "posts.csv").write_text("\n".join(lines))
    summary_df = run(f"summarize-posts --csv {tmp_path}/posts.csv --to {tmp_path}/out")
    assert_rows(
        summary_df.filter("section IN ('mean_upvotes', 'body_words')"),
        [
            ("mean_upvotes", None, 6.0),
            ("body_words", "desk", 1.0),
            ("body_words", "text", 1.0),
        ],
    )


def test_profile_reports_csv_statistics(run, tmp_path):
    (tmp_path / "staff.csv").write_text("Id,Age,Team\n1,30,red\n2,NA,red\n3,50,blue\n")
    profile_df = run(f"profile --csv {tmp_path}/staff.csv --id-column Id --chart Age")
    metrics = {(row.section, row.item): row.value for row in profile_df.collect()}
    assert metrics["describe", "mean"] == 40 and metrics["shares", "red"] == 66.7


@pytest.mark.parametrize(
    "line",
    [
        "ingest-range 2024-03-01 2 --raw-zone {out}",
        "split-by-day --to {out}",
        "land-trends 2024-01-01 2024-02-01 --keywords remote_job --geo WORLD --to {out}",
        "export-top-posts --communities small --limit 3 --to {out}",
        "summarize-posts --to {out}",
        "query peak_hours",
    ],
)
def test_commands_accept_data_dir(run, awkward_dir, tmp_path, line):
    assert not run(f"{line.format(out=tmp_path)} --data {awkward_dir}").isEmpty()


def test_missing_delivery_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(
            f"ingest-day 2024-03-03 --drops {tmp_path} --raw-zone {tmp_path}/raw".split()
        )
        == 1
    )
    assert "no log files have been delivered for 2024-03-03" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "ingest-day 2024-02-30 --drops d --raw-zone r",
        "ingest-range 2024-03-01",
        "query x",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "top_categories              Report the ten" in capsys.readouterr().out
