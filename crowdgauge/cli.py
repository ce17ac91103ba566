"""Command-line interface for running data maintenance jobs and built-in queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crowdgauge import schemas
from crowdgauge.functions.dates import parse_day
from crowdgauge.operators.stop_words import load_english_stop_words
from crowdgauge.plans.forum import posts
from crowdgauge.plans.forum import summary as forum_summary
from crowdgauge.plans.forum.search import PostIndex
from crowdgauge.plans.ingest import day_folders, event_table, raw_zone, upkeep
from crowdgauge.plans.ingest.raw_zone import RawZone
from crowdgauge.plans.profiling.profile import profile_table
from crowdgauge.plans.profiling.untyped_csv import read_inferred_csv
from crowdgauge.plans.trends import exports
from crowdgauge.plans.warehouse import publish, reports, star
from crowdgauge.plans.warehouse.star import Warehouse
from crowdgauge.registry import discover_queries
from crowdgauge.session import build_session
from crowdgauge.sources.csv_files import store_csv
from crowdgauge.sources.drops import Drops, FolderDropSource, LineDrops
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import read_table

Arguments = argparse.Namespace


def _create_drop_source(spark: SparkSession, args: Arguments) -> Drops:
    return (
        FolderDropSource(spark, args.drops)
        if args.drops
        else LineDrops(spark, args.data)
    )


def _ingest_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest one day of data and the catalogue into the raw zone."""
    return raw_zone.ingest_day(
        _create_drop_source(spark, args), RawZone(spark, args.raw_zone), args.day
    )


def _ingest_range(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill a date range into the raw zone and report on each day."""
    zone = RawZone(spark, args.raw_zone)
    return raw_zone.ingest_range(
        _create_drop_source(spark, args), zone, args.start, args.days
    )


def _split_by_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Partition the activity log into one CSV directory per event date."""
    return day_folders.split_by_day(
        read_table(spark, args.data, "activity_logs"), args.to
    )


def _build_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a date range, rebuild the star schema from it and show the dimension members."""
    zone = RawZone(spark, args.raw_zone)
    warehouse = Warehouse(spark, args.warehouse)
    schema = star.build_warehouse(
        _create_drop_source(spark, args), zone, warehouse, args.start, args.days
    )
    return schema.members()


def _extend_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load raw zone days into the star schema, preserving keys, and show the dimension members."""
    zone = RawZone(spark, args.raw_zone)
    warehouse = Warehouse(spark, args.warehouse)
    return star.extend_warehouse(zone, warehouse, args.start, args.days).members()


def _publish_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the five star schema tables in the SQL catalog and show their columns."""
    publish.publish(Warehouse(spark, args.warehouse), args.database)
    return publish.describe_published(spark, args.database).orderBy(
        "table_name", "position"
    )


def _run_reports(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run the four engagement reports on the warehouse directory or its published tables."""
    if args.database:
        tables = publish.read_published_tables(spark, args.database)
    else:
        tables = Warehouse(spark, args.warehouse).open().tables()
    results = reports.run_reports(tables, args.first, args.last, args.to)
    if args.output:
        return reports.union_reports(results)
    reports.show_reports(results, args.show)
    return None


def _append_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append one numbered load of events to the table partitioned by event date."""
    event_table.append_load(args.table, spark.read.parquet(args.parquet), args.load)
    return event_table.summarize_growth(event_table.event_table(spark, args.table))


def _erase_dormant_users(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete all raw zone events of users with no data delivered on or after the given day."""
    return upkeep.erase_dormant_users(RawZone(spark, args.raw_zone), args.day)


def _compact_raw_zone(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact each daily partition of the raw zone into as few files as the row limit allows."""
    return upkeep.compact(RawZone(spark, args.raw_zone), args.max_rows)


def _search_posts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search the post index written by `query search_posts --target`."""
    matches = PostIndex(spark, args.index).search(args.phrases, args.limit)
    return matches.orderBy("keyword", "position")


def _land_trends(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the selected keywords and weeks of the search-interest exports as raw CSV."""
    raw = exports.read_exports(spark, args.data)
    return exports.write_raw_exports(
        raw, args.to, args.keywords, args.first, args.last, args.geo
    ).stacked()


def _summarize_trends(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the search-interest exports, store them and summarise each market."""
    if args.export:
        raw = exports.read_export_files(
            spark, *args.export, geo=args.geo or exports.WORLD
        )
    else:
        raw = exports.read_exports(spark, args.data)
    return exports.summarize(raw, args.to).stacked()


def _export_top_posts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the top posts of the given communities as CSV."""
    submissions = read_table(spark, args.data, "forum_posts")
    return posts.export_top_posts(submissions, args.communities, args.limit, args.to)


def _summarize_posts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the forum archive, or an earlier export, as cleaned CSV and summarise it."""
    if args.csv:
        records = posts.read_exported_posts(spark, args.csv)
        stop_words = load_english_stop_words(spark)
    else:
        records = posts.normalize(read_table(spark, args.data, "forum_posts"))
        stop_words = read_table(spark, args.data, "stop_words")
    return forum_summary.summarize(store_csv(records, args.to), stop_words).stacked()


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a Parquet table or a CSV with a header row."""
    if args.csv:
        # Profiling scans a few columns at a time, so use a columnar copy for column pruning.
        df = materialize(read_inferred_csv(spark, args.csv))
    else:
        df = spark.read.parquet(args.parquet)
    return profile_table(df, args.id_column, args.chart).stacked()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a data directory."""
    query = discover_queries()[args.name]
    if args.target is None:
        return query(spark, args.data)
    if "target" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no --target")
    return query(spark, args.data, target=args.target)


def _day(text: str) -> str:
    try:
        return parse_day(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _query_name(text: str) -> str:
    if text not in discover_queries():
        raise argparse.ArgumentTypeError(
            f"no query is called {text!r}; see `crowdgauge list`"
        )
    return text


_ARGUMENTS = {
    "day": dict(type=_day, help="yyyy-MM-dd"),
    "start": dict(type=_day, help="the first day, yyyy-MM-dd"),
    "days": dict(type=int, help="the number of days"),
    "first": dict(type=_day, help="the first day, yyyy-MM-dd"),
    "last": dict(type=_day, help="the last day, yyyy-MM-dd"),
    "name": dict(type=_query_name, help="the query's name"),
    "load": dict(type=int, help="the load's number; repeating one changes nothing"),
    "phrases": dict(nargs="+", help="the keywords to search for"),
    "--data": dict(help="a folder of Parquet input tables"),
    "--drops": dict(help="a folder with yyyy-MM-dd/*.csv and the catalogue's CSV"),
    "--raw-zone": dict(help="the raw zone's folder"),
    "--warehouse": dict(help="the star schema's folder"),
    "--database": dict(help="the database of the published tables"),
    "--table": dict(help="the event table's folder"),
    "--index": dict(help="the post index's folder"),
    "--max-rows": dict(type=int, default=1_000_000, help="the most rows in a file"),
    "--target": dict(default=None, help="a lasting folder for what the query stores"),
    "--to": dict(help="the folder for the job's files; earlier ones are replaced"),
    "--export": dict(
        nargs=2, metavar=("SERIES", "REGIONS"), help="one market's two CSV files"
    ),
    "--keywords": dict(nargs="+", default=schemas.KEYWORDS, help="the keyword columns"),
    "--geo": dict(default=None, help="a single market"),
    "--communities": dict(nargs="+", help="the communities' names"),
    "--limit": dict(type=int, default=200, help="the number of posts"),
    "--csv": dict(help="a headed CSV file or folder"),
    "--parquet": dict(help="a Parquet file or folder"),
    "--id-column": dict(default=None, help="a column to leave out"),
    "--chart": dict(nargs="+", default=(), help="the columns to bin or count"),
}

# Options without a default are required. For options joined by '|', exactly one is required.
_COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    _ingest_day: "day --drops|--data --raw-zone",
    _ingest_range: "start days --drops|--data --raw-zone",
    _split_by_day: "--data --to",
    _build_warehouse: "start days --drops|--data --raw-zone --warehouse",
    _extend_warehouse: "start days --raw-zone --warehouse",
    _publish_warehouse: "--warehouse --database",
    _run_reports: "first last --warehouse|--database --to",
    _append_load: "load --parquet --table",
    _erase_dormant_users: "day --raw-zone",
    _compact_raw_zone: "--raw-zone --max-rows",
    _search_posts: "phrases --index --limit",
    _land_trends: "first last --data --to --keywords --geo",
    _summarize_trends: "--data|--export --to --geo",
    _export_top_posts: "--data --to --communities --limit",
    _summarize_posts: "--data|--csv --to",
    _profile: "--csv|--parquet --id-column --chart",
    _query: "name --data --target",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crowdgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for handler, usage in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in usage.split():
            if "|" in argument:
                group = subparser.add_mutually_exclusive_group(required=True)
                for option in argument.split("|"):
                    group.add_argument(option, **_ARGUMENTS[option])
            elif argument.startswith("--") and "default" not in _ARGUMENTS[argument]:
                subparser.add_argument(argument, required=True, **_ARGUMENTS[argument])
            else:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"crowdgauge: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
    return 0
