"""Raw zone maintenance: deleting dormant users and compacting small files.

Both overwrite the partitions they read via the zone's journal, so an interruption loses no data.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import Day, day_literal
from crowdgauge.operators.joins import lookup_join
from crowdgauge.plans.events import filter_not_null
from crowdgauge.plans.ingest.raw_zone import RawZone
from crowdgauge.sources.scratch import materialize


def erase_dormant_users(zone: RawZone, cut_off: Day) -> DataFrame:
    """Delete all events of users whose latest delivery date is before `cut_off`.

    Only affected partitions are rewritten. Returns one row per day stored before the deletion.
    """
    zone.journal.finish()
    logs = zone.logs.read()
    is_before_cut_off = F.col("log_date") < day_literal(cut_off)
    last_seen = (
        filter_not_null(logs, "user_id")
        .groupBy("user_id")
        .agg(F.max("log_date").alias("log_date"))
    )
    dormant_users = materialize(last_seen.filter(is_before_cut_off).select("user_id"))
    dormant_counts = (
        lookup_join(
            logs.filter(is_before_cut_off).select("log_date", "user_id"),
            dormant_users,
            ["user_id"],
        )
        .groupBy("log_date")
        .agg(F.count_distinct("user_id").alias("erased_users"))
    )
    event_counts = logs.groupBy("log_date").agg(F.count("*").alias("events_before"))
    counts_before = materialize(event_counts.join(dormant_counts, "log_date", "left"))

    if days := _collect_log_dates(counts_before.filter(F.isnotnull("erased_users"))):
        retained_events = lookup_join(
            zone.logs.read(days), dormant_users, ["user_id"], "left_anti"
        )
        zone.journal.record(retained_events.hint("rebalance", "log_date"), days)
        zone.journal.finish()

    by_day = zone.logs.read().groupBy("log_date")
    counts_after = by_day.agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )
    return counts_before.join(counts_after, "log_date", "left").select(
        "log_date",
        "events_before",
        F.zeroifnull("events").alias("events_after"),
        F.zeroifnull("erased_users").alias("erased_users"),
        F.zeroifnull("users").alias("users_after"),
        F.isnotnull("erased_users").alias("rewritten"),
    )


def compact(zone: RawZone, max_rows: int) -> DataFrame:
    """Compact each day into the fewest files of at most `max_rows` rows, skipping compact days.

    Returns each day's file counts before and after, and its final total and distinct row counts.
    """
    if max_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    zone.journal.finish()
    stats_before = materialize(_files_per_day(zone, max_rows))
    if days := _collect_log_dates(stats_before.filter(~F.col("is_compact"))):
        zone.journal.record(zone.logs.read(days), days)
        zone.journal.finish(partial(_repartition_for_compaction, max_rows), max_rows)

    logs = zone.logs.read()
    event_counts = (
        logs.groupBy(logs.columns)
        .count()
        .groupBy("log_date")
        .agg(F.sum("count").alias("events"), F.count("*").alias("distinct_events"))
    )
    files_before = stats_before.select("log_date", F.col("files").alias("files_before"))
    stats_after = _files_per_day(zone, max_rows)
    files_after = stats_after.select("log_date", F.col("files").alias("files_after"))
    return files_before.join(files_after, "log_date").join(event_counts, "log_date")


def _collect_log_dates(report: DataFrame) -> list[str]:
    return [row.log_date.isoformat() for row in report.select("log_date").collect()]


def _rows_per_file(stored: DataFrame) -> DataFrame:
    by_file = stored.groupBy("log_date", F.col("_metadata.file_name").alias("file"))
    return by_file.agg(F.count("*").alias("rows"))


def _files_per_day(zone: RawZone, max_rows: int) -> DataFrame:
    stored = zone.logs.read()
    if not zone.logs.stored_days():
        stored = stored.withColumn("_metadata", F.struct(F.lit("").alias("file_name")))
    is_compact = (F.count("*") == F.ceil(F.sum("rows") / max_rows)) & (
        F.max("rows") <= max_rows
    )
    by_day = _rows_per_file(stored).groupBy("log_date")
    return by_day.agg(F.count("*").alias("files"), is_compact.alias("is_compact"))


def _repartition_for_compaction(max_rows: int, stored: DataFrame) -> DataFrame:
    """Repartition each day into chunks of `max_rows` rows to spread large days across tasks.

    A row's number is its index in its file plus the row count of the day's preceding files, which
    avoids a sort. A task may receive several chunks of a day, at most one of them partial.
    """
    running_total = F.sum("rows").over(Window.partitionBy("log_date").orderBy("file"))
    offsets = materialize(
        _rows_per_file(stored).withColumn("rows", running_total - F.col("rows"))
    )
    indexed = stored.select(
        "*", F.col("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    chunk_id = F.floor((F.col("rows") + F.col("row_index")) / max_rows)
    repartitioned = lookup_join(indexed, offsets, ["log_date", "file"]).repartition(
        "log_date", chunk_id
    )
    return repartitioned.select(stored.columns)
