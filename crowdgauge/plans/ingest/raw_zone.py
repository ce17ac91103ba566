"""Ingest drops into the raw zone. Jobs that overwrite are idempotent and safe to restart."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge import schemas
from crowdgauge.functions.dates import Day, consecutive_days, date_spine
from crowdgauge.plans.events import is_play
from crowdgauge.session import run_concurrently
from crowdgauge.sources.daily import DailyTable, Journal
from crowdgauge.sources.drops import Delivery, Drops, LineDrops, MissingDelivery
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.snapshots import SnapshotTable
from crowdgauge.sources.tables import literal_table

# One file per hour, plus one for events without a timestamp.
_FILES_PER_DAY = 25

_log = logging.getLogger(__name__)


class RawZone:
    """Typed copies of the drops: events by day in `logs`, the latest catalogue in `catalogue`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.logs = DailyTable(spark, f"{path}/logs", schemas.ACTIVITY_LOG)
        self.journal = Journal(self.logs, f"{path}/journal")
        self.catalogue = SnapshotTable(spark, f"{path}/catalogue", schemas.CATALOGUE)


def ingest_catalogue(drops: Drops, zone: RawZone) -> DataFrame:
    """Overwrite the catalogue snapshot with the latest delivery and read it back."""
    zone.catalogue.replace(drops.catalogue())
    return zone.catalogue.read()


def ingest_day(drops: Drops, zone: RawZone, day: Day) -> DataFrame:
    """Overwrite one day's partition and the catalogue, and return the stored partition.

    Nothing is written if the date is invalid, or if the day's logs or the catalogue are missing.
    """
    days = consecutive_days(day, 1)
    deliveries = drops.deliveries(days)
    if not deliveries:
        raise MissingDelivery(f"no log files have been delivered for {days[0]}")
    catalogue = drops.catalogue()
    run_concurrently(
        zone.spark,
        lambda: _write_deliveries(drops, zone, deliveries),
        lambda: zone.catalogue.replace(catalogue),
    )
    return zone.logs.read(days)


def ingest_days(drops: Drops, zone: RawZone, days: Sequence[str]) -> list[Delivery]:
    """Overwrite the partitions for the delivered `days` in one write, and refresh the catalogue.

    If a day or the catalogue has no delivery, its stored data is left unchanged.
    """
    deliveries = drops.deliveries(days)
    run_concurrently(
        zone.spark,
        lambda: _write_deliveries(drops, zone, deliveries),
        lambda: _refresh_catalogue(drops, zone),
    )
    return deliveries


def append_hourly(zone: RawZone, events: DataFrame) -> None:
    """Append events to their daily partitions, one new file per event hour (device time).

    Unlike the other jobs, this is not idempotent: rerunning it duplicates rows.
    """
    zone.journal.finish()
    day_buckets = (
        1 + int(zone.spark.conf.get("spark.sql.shuffle.partitions")) // _FILES_PER_DAY
    )
    hour = F.coalesce(F.hour("event_timestamp"), F.lit(_FILES_PER_DAY - 1))
    partition_id = F.pmod(F.unix_date("log_date"), day_buckets) * _FILES_PER_DAY + hour
    zone.logs.append(events.repartitionById(day_buckets * _FILES_PER_DAY, partition_id))


def ingest_range(drops: Drops, zone: RawZone, start: Day, day_count: int) -> DataFrame:
    """Ingest a date range and return each day's `status`: 'loaded', 'empty' or 'missing'."""
    deliveries = ingest_days(drops, zone, consecutive_days(start, day_count))
    logs = zone.logs.read([delivery.day for delivery in deliveries])
    status = (
        F.when(F.isnull("delivery"), "missing")
        .when(F.isnull("events"), "empty")
        .otherwise("loaded")
    )
    return (
        date_spine(zone.spark, start, day_count)
        .join(_deliveries_to_df(zone.spark, deliveries), "log_date", "left")
        .join(
            logs.groupBy("log_date").agg(F.count("*").alias("events")),
            "log_date",
            "left",
        )
        .select(
            "log_date",
            "day_path",
            status.alias("status"),
            "delivery",
            "files",
            "events",
        )
        .fillna(0, ["files", "events"])
    )


def replace_corrected_days(drops: LineDrops, zone: RawZone) -> DataFrame:
    """Overwrite the partition of each redelivered day with its latest delivery.

    Returns one row per stored or corrected day, with its row counts before and after.
    """
    corrections = [delivery for delivery in drops.deliveries() if delivery.number > 1]
    counts_before = materialize(
        zone.logs.read().groupBy("log_date").agg(F.count("*").alias("events_before"))
    )
    _write_deliveries(drops, zone, corrections)
    by_day = zone.logs.read().groupBy("log_date")
    counts_after = by_day.agg(
        F.count("*").alias("events_after"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct("user_id").alias("users"),
    )
    count_columns = ["events_before", "events_after", "plays", "users"]
    return (
        counts_before.join(
            _deliveries_to_df(zone.spark, corrections), "log_date", "full"
        )
        .join(counts_after, "log_date", "left")
        .select("log_date", F.isnotnull("delivery").alias("replaced"), *count_columns)
        .fillna(0, count_columns)
    )


def _write_deliveries(
    drops: Drops, zone: RawZone, deliveries: Sequence[Delivery]
) -> None:
    days = [delivery.day for delivery in deliveries]
    zone.journal.finish()
    zone.logs.replace_days(drops.events(deliveries), days, clustered=True)


def _refresh_catalogue(drops: Drops, zone: RawZone) -> None:
    try:
        zone.catalogue.replace(drops.catalogue())
    except MissingDelivery as error:
        _log.warning("keeping the stored catalogue: %s", error)


def _deliveries_to_df(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    rows = ((delivery.day, delivery.number, delivery.files) for delivery in deliveries)
    return literal_table(spark, rows, "log_date date, delivery int, files bigint")
