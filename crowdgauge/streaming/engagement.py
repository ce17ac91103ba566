"""Engagement tables updated incrementally from a stream of player events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from crowdgauge import schemas
from crowdgauge.functions.dates import (
    SECONDS_PER_DAY,
    month_label,
    month_start,
    seconds_between,
)
from crowdgauge.operators.ranking import number_rows
from crowdgauge.plans.events import (
    filter_not_null,
    is_complete,
    is_play,
    filter_plays_not_null,
)
from crowdgauge.plans.warehouse.reports import count_category_listings, category_plays
from crowdgauge.sources.scratch import materialize, temporary_tables
from crowdgauge.sources.snapshots import SnapshotTable
from crowdgauge.streaming.job import StreamJob
from crowdgauge.streaming.upserts import UpsertJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. In a stream, `current_timestamp` is the batch timestamp, which is stable
    across retries.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


class HourlyPlays(UpsertJob):
    """Deduplicated play counts per hour and region.

    Batches must arrive in log_date order. A play counts if it was delivered on its event date or up
    to LATE_DAYS later; others are quarantined. This filter runs before the watermark, so clock skew
    cannot advance it, and the watermark evicts state without dropping any on-time play.
    """

    LATE_DAYS = 7
    COLUMNS = "hour_start timestamp_ntz, region string, plays bigint"

    def untimely_plays(self) -> DataFrame:
        """Read the plays quarantined as too late or future-dated."""
        return self.spark.read.schema(schemas.ACTIVITY_LOG).parquet(
            f"{self.path}/untimely"
        )

    def _is_timely(self) -> Column:
        return F.datediff("log_date", F.to_date("event_timestamp")).between(
            0, self.LATE_DAYS
        )

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        plays = filter_plays_not_null(stream, "event_timestamp", "region")
        quarantine_writer = plays.filter(~self._is_timely()).writeStream.format(
            "parquet"
        )
        quarantine_writer = quarantine_writer.options(
            path=f"{self.path}/untimely",
            checkpointLocation=f"{self.path}/untimely_checkpoint",
        )
        return [*super()._writers(plays.filter(self._is_timely())), quarantine_writer]

    def _changes(self, stream: DataFrame) -> DataFrame:
        day = F.to_date("event_timestamp")
        # Watermarks need a timezone-aware timestamp; this is midnight UTC in any session timezone.
        midnight = F.timestamp_seconds(
            F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
        )
        hour_start = day.cast("timestamp_ntz") + F.hour("event_timestamp").cast(
            "interval hour"
        )
        plays = stream.select(*schemas.EVENT.names, midnight.alias("event_day")).drop(
            "action"
        )
        deduped = deduplicate_stream(
            plays.withWatermark("event_day", f"{self.LATE_DAYS + 1} days")
        )
        return deduped.select(
            hour_start.alias("hour_start"), "region", F.lit(1).alias("plays")
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start", "region").agg(F.sum("plays").alias("plays"))


class ActiveUsers(UpsertJob):
    """Exact distinct user counts per month and region.

    Arbitrarily late events are accepted, so the state retains one key per month, region and user
    indefinitely. Run this job with the RocksDB state store.
    """

    COLUMNS = "month string, region string, active_users bigint"

    def _changes(self, stream: DataFrame) -> DataFrame:
        events = filter_not_null(
            stream.filter(is_complete()), "user_id", "event_timestamp"
        )
        activity = events.select(
            month_start("event_timestamp").alias("month"), "region", "user_id"
        )
        return deduplicate_stream(activity).select(
            month_label("month").alias("month"),
            "region",
            F.lit(1).alias("active_users"),
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month", "region").agg(
            F.sum("active_users").alias("active_users")
        )


class Sessions(UpsertJob):
    """Start time, end time and counts per session ID, updated by arbitrarily late events.

    Sessions never expire, so they are kept in the output table rather than the state store.
    """

    COLUMNS = (
        "session_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "events bigint, plays bigint"
    )

    def read(self) -> DataFrame:
        """Read the sessions and add their duration in seconds."""
        duration = seconds_between(F.col("started_at"), F.col("ended_at"))
        sessions = super().read().withColumn("session_length_seconds", duration)
        return sessions.select(
            "session_id",
            "started_at",
            "ended_at",
            "session_length_seconds",
            "events",
            "plays",
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "session_id", "event_timestamp").select(
            "session_id",
            F.col("event_timestamp").alias("started_at"),
            F.col("event_timestamp").alias("ended_at"),
            F.lit(1).alias("events"),
            F.when(is_play(), 1).otherwise(0).alias("plays"),
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("session_id").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
        )


class CategoryRanking(StreamJob):
    """Ranks all categories by play count, joining each batch to a static catalogue."""

    def __init__(self, spark: SparkSession, path: str, catalogue: DataFrame):
        super().__init__(spark, path)
        schema = StructType.fromDDL("category string, play_count bigint, position int")
        self._ranking = SnapshotTable(spark, f"{path}/table", schema)
        self._listings = materialize(count_category_listings(catalogue))

    def read(self) -> DataFrame:
        """Read the ranking."""
        return self._ranking.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_play() & is_complete()).select("action", "content_id")

    def _committed_batches(self) -> int:
        return self._ranking.version()

    def _commit(self, batch: DataFrame) -> None:
        counts = category_plays(batch, self._listings).unionByName(
            self.read().drop("position")
        )
        totals = counts.groupBy("category").agg(F.sum("play_count").alias("play_count"))
        with temporary_tables(self.spark) as checkpoint:
            self._ranking.replace(
                number_rows(totals, [F.desc("play_count"), "category"], cut=checkpoint)
            )
