"""Streaming log ingestion that keeps each day's highest-numbered delivery, in any arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge import schemas
from crowdgauge.functions.dates import date_status
from crowdgauge.session import run_concurrently
from crowdgauge.sources.daily import DailyTable
from crowdgauge.sources.drops import parse_event_lines, matches_deliveries
from crowdgauge.sources.snapshots import SnapshotTable
from crowdgauge.sources.tables import empty_table, literal_table
from crowdgauge.streaming.job import StreamJob

_DELIVERY_SCHEMA = "folder string, delivery int"


class LogIngest(StreamJob):
    """Ingests a stream of log lines into a raw zone partitioned by log_date.

    Each batch writes its own subpartition of a date, so a retry overwrites only its own files.
    The highest delivery number per date is committed last, so a batch that failed midway detects
    the same stale partitions on retry and repeats the same steps.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._logs = DailyTable(spark, f"{path}/logs", schemas.ACTIVITY_LOG)
        self._highest = SnapshotTable(
            spark, f"{path}/deliveries", StructType.fromDDL(_DELIVERY_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Read the raw zone."""
        return self._logs.read()

    def misnamed_lines(self) -> DataFrame:
        """Read the lines quarantined because their folder name is not a valid date."""
        lines = self.spark.read.schema(schemas.LOG_LINE).parquet(
            f"{self.path}/misnamed"
        )
        return lines.select(schemas.LOG_LINE.names)

    def _committed_batches(self) -> int:
        return self._highest.version()

    def _commit(self, batch: DataFrame) -> None:
        batch_id = self._committed_batches()
        is_valid_date = date_status(F.col("folder")) == "ok"
        # Safe to collect: both DataFrames have at most one row per calendar day.
        committed = dict(self._highest.read().collect())
        incoming = dict(
            batch.filter(is_valid_date).groupBy("folder").max("delivery").collect()
        )
        accepted = {day: n for day, n in incoming.items() if n >= committed.get(day, n)}
        stale_days = [day for day, n in accepted.items() if n > committed.get(day, n)]

        def write_events() -> None:
            self._empty_days(stale_days)
            events = parse_event_lines(batch.filter(matches_deliveries(accepted)))
            writer = (
                events.withColumn("batch", F.lit(batch_id))
                .hint("rebalance", "log_date")
                .write
            )
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("log_date", "batch").parquet(self._logs.path)

        quarantine_writer = batch.filter(
            ~F.col("folder").isin(list(incoming))
        ).write.mode("overwrite")
        run_concurrently(
            self.spark,
            write_events,
            lambda: quarantine_writer.parquet(f"{self.path}/misnamed/batch={batch_id}"),
        )
        self._highest.replace(
            literal_table(self.spark, (committed | accepted).items(), _DELIVERY_SCHEMA)
        )

    def _empty_days(self, days: list[str]) -> None:
        empty_df = empty_table(self.spark, schemas.EVENT).withColumn("batch", F.lit(0))
        writer = empty_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "static"
        )
        for day in days:
            writer.mode("overwrite").parquet(self._logs.day_folder(day))
