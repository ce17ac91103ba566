"""Events partitioned by event date. Late events are appended without rewriting the partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge import schemas
from crowdgauge.sources.appends import LOAD_COLUMN, AppendTable, require_schema


def event_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table at `path`, with the activity log's columns, partitioned by `event_date`."""
    schema = StructType(list(schemas.ACTIVITY_LOG)).add("event_date", "date")
    return AppendTable(spark, path, schema, partitions=("event_date",))


def append_load(path: str, batch: DataFrame, load_no: int) -> None:
    """Append activity log rows idempotently. Rows without a timestamp get a null `event_date`."""
    require_schema(batch, schemas.ACTIVITY_LOG)
    with_event_date = batch.withColumn("event_date", F.to_date("event_timestamp"))
    event_table(batch.sparkSession, path).append(with_event_date, load_no)


def summarize_growth(table: AppendTable) -> DataFrame:
    """Count the rows each load added to each event date, with a running total per date."""
    added = (
        table.read()
        .groupBy("event_date", LOAD_COLUMN)
        .agg(F.count("*").alias("rows_added"))
    )
    cumulative_window = Window.partitionBy("event_date").orderBy(LOAD_COLUMN)
    return added.withColumn("rows_after", F.sum("rows_added").over(cumulative_window))
