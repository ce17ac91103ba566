"""Data quality checks that catch problems in the drops and raw log before they affect reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge import schemas
from crowdgauge.functions.dates import date_status, day_path
from crowdgauge.functions.parsing import read_as
from crowdgauge.operators.ranking import first_per_group
from crowdgauge.operators.statistics import value_counts
from crowdgauge.plans.events import DIMENSIONS, filter_not_null, is_complete
from crowdgauge.sources.scratch import materialize


def validate_folder_dates(log_lines: DataFrame) -> DataFrame:
    """Report whether each drop folder name is a valid date, with the reason if it is not."""
    status = date_status(F.col("folder"))
    return (
        log_lines.groupBy("folder")
        .agg(F.count("*").alias("line_count"))
        .select(
            "folder",
            status.alias("status"),
            F.when(status == "ok", day_path("folder")).alias("day_path"),
            "line_count",
        )
    )


def find_invalid_lines(log_lines: DataFrame) -> DataFrame:
    """Return the lines that ingest would corrupt or the warehouse would drop, with a `reason`."""
    parsed = log_lines.filter(F.col("line_no") != 1).withColumn(
        "fields", F.split("line", ",")
    )
    # Explode an array of zero or one reasons instead of filtering, so that the optimiser does not
    # inline the split into every condition.
    reason = F.explode(
        F.array_remove(F.array(_invalid_reason(F.col("fields"))), "sound")
    )
    return parsed.select(*log_lines.columns, reason.alias("reason"))


def _invalid_reason(fields: Column) -> Column:
    def get_field(name: str) -> Column:
        return F.get(fields, schemas.EVENT.names.index(name))

    def is_malformed(name: str) -> Column:
        value = read_as(get_field(name), schemas.EVENT[name].dataType.simpleString())
        return (get_field(name) != "") & value.isNull()

    return (
        F.when(F.col("line") == "", "empty_line")
        .when(F.size(fields) != len(schemas.EVENT), "field_count")
        .when(is_malformed("user_id"), "bad_user_id")
        .when(is_malformed("content_id"), "bad_content_id")
        .when(is_malformed("event_timestamp"), "bad_timestamp")
        .when(
            F.lit("").isin([get_field(name) for name in DIMENSIONS]),
            "missing_dimension",
        )
        .otherwise("sound")
    )


def distinct_events(logs: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest `log_date` and the number of `copies` of each."""
    return logs.groupBy(*schemas.EVENT.names).agg(
        F.min("log_date").alias("log_date"), F.count("*").alias("copies")
    )


def reconcile_daily_load(logs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile daily row counts: loaded, dropped, duplicate, mistimed or not in the catalogue."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    event_date = F.to_date("event_timestamp")
    log_date = F.col("log_date")
    metrics = {
        "raw_rows": F.sum("copies"),
        "fact_rows": count_rows_where(is_complete()),
        "dropped_rows": count_rows_where(~is_complete()),
        "repeated_rows": F.sum(F.col("copies") - 1),
        "late_rows": count_rows_where(event_date < log_date),
        "early_rows": count_rows_where(event_date > log_date),
        "untimed_rows": count_rows_where(event_date.isNull()),
    }
    # Pre-aggregate to one row per day and item so popular items do not skew the catalogue join.
    per_item = (
        logs.groupBy(*schemas.ACTIVITY_LOG.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("log_date", "content_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    catalogue_ids = (
        catalogue.select("content_id").distinct().withColumn("listed", F.lit(True))
    )
    is_orphan = F.isnotnull("content_id") & F.isnull("listed")
    return (
        per_item.join(catalogue_ids, "content_id", "left")
        .groupBy("log_date")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.sum(F.when(is_orphan, F.col("raw_rows")).otherwise(0)).alias(
                "orphan_rows"
            ),
        )
    )


def delivery_lag(logs: DataFrame) -> DataFrame:
    """Return the distribution of days between event date and delivery date for each device.

    `share_within` is the cumulative share delivered within that lag. It shows how long a stream or
    report must wait for late data. A negative lag means that the device's clock is ahead.
    """
    lag = F.datediff("log_date", F.to_date("event_timestamp")).alias("lag_days")
    window = Window.partitionBy("device")
    cumulative_share = F.sum("events").over(window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(window)
    return (
        filter_not_null(logs, "event_timestamp")
        .groupBy("device", lag)
        .agg(F.count("*").alias("events"))
        .withColumn("share_within", cumulative_share)
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the values that differ from a more frequent one only in case or surrounding spaces.

    The warehouse gives each its own key, so its rows are missing from the `usual_value`'s totals.
    """
    counts = materialize(
        value_counts(df, columns).withColumn("folded", F.lower(F.trim("value")))
    )
    group_keys = ["column_name", "folded"]
    canonical = first_per_group(
        counts, group_keys, [F.desc("value_count"), "value"]
    ).withColumnsRenamed({"value": "usual_value", "value_count": "usual_count"})
    variants = counts.join(canonical, group_keys).filter(
        F.col("value") != F.col("usual_value")
    )
    return variants.select(
        "column_name", "value", "value_count", "usual_value", "usual_count"
    )
