"""Content dimension maintenance: catalogue upserts and SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.plans.events import filter_not_null, is_play
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.snapshots import SnapshotTable

ATTRIBUTES = ("title", "category", "length", "artist")


def _deduplicate_by_keys(catalogue: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by `content_id` and `extra_keys`, keeping the max attribute struct as `item`."""
    grouped = filter_not_null(catalogue, "content_id").groupBy(
        "content_id", *extra_keys
    )
    return grouped.agg(F.max(F.struct(*ATTRIBUTES)).alias("item"))


def deduplicate_items(catalogue: DataFrame) -> DataFrame:
    """Return one row per non-null `content_id`, keeping the row whose attributes sort highest."""
    return _deduplicate_by_keys(catalogue).select("content_id", "item.*")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return snapshots.filter(F.col("snapshot_date") == latest_date).drop("snapshot_date")


def merge_catalogue(dimension: SnapshotTable, catalogue: DataFrame) -> DataFrame:
    """Upsert a catalogue into the stored dimension, keeping retired items for historical events.

    Returns the merged rows with a `change` column: inserted, updated, unchanged or retired.
    """
    existing = _deduplicate_by_keys(dimension.read()).withColumnRenamed(
        "item", "stored"
    )
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("item"), "retired")
        .when(F.col("item") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        existing.join(_deduplicate_by_keys(catalogue), "content_id", "full")
        .select(
            "content_id",
            F.coalesce("item", "stored").alias("item"),
            change_type.alias("change"),
        )
        .select("content_id", "item.*", "change")
    )
    dimension.replace(merged)
    return merged


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return (snapshot_date, next_date) for each snapshot: at most one row per calendar day."""
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    exploded = dates.select(
        "dates", F.posexplode("dates").alias("index", "snapshot_date")
    )
    return exploded.select(
        "snapshot_date", F.get("dates", F.col("index") + 1).alias("next_date")
    )


def content_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from full snapshots, each valid over [valid_from, valid_to).

    A version ends when an attribute changes or the item is absent from a snapshot.
    """
    snapshot_items = _deduplicate_by_keys(snapshots, "snapshot_date").join(
        F.broadcast(snapshot_calendar(snapshots)), "snapshot_date"
    )
    item_window = Window.partitionBy("content_id").orderBy("snapshot_date")
    is_same_version = (
        F.lag("next_date").over(item_window) == F.col("snapshot_date")
    ) & (F.lag("item").over(item_window) == F.col("item"))
    return (
        snapshot_items.withColumn("begins", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("begins").over(item_window).cast("int"))
        .groupBy("content_id", "version", "item")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select("content_id", "version", "item.*", "valid_from", "valid_to")
    )


def catalogue_conflicts(catalogue: DataFrame, facts: DataFrame) -> DataFrame:
    """List duplicate content IDs in the catalogue and how much they inflate play counts.

    A join with the catalogue fans out to one row per listing; `surplus_plays` is the overcount.
    """
    duplicates = (
        filter_not_null(catalogue, "content_id")
        .groupBy("content_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(F.struct(*ATTRIBUTES)).alias("different_listings"),
        )
        .filter(F.col("listings") > 1)
    )
    play_counts = (
        facts.filter(is_play()).groupBy("content_id").agg(F.count("*").alias("plays"))
    )
    conflicts = duplicates.join(play_counts, "content_id", "left").fillna(0, ["plays"])
    return conflicts.withColumn(
        "surplus_plays", F.col("plays") * (F.col("listings") - 1)
    )
