"""Star schema storage: fact_logs by date, dim_content, dim_action, dim_device and dim_region."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdgauge import schemas
from crowdgauge.functions.dates import Day, consecutive_days, parse_day
from crowdgauge.operators.dimensions import as_members, dimension_table, new_members
from crowdgauge.operators.joins import lookup_join, lookup_joins
from crowdgauge.operators.reshape import union_tables
from crowdgauge.plans.events import DIMENSIONS, log_date_between
from crowdgauge.plans.ingest.raw_zone import RawZone, ingest_days
from crowdgauge.session import run_concurrently
from crowdgauge.sources.daily import DailyTable, is_clustered_by_day
from crowdgauge.sources.drops import Drops
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.snapshots import Snapshot, SnapshotTable
from crowdgauge.sources.tables import empty_table

FACT_TABLE = "fact_logs"
TABLE_NAMES = (FACT_TABLE, "dim_content", *(f"dim_{name}" for name in DIMENSIONS))


def assign_dimension_keys(
    events: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace action, device and region with surrogate keys, dropping events missing any."""
    return lookup_joins(events, dimensions).select(schemas.FACT.names)


def join_catalogue(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join events to the catalogue on content_id. Duplicate catalogue keys fan out."""
    attributes = [name for name in catalogue.columns if name != "content_id"]
    return lookup_join(events, catalogue, ["content_id"]).select(
        *events.columns, *attributes
    )


@dataclass(frozen=True)
class StarSchema:
    """A consistent version of the fact table and its four dimensions, stored under `folder`."""

    spark: SparkSession
    folder: str

    @property
    def fact(self) -> DailyTable:
        """The event fact table, with surrogate keys for action, device and region."""
        return DailyTable(self.spark, f"{self.folder}/fact_logs", schemas.FACT)

    @property
    def content(self) -> SnapshotTable:
        """The content dimension: a copy of the catalogue that keeps its natural key."""
        return SnapshotTable(
            self.spark, f"{self.folder}/dim_content", schemas.CATALOGUE
        )

    def dimension_path(self, name: str) -> str:
        """Return the path of the action, device or region dimension."""
        return f"{self.folder}/dim_{name}"

    def dimension(self, name: str) -> DataFrame:
        """Read the action, device or region dimension as (<name>_id, <name>)."""
        reader = self.spark.read.schema(f"{name}_id int, {name} string")
        return reader.parquet(self.dimension_path(name))

    def tables(self) -> dict[str, DataFrame]:
        """Read all five tables, keyed by table name."""
        dimension_dfs = map(self.dimension, DIMENSIONS)
        return dict(
            zip(TABLE_NAMES, [self.fact.read(), self.content.read(), *dimension_dfs])
        )

    def folders(self) -> dict[str, str]:
        """Return the current paths of all five tables, keyed by table name."""
        dimension_paths = map(self.dimension_path, DIMENSIONS)
        return dict(
            zip(TABLE_NAMES, [self.fact.path, self.content.current(), *dimension_paths])
        )

    def members(self) -> DataFrame:
        """Union the action, device and region dimensions as (dimension, id, value)."""
        return union_tables(
            as_members(self.dimension(name), name) for name in DIMENSIONS
        )

    def decode(self, facts: DataFrame, *names: str) -> DataFrame:
        """Join fact rows to the named dimensions to look up their values."""
        return lookup_joins(
            facts, {f"{name}_id": self.dimension(name) for name in names}
        )

    def wide_events(self, first_day: Day, last_day: Day) -> DataFrame:
        """Return the fact rows in a date range, joined to all four dimensions."""
        facts = self.fact.read().filter(log_date_between(first_day, last_day))
        events = self.decode(facts, *DIMENSIONS).select(schemas.ACTIVITY_LOG.names)
        return join_catalogue(events, self.content.read())

    def write_members(self, members: DataFrame, *, append: bool = False) -> None:
        """Overwrite or append to the surrogate-key dimensions from (dimension, id, value) rows."""
        members = materialize(members)

        def write_dimension(name: str) -> None:
            df = dimension_table(members, name)
            path = self.dimension_path(name)
            if not append:
                df.write.mode("overwrite").parquet(path)
            elif not df.isEmpty():
                df.write.mode("append").parquet(path)

        run_concurrently(
            self.spark, *(partial(write_dimension, name) for name in DIMENSIONS)
        )

    def encode(self, events: DataFrame) -> DataFrame:
        """Convert events to fact rows using the stored surrogate keys."""
        return assign_dimension_keys(
            events, {name: self.dimension(name) for name in DIMENSIONS}
        )


class Warehouse:
    """A star schema at `path` that supports full rebuilds and incremental daily loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._snapshot = Snapshot(spark, path)

    def open(self) -> StarSchema:
        """Return the star schema from the latest committed build."""
        return StarSchema(self.spark, self._snapshot.current())

    def rebuild(
        self, events: DataFrame, catalogue: DataFrame, *, clustered: bool = False
    ) -> StarSchema:
        """Rebuild all five tables, regenerating the surrogate keys.

        The new keys are not valid for the old fact table, so the tables are published atomically.
        Set `clustered` for events read from a daily table to skip the clustering check.
        """
        with self._snapshot.replacement() as folder:
            star = StarSchema(self.spark, folder)
            is_clustered, *_ = run_concurrently(
                self.spark,
                lambda: clustered or is_clustered_by_day(events),
                lambda: star.content.replace(catalogue),
                lambda: star.write_members(new_members(events, DIMENSIONS)),
            )
            star.fact.replace_all(star.encode(events), clustered=is_clustered)
        return star

    def extend(
        self,
        logs: DataFrame,
        first_day: Day,
        last_day: Day,
        catalogue: DataFrame | None = None,
    ) -> StarSchema:
        """Load an inclusive date range from `logs`, which must contain every event in the range."""
        min_day = parse_day(first_day).isoformat()
        max_day = parse_day(last_day).isoformat()
        stored_days = self.open().fact.stored_days() if self._snapshot.version() else []
        days = [day for day in stored_days if min_day <= day <= max_day]
        return self.load_days(
            logs.filter(log_date_between(first_day, last_day)), days, catalogue
        )

    def load_days(
        self,
        events: DataFrame,
        days: Collection[str],
        catalogue: DataFrame | None = None,
    ) -> StarSchema:
        """Overwrite the partitions present in `events` and truncate any others listed in `days`.

        Existing keys and all other partitions are preserved. Dimensions are append-only and are
        written before the fact table, so a failure in between leaves unreferenced keys that a
        retry reuses. If given, `catalogue` replaces dim_content.
        """
        if not self._snapshot.version():
            items = (
                empty_table(self.spark, schemas.CATALOGUE)
                if catalogue is None
                else catalogue
            )
            return self.rebuild(events, items)
        star = self.open()
        if catalogue is not None:
            star.content.replace(catalogue)
        existing = star.members()
        is_clustered, _ = run_concurrently(
            self.spark,
            lambda: is_clustered_by_day(events),
            lambda: star.write_members(
                new_members(events, DIMENSIONS, existing), append=True
            ),
        )
        star.fact.replace_days(star.encode(events), days, clustered=is_clustered)
        return star


def build_warehouse(
    source: Drops, zone: RawZone, warehouse: Warehouse, start: Day, day_count: int
) -> StarSchema:
    """Ingest a date range into the raw zone and rebuild the warehouse from that range."""
    days = consecutive_days(start, day_count)
    ingest_days(source, zone, days)
    return warehouse.rebuild(
        zone.logs.read(days), zone.catalogue.read(), clustered=True
    )


def extend_warehouse(
    zone: RawZone, warehouse: Warehouse, start: Day, day_count: int
) -> StarSchema:
    """Incrementally load a date range from the raw zone, along with its catalogue if present.

    Data missing from the raw zone is left unchanged. An empty delivery truncates its partition.
    """
    ingested_days = sorted(
        set(consecutive_days(start, day_count)) & set(zone.logs.stored_days())
    )
    if not ingested_days:
        raise FileNotFoundError(
            f"none of these days has been landed in {zone.logs.path}"
        )
    catalogue = zone.catalogue.read() if zone.catalogue.version() else None
    return warehouse.load_days(zone.logs.read(ingested_days), ingested_days, catalogue)
