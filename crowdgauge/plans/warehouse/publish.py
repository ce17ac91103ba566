"""Register the stored star schema in the Spark catalog for SQL access, without copying data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.dates import Day
from crowdgauge.operators import statistics
from crowdgauge.operators.reshape import union_tables
from crowdgauge.plans.events import log_date_between
from crowdgauge.plans.warehouse.star import FACT_TABLE, TABLE_NAMES, Warehouse
from crowdgauge.sources import catalog, files
from crowdgauge.sources.tables import literal_table

_COLUMN_REPORT_SCHEMA = (
    "column_name string, position int, data_type string, is_partition boolean"
)


def publish(warehouse: Warehouse, database: str) -> None:
    """Register the five tables of the latest completed build in `database`. Call after every load.

    Creates the database if needed. Raises `FileExistsError` if a table outside this warehouse
    already uses one of the names.
    """
    spark = warehouse.spark
    star_schema = warehouse.open()
    root_path = files.qualify_path(spark, warehouse.path)
    catalog.create_database(spark, database, f"{root_path}/{database}.db")
    for name in TABLE_NAMES:
        location = catalog.table_location(spark, f"{database}.{name}")
        if location is not None and not location.startswith(f"{root_path}/slot-"):
            raise FileExistsError(
                f"{database}.{name} is not a table of the warehouse at {root_path}"
            )
    tables = star_schema.tables()
    table_paths = star_schema.folders()
    for name in TABLE_NAMES:
        partition_column = "log_date" if name == FACT_TABLE else None
        full_name = f"{database}.{name}"
        catalog.register_parquet_table(
            spark, full_name, tables[name].schema, table_paths[name], partition_column
        )


def rebuild_and_publish(
    warehouse: Warehouse,
    logs: DataFrame,
    catalogue: DataFrame,
    first: Day,
    last: Day,
    database: str,
) -> None:
    """Rebuild the warehouse from a `log_date` range and publish the new tables."""
    warehouse.rebuild(logs.filter(log_date_between(first, last)), catalogue)
    publish(warehouse, database)


def read_published_tables(
    spark: SparkSession, database: str
) -> Mapping[str, DataFrame]:
    """Return the five published tables keyed by name, as the reports expect."""
    return {name: spark.table(f"{database}.{name}") for name in TABLE_NAMES}


def describe_published(spark: SparkSession, database: str) -> DataFrame:
    """List every column of the five published tables, with its data type and exact counts."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        metadata_rows = (
            (column.name, position, column.dataType, column.isPartition)
            for position, column in enumerate(
                spark.catalog.listColumns(f"{database}.{name}"), 1
            )
        )
        counts = statistics.value_counts(df, df.columns).groupBy("column_name")
        counts = counts.agg(
            F.sum("value_count").alias("values"), F.count("*").alias("distinct")
        )
        metadata_df = literal_table(spark, metadata_rows, _COLUMN_REPORT_SCHEMA)
        return metadata_df.join(counts, "column_name", "left").select(
            F.lit(name).alias("table_name"),
            *metadata_df.columns,
            df.agg(F.count("*")).scalar().alias("row_count"),
            F.zeroifnull("values").alias("value_count"),
            F.zeroifnull("distinct").alias("distinct_count"),
        )

    return union_tables(
        describe_table(*entry)
        for entry in read_published_tables(spark, database).items()
    )
