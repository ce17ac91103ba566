"""External table registration in the Spark catalog. Data files are never modified."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from crowdgauge.sources import files


def require_valid_identifier(name: str) -> None:
    """Raise ValueError unless `name` is a valid unquoted database or table identifier."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")


def sql_string_literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with the fully qualified `path`."""
    return f"LOCATION {sql_string_literal(files.qualify_path(spark, path))}"


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the database `name` at `path` if it does not exist."""
    require_valid_identifier(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause(spark, path)}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Return a table's location, an empty string for a view, or None if it does not exist."""
    require_valid_identifier(name)
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return unquote(details.get("Location", ""))


def register_parquet_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_col: str | None = None,
) -> None:
    """Create or refresh an external table over `path`. An existing `name` must be external."""
    if table_location(spark, name) != files.qualify_path(spark, path):
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"{partition_clause} {location_clause(spark, path)}"
        )
    if partition_col:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
