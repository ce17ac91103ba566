"""Helpers for building small test tables as DataFrames or Parquet files."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge import schemas

_FILES_PER_TABLE = 3
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a StructType or flat DDL string ('name type, ...') to Arrow without a SparkSession."""
    if isinstance(schema, StructType):
        return to_arrow_schema(schema)
    fields = (column.split() for column in schema.split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(
    data_dir: Path, name: str, rows: list[tuple], schema: pa.Schema
) -> None:
    """Write a table to `data_dir` as multiple Parquet files so that multiple tasks read it."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True)
    for part in range(_FILES_PER_TABLE):
        part_table = _to_arrow_table(rows[part::_FILES_PER_TABLE], schema)
        pq.write_table(part_table, path / f"part-{part}.parquet")


def table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    spark_schema = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def make_event(
    time: str | None = "2024-03-01 10:00:00", day: str | None = None, **values
) -> tuple:
    """Build an activity log row, defaulting to a play event whose `log_date` is its event date."""
    row = {
        "user_id": 1,
        "content_id": 1,
        "action": "play",
        "event_timestamp": time and dt.datetime.fromisoformat(time),
        "device": "mobile",
        "region": "US",
        "session_id": "s",
        "log_date": dt.date.fromisoformat(day or time[:10]),
    }
    return tuple((row | values).values())


def logs(spark: SparkSession, *events: tuple) -> DataFrame:
    """Create an activity log DataFrame from event rows."""
    return table(spark, list(events), schemas.ACTIVITY_LOG)
