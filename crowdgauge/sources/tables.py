"""Input tables, stored in a data directory as one Parquet file or subdirectory per table."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crowdgauge import schemas
from crowdgauge.sources import files

_MEGABYTE = 2**20
_SPLIT_BYTES = 128 * _MEGABYTE


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    declared: bool = True,
    spread: bool = False,
) -> DataFrame:
    """Read a table with its declared schema, inferring one if it has none or `declared` is false.

    Set `spread` for jobs with expensive per-row work. It repartitions medium-sized tables stored
    in a few files, which would otherwise leave most cores idle. Large tables are never shuffled.
    """
    path = table_path(data_dir, name)
    reader = spark.read
    if declared and name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    df = reader.parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        file_count, size_bytes = files.get_file_count_and_size(spark, path)
        if (
            2 * file_count <= cores
            and _MEGABYTE < size_bytes <= file_count * _SPLIT_BYTES
        ):
            return df.repartition(cores)
    return df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata without starting Python workers.

    `schema_ddl` is a DDL string such as 'day date, files bigint'. Pass dates as yyyy-MM-dd strings.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def column_names_to_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return one `column_name` row per name, so reports can include columns that have no values."""
    return literal_table(spark, ([name] for name in names), "column_name string")
