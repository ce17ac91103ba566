"""Lossless reading and writing of quoted UTF-8 CSV files with a header row.

Spark's defaults escape with backslashes, trim whitespace, split records at line breaks and treat
empty strings as null. These options follow RFC 4180 instead, so other tools can read the files too.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdgauge.sources import files

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite `path` with `df` as CSV, optionally partitioned by a column."""
    files.require_replaceable(df.sparkSession, path)
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Fields map by position; only unquoted empty fields are null."""
    # Spark maps unquoted empty fields to nullValue. A unique sentinel keeps "" an empty string.
    options = {"multiLine": "true", "lineSep": "\n", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def read_csv_as_text(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Read a CSV with a header as string columns, dropping any unnamed leading index column.

    Disable `multi_line` if no field contains a line break, so large files can split across tasks.
    """
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path).drop("_c0")
    )


def store_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
