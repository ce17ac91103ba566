"""Parsing and schema inference for CSV data with a header row."""

import csv
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge.functions.columns import named, numeric_columns
from crowdgauge.operators.cleaning import COMMON_MISSING_MARKERS, MISSING_MARKERS
from crowdgauge.operators.inference import cast_to_inferred_types, infer_column_types
from crowdgauge.operators.statistics import aggregate_per_column
from crowdgauge.sources.csv_files import read_csv_as_text
from crowdgauge.sources.drops import is_record, parse_quoted_fields
from crowdgauge.sources.scratch import store
from crowdgauge.sources.tables import literal_table

_HEADER_METADATA_KEY = "header"
_REPORT_SCHEMA = (
    "position int, column_name string, inferred_type string, "
    "present bigint, missing bigint, mean double"
)


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    *,
    missing_markers: Collection[str] = COMMON_MISSING_MARKERS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with `read_csv_as_text` and cast to types inferred from all values."""
    raw_df = read_csv_as_text(spark, path, multi_line=multi_line)
    return cast_to_inferred_types(
        raw_df, infer_column_types(raw_df, missing_markers), missing_markers
    )


def parse_csv_lines(lines: DataFrame, *, row_index: bool = False) -> DataFrame:
    """Parse CSV lines into string columns named after the first file's header.

    `row_index` drops the first column. Spark cannot write case-insensitive duplicate names, so
    later duplicates get a numeric suffix. The original header is kept in each column's metadata.
    """
    header = (
        lines.filter(F.col("line_no") == 1)
        .agg(F.min_by("line", "file_name"))
        .first()[0]
    )
    header_names = next(csv.reader([header])) if header else []
    column_names = _deduplicate_names(header_names)
    records = lines.filter(is_record())
    if column_names:
        records = records.select(
            parse_quoted_fields("line", len(column_names)).alias("fields")
        )
    columns = [
        F.col(f"fields._c{index}").alias(
            name, metadata={_HEADER_METADATA_KEY: header_names[index]}
        )
        for index, name in enumerate(column_names)
    ]
    return records.select(columns[1:] if row_index else columns)


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    seen: dict[str, str] = {}
    for index, name in enumerate(names):
        while name.lower() in seen:
            name = f"{name}_{index}"
        seen[name.lower()] = name
    return list(seen.values())


def write_typed_table(
    raw_df: DataFrame, path: str, missing_markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Write `raw_df` with inferred types and return column statistics by original header name."""
    if not raw_df.columns:
        return literal_table(raw_df.sparkSession, [], _REPORT_SCHEMA)
    column_types = infer_column_types(raw_df, missing_markers)
    stats = _describe_columns(
        store(cast_to_inferred_types(raw_df, column_types, missing_markers), path),
        column_types,
    )
    header_names = F.lit(
        [
            field.metadata.get(_HEADER_METADATA_KEY, field.name)
            for field in raw_df.schema
        ]
    )
    return stats.withColumn(
        "column_name", F.element_at(header_names, F.col("position"))
    )


def _describe_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    numeric_names = numeric_columns(df)

    def build_aggregations(name: str) -> dict[str, Column]:
        return {
            "position": F.lit(df.columns.index(name) + 1),
            "inferred_type": F.lit(column_types[name]),
            "present": F.count(named(name)),
            "missing": F.count("*") - F.count(named(name)),
            "mean": (
                F.avg(named(name))
                if name in numeric_names
                else F.lit(None).cast("double")
            ),
        }

    return aggregate_per_column(df, df.columns, build_aggregations).select(
        StructType.fromDDL(_REPORT_SCHEMA).names
    )
