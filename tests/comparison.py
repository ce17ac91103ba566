"""Helpers for comparing Spark results with DuckDB results on the same input data."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float fields first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = tuple(
            None if isinstance(value, float) else value for value in row
        )
        return repr(exact_fields), tuple(
            value for value in row if isinstance(value, float)
        )

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that `df` contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_is_quantile(
    estimate: float, values: list, quantile: float, tolerance: float
) -> None:
    """Assert that `estimate` is in `values` with a relative rank within `tolerance` of `quantile`."""
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the schema and rows returned by running `sql` in DuckDB."""
    expected = connect(data_dir).sql(sql)
    spark_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected.fetchall())
