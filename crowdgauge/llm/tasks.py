"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge.sources import files
from crowdgauge.sources.scratch import scratch_path

Columns = dict[str, object]

_SLICE_BYTES = 2 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES
_PACKAGE = Path(__file__).parents[1]

_shipped_applications: set[str] = set()
_ship_lock = threading.Lock()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    Several copies of each batch are held off-heap, where Spark does not account for them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already shipped as a zip."""
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_applications or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = scratch_path(spark, _PACKAGE.name) + ".zip"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_applications.add(app_id)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total size, excluding the last row, is below `limit`."""
    if len(sizes):
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
        yield from (slice(start, stop) for start, stop in pairwise(bounds))


def _slice_array(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_size(length_fn(values).fill_null(0).to_numpy(), _SLICE_BYTES)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _batch_builder(schema_ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return lambda columns: pa.RecordBatch.from_pydict(columns, schema)


def add_columns(
    df: DataFrame, func: Callable[..., Columns], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema_ddl` (e.g. 'size bigint'), replacing any with the same names.

    `func` takes one Arrow array per input, sliced by the size of the first, and returns the new
    values by column name. Only the inputs are serialized to Python; other columns stay in the JVM.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    build_batch = _batch_builder(schema_ddl)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in _slice_array(arrays[0]):
                yield build_batch(
                    func(*(array[row_slice] for array in arrays))
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    result_df = df.withColumn(
        result_col, compute_columns.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to batches sliced by `text` size. Each call may return any number of rows."""
    _prepare_workers(df.sparkSession)
    build_batch = _batch_builder(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_array(batch["text"]):
                yield build_batch(func(batch[row_slice]))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema_ddl)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through `func`, which may keep bounded state between batches."""
    _prepare_workers(df.sparkSession)
    build_batch = _batch_builder(schema_ddl)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema_ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Map each group to any number of rows with `func`. `keys` must keep group sizes bounded."""
    _prepare_workers(df.sparkSession)
    build_batch = _batch_builder(schema_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema_ddl)
