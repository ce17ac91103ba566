"""Scratch tables on the cluster's shared storage, so intermediate results survive executor loss.

Each application creates one randomly named directory under `spark.checkpoint.dir`. Only that
directory and the subdirectories this module creates in it are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Checkpointer = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode has a default."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            run_dir = f"{shared_dir}/crowdgauge-{uuid.uuid4().hex}"
            files.make_folder(spark, run_dir)
            file_system, hadoop_path = files.resolve(spark, run_dir)
            file_system.deleteOnExit(hadoop_path)
            _run_folders[run_key] = run_dir
        return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table, truncating its lineage.

    Unlike a checkpoint, the table gives the planner an accurate size and supports column pruning.
    """
    return store(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Checkpointer]:
    """Yield a `materialize` variant for iterative jobs that deletes its tables on context exit."""
    temp_dir = scratch_path(spark, "loop")
    files.make_folder(spark, temp_dir)
    try:
        yield lambda df: store(df, f"{temp_dir}/{uuid.uuid4().hex[:12]}")
    finally:
        file_system, hadoop_path = files.resolve(spark, temp_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each query finishes.

    By default the files remain until a later garbage collection, so large stages accumulate on disk.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)
