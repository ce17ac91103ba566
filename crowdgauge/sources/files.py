"""Hadoop FileSystem helpers for directory listings and marker files."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Matches Spark output: data files, partition folders, checksums, markers and staging folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|\w+=.*|\..*\.crc|_SUCCESS|_temporary|\.spark-staging-.*"
)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop (FileSystem, Path) pair for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`. The catalog resolves unqualified paths differently."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def _entries(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = resolve(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _entries(spark, folder))


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Glob a folder in the JVM. Entries are transferred to Python only when accessed."""
    fs, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the names of a folder's direct children that match a glob pattern."""
    return (
        entry.getPath().getName() for entry in _glob_statuses(spark, folder, pattern)
    )


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files directly in an existing folder that match a glob pattern."""
    fs, hadoop_path = resolve(spark, folder)
    matches = _glob_statuses(spark, folder, pattern)
    has_subfolders = fs.getContentSummary(hadoop_path).getDirectoryCount() > 1
    return sum(entry.isFile() for entry in matches) if has_subfolders else len(matches)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` contains anything other than Spark output.

    An overwrite deletes the whole folder, so this guards against data loss from a mistyped path.
    """
    unexpected = [
        name
        for name in list_child_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"will not replace {path}: {unexpected[0]!r} is not part of a table"
        )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under `path`."""
    fs, hadoop_path = resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    fs, hadoop_path = resolve(spark, source)
    if exists(spark, target) or not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")
