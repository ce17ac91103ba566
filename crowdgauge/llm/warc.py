"""Write WARC archives and read them through a Parquet index.

An archive is a directory with `records/*.warc.gz` and a Parquet `index` of every record's file,
offset, length, URL and digest. Readers filter the index and fetch only the matching byte ranges.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one
attempt. A lost executor may leave an orphaned file, but the index never references it.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.warc_records import RESPONSE, REVISIT, Record, parse, serialize
from crowdgauge.operators.joins import lookup_join
from crowdgauge.sources import files
from crowdgauge.sources.scratch import materialize

INDEX_SCHEMA = (
    "page_id bigint, url string, digest string, record_type string, "
    "file string, offset bigint, length bigint, payload_bytes bigint"
)
_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)

_TASK_BYTES = 256 * 2**20
_FETCH_BYTES = 8 * 2**20
_MAX_GAP_BYTES = 64 * 2**10


class RecordLocation(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


class Archive:
    """A WARC archive on an Arrow-supported file system that all executors can access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._records = (
            quote(re.sub("^s3[an]:", "s3:", self._folder), safe=":/@") + "/records"
        )

    def write(
        self, pages: DataFrame, captured_at: str, min_revisit_bytes: int = 100
    ) -> None:
        """Write one record per row of `pages` (page_id, url, html) to a new archive.

        `captured_at` is the WARC-Date, e.g. '2024-03-01T00:00:00Z'. Payloads of at least
        `min_revisit_bytes` are deduplicated: pages with the smallest id become responses and the
        rest, including pages with a null id, become revisits. Duplicate rows each get a record.
        Null html becomes an empty payload, extra columns are ignored, and empty input produces
        an empty archive.
        """
        if files.exists(self._spark, f"{self._folder}/index"):
            raise FileExistsError(f"{self._folder} holds an archive already")
        payload = tasks.text_or_empty("html").cast("binary")
        captures = pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            F.sha2(payload, 256).alias("digest"),
            payload.alias("payload"),
        )
        originals = materialize(
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        records = lookup_join(captures, originals, ["digest"], "left").select(
            *captures.columns, F.nullif("original", "page_id").alias("refers_to")
        )
        files.make_folder(self._spark, f"{self._folder}/records")
        write_file = partial(_write_file, self._records, captured_at)
        index = tasks.map_partitions(records, write_file, INDEX_SCHEMA)
        index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Return the index, with one row per record and the columns of `INDEX_SCHEMA`."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the records whose index rows match `condition`, or all records if it is None.

        Returns (page_id, url, record_type, refers_to, payload). A revisit resolves to the payload
        of its response, even if that response was filtered out. A corrupt record fails the job.
        """
        index = self.index()
        selected = index if condition is None else index.filter(condition)
        revisit_digests = (
            selected.filter(F.col("record_type") == REVISIT).select("digest").distinct()
        )
        responses = index.filter(F.col("record_type") == RESPONSE).select(
            "digest", *RecordLocation._fields
        )
        payload_locations = materialize(
            lookup_join(responses, revisit_digests, ["digest"], "left_semi")
            .groupBy("digest")
            .agg(F.min(F.struct(*RecordLocation._fields)).alias("source"))
        )
        total_bytes = (
            selected.agg(F.sum(F.col("length") + F.col("payload_bytes"))).first()[0]
            or 0
        )
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )
        sorted_index = (
            lookup_join(selected, payload_locations, ["digest"], "left")
            .drop("digest")
            .repartitionByRange(num_partitions, "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        read_pages = partial(_read_pages, self._records)
        return tasks.map_partitions(sorted_index, read_pages, _PAGE_SCHEMA)


def _write_file(
    folder: str, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Write a partition to a single WARC file and yield its index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, root = FileSystem.from_uri(folder)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    with file_system.open_output_stream(f"{root}/{file_name}", compression=None) as out:
        for batch in chain([first_batch], batches):
            payload_sizes = pc.binary_length(batch["payload"]).to_numpy()
            for row_slice in tasks.slice_by_size(payload_sizes, _FETCH_BYTES):
                records = [_as_record(row) for row in batch[row_slice].to_pylist()]
                gzip_members = [serialize(record, captured_at) for record in records]
                lengths = np.array([len(member) for member in gzip_members])
                offsets = out.tell() + np.cumsum(lengths) - lengths
                out.write(b"".join(gzip_members))
                yield {
                    column: batch[column][row_slice]
                    for column in ("page_id", "url", "digest")
                } | {
                    "record_type": [record.record_type for record in records],
                    "file": [file_name] * len(records),
                    "offset": offsets,
                    "length": lengths,
                    "payload_bytes": payload_sizes[row_slice],
                }


def _as_record(row: dict) -> Record:
    record = Record(**row)
    return record if record.record_type == RESPONSE else replace(record, payload=b"")


def coalesce(
    locations: Iterable[RecordLocation], max_gap: int, max_bytes: int
) -> Iterator[list[RecordLocation]]:
    """Deduplicate and sort locations, then group nearby ones into reads of up to `max_bytes`."""
    group: list[RecordLocation] = []
    for location in sorted(set(locations)):
        if group and (
            location.file != group[0].file
            or location.offset - group[-1].end > max_gap
            or location.end - group[0].offset > max_bytes
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _fetch_records(
    file_system: FileSystem, root: str, locations: Iterable[RecordLocation]
) -> dict[RecordLocation, Record]:
    records = {}
    read_groups = coalesce(locations, _MAX_GAP_BYTES, _FETCH_BYTES)
    for file_name, file_groups in groupby(read_groups, key=lambda group: group[0].file):
        with file_system.open_input_file(f"{root}/{file_name}") as source:
            for group in file_groups:
                start = group[0].offset
                data = source.read_at(group[-1].end - start, start)
                for location in group:
                    records[location] = parse(
                        data[location.offset - start : location.end - start]
                    )
    return records


def _read_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    file_system, root = FileSystem.from_uri(folder)
    for batch in batches:
        for row_slice in tasks.slice_by_size(
            batch["payload_bytes"].to_numpy(), _FETCH_BYTES
        ):
            entries = batch[row_slice].to_pylist()
            locations = [
                RecordLocation(entry["file"], entry["offset"], entry["length"])
                for entry in entries
            ]
            payload_locations = [
                (
                    RecordLocation(**entry["source"])
                    if entry["record_type"] == REVISIT
                    else location
                )
                for entry, location in zip(entries, locations)
            ]
            records = _fetch_records(file_system, root, locations + payload_locations)
            yield {
                "page_id": [records[location].page_id for location in locations],
                "url": batch["url"][row_slice],
                "record_type": [
                    records[location].record_type for location in locations
                ],
                "refers_to": [records[location].refers_to for location in locations],
                "payload": [
                    records[location].payload for location in payload_locations
                ],
            }
