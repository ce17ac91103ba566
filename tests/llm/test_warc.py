"""Tests for writing, indexing and reading WARC archives."""

import gzip

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from crowdgauge.llm import queries, warc_records
from crowdgauge.llm.warc import Archive, RecordLocation, coalesce
from crowdgauge.registry import load_reference_sql
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.brute_force import sha256
from tests.llm.corpus import generate_text
from tests.tables import arrow_schema, table, write_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_DATE = "2024-03-01T00:00:00Z"
HUNDRED_BYTES = "é" * 50
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "https://a.example/5", HUNDRED_BYTES),
    (0, "https://a.example/ü x", HUNDRED_BYTES),
    (0, "https://a.example/ü x", HUNDRED_BYTES),
    (None, None, HUNDRED_BYTES),
    (6, "https://b.example/\r\nWARC-Type: revisit", "x" * 99),
    (7, "", "x" * 99),
    (8, None, None),
    (9, "https://c.example/", ""),
    (10, "https://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (11, "https://c.example/long", generate_text(1, 200_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl 1"
    conflicting_cols = {
        name: F.lit(1) for name in ("digest", "payload", "original", "offset")
    }
    Archive(spark, str(path)).write(
        table(spark, PAGES, PAGE_SCHEMA).withColumns(conflicting_cols), WARC_DATE
    )
    return path


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, no_broadcast, pages):
    write_table(tmp_path, "pages", pages, arrow_schema(PAGE_SCHEMA))
    query = queries.warc_round_trip
    assert_matches_sql(
        query(spark, str(tmp_path)), load_reference_sql(query), str(tmp_path)
    )


def test_each_index_entry_points_to_one_valid_warc_record(spark, folder):
    entries = Archive(spark, str(folder)).index().collect()
    assert len(entries) == len(PAGES)
    for entry in entries:
        gzip_member = (folder / "records" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ") for line in lines)
        assert (version, fields["WARC-Type"]) == ("WARC/1.1", entry.record_type)
        assert fields["WARC-Payload-Digest"] == f"sha256:{entry.digest}"
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert entry.record_type == "response" or HUNDRED_BYTES.encode() not in body


def test_filtered_read_resolves_revisit_to_response_payload(spark, folder):
    (folder / "records" / "left-by-a-lost-task.warc.gz").write_bytes(b"half a file")
    actual_df = Archive(spark, str(folder)).read(F.col("url") == "https://a.example/5")
    assert_rows(
        actual_df, [(5, "https://a.example/5", "revisit", 0, HUNDRED_BYTES.encode())]
    )


def test_read_parses_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(
        table(spark, [(1, "u", "first"), (2, "v", "second")], PAGE_SCHEMA).coalesce(1),
        WARC_DATE,
    )
    (path,) = (tmp_path / "records").iterdir()
    # Deliberately corrupt the last record.
    path.write_bytes(path.read_bytes()[:-12] + bytes(12))
    assert_rows(archive.read(F.col("page_id") == 1).select("payload"), [(b"first",)])
    with pytest.raises(PythonException, match="CorruptRecord"):
        archive.read().collect()


def test_write_fails_if_archive_exists(spark, folder):
    with pytest.raises(FileExistsError):
        Archive(spark, str(folder)).write(table(spark, [], PAGE_SCHEMA), WARC_DATE)


def test_parse_rejects_payload_digest_mismatch():
    record = warc_records.Record(1, "u", sha256("other"), None, b"payload")
    with pytest.raises(warc_records.CorruptRecord):
        warc_records.parse(warc_records.serialize(record, WARC_DATE))


def test_coalesce_merges_nearby_ranges_up_to_max_bytes():
    file_offsets = [
        ("b", 0),
        ("a", 40),
        ("a", 12),
        ("a", 0),
        ("a", 0),
        ("a", 50),
        ("a", 60),
        ("a", 70),
    ]
    batches = coalesce(
        (RecordLocation(*file_offset, 10) for file_offset in file_offsets),
        max_gap=2,
        max_bytes=30,
    )
    assert [[location.offset for location in batch] for batch in batches] == [
        [0, 12],
        [40, 50, 60],
        [70],
        [0],
    ]
