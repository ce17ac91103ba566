"""Serialize and parse WARC 1.1 records, each a separate gzip member to allow random access."""

import hashlib
import string
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


class CorruptRecord(ValueError):
    """Raised when a record cannot be parsed or its payload does not match its digest."""


@dataclass(frozen=True)
class Record:
    """A page capture. A revisit has no payload and references that of page `refers_to`."""

    page_id: int | None
    url: str | None
    digest: str
    refers_to: int | None
    payload: bytes

    @property
    def record_type(self) -> str:
        return RESPONSE if self.refers_to is None else REVISIT


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def serialize(record: Record, captured_at: str) -> bytes:
    """Serialize a record to a gzip member, percent-encoding invalid URI characters."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    block += record.payload
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{record.digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse(gzip_member: bytes) -> Record:
    """Parse a compressed record, verifying the payload digest if it is a response."""
    try:
        header, _, body = zlib.decompress(gzip_member, _GZIP_FORMAT).partition(
            _BLANK_LINE
        )
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        record = Record(page_id, fields["WARC-Target-URI"], digest, refers_to, payload)
    except (KeyError, ValueError, zlib.error) as error:
        raise CorruptRecord(f"not a WARC record: {error}") from error
    if record.record_type == RESPONSE and hashlib.sha256(payload).hexdigest() != digest:
        raise CorruptRecord(f"the payload of page {page_id} does not match its digest")
    return record
