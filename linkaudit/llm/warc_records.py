"""Serialize and parse WARC 1.1 records (ISO 28500) as independently readable gzip members."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_NO_URL = "about:blank"


class Capture(NamedTuple):
    """The fields that identify a record: page ID as a string, URL and payload SHA-256 digest."""

    page_id: str | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"

    @property
    def target_uri(self) -> str:
        """The URL with spaces, control characters and non-ASCII characters percent-encoded."""
        return quote(self.url or _NO_URL, safe=string.punctuation)

    @property
    def page_field(self) -> str | None:
        return None if self.page_id is None else quote(self.page_id)


class Record(NamedTuple):
    """A parsed record. For revisits, `payload` is empty and `refers_to` is the original page ID."""

    capture: Capture
    record_type: str
    refers_to: str | None
    payload: bytes


def info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: linkaudit\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_field,
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload) + _BLANK_LINE
    if not original:
        return _compress_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_field,
    }
    return _compress_record(headers | revisit_headers, http_head)


def parse_record(gzip_member: bytes) -> Record:
    """Parse a record written by `page_record`, raising if gzip or digest checks find corruption."""
    raw_headers, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if (
        headers["WARC-Type"] == "response"
        and hashlib.sha256(payload).hexdigest() != digest
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        unquote(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    capture = Capture(page_id, headers["WARC-Target-URI"], digest)
    return Record(capture, headers["WARC-Type"], refers_to, payload)


def _compress_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(_BLANK_LINE.join([raw_headers, block, b""]), wbits=_GZIP_WBITS)
