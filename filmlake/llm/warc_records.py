"""Build and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

# The version line and the standard profile URI for identical-payload revisits.
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: filmlake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a ``response`` record, or a ``revisit`` with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    digest = _compute_digest(page["payload"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header_block("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return _build_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page["refers_to"], digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(
            page["refers_to"], page["refers_to_url"]
        ),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, block)


def members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(1 << 14):
        offset, chunks = stream.tell() - len(buffer), []
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(1 << 14)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            buffer = decompressor.unused_data
        yield offset, b"".join(chunks)


def parse_page(record: bytes) -> dict | None:
    """Parse a response or revisit record and verify its digests. Return None for other types."""
    headers, body = _parse_header_block(record)
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    block = body[: int(headers["content-length"])]
    http_headers, payload = _parse_header_block(block)
    is_response = headers["warc-type"] == "response"
    if _compute_digest(block) != headers["warc-block-digest"] or (
        is_response and _compute_digest(payload) != headers["warc-payload-digest"]
    ):
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its digests"
        )
    return {
        "page_id": int(headers["warc-page-id"]),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": b32decode(
            headers["warc-payload-digest"].removeprefix("sha1:")
        ).hex(),
        "payload": payload if is_response else None,
    }


def _compute_digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _encode_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL as visible ASCII to prevent header injection."""
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def _format_header_block(start_line: str, fields: Mapping) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header_block(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header_block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_header_block(WARC_VERSION, headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )
