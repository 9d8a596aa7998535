"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNK_BYTES = 8192
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)

Fields = Mapping[str, object]


def build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    """Yield the serialized WARC records for a page.

    If ``original_id`` is set, yield one revisit record referring to that page. Otherwise, yield
    a chunked HTTP response, split into segments of at most ``segment_bytes`` bytes.
    """
    digest = hashlib.sha256(payload).hexdigest()
    record_id = _record_id(page_id, digest)
    uri = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    first_fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is not None:
        fields = {
            **first_fields,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
        yield _serialize_record(
            "revisit",
            fields,
            _RESPONSE_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload),
        )
        return

    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, _CHUNK_BYTES), b""]
    )
    message = b"".join([_RESPONSE_HEAD, b"Transfer-Encoding: chunked\r\n\r\n", *chunks])
    head, *rest = _split_bytes(message, segment_bytes)
    yield _serialize_record(
        "response", {**first_fields, "WARC-Segment-Number": 1 if rest else None}, head
    )
    for segment_number, block in enumerate(rest, 2):
        fields = {
            "WARC-Record-ID": _record_id(page_id, digest, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if segment_number > len(rest) else None
            ),
        }
        yield _serialize_record("continuation", fields, block)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block.

    Raises ``ValueError`` on reaching corrupt or truncated data, after yielding the preceding records.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("A record does not start with its version.")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip(" \t")
            length = int(fields["content-length"])
            if len(block := stream.read(length)) != length:
                raise ValueError("The archive ends within a record.")
            yield fields, block
    except (EOFError, KeyError, MemoryError, OSError, OverflowError, zlib.error) as exc:
        raise ValueError("The archive is damaged.") from exc


def parse_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked transfer encoding removed, or None if the framing is malformed."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not _CHUNKED.search(headers):
        return body if separator else None
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return None


def _serialize_record(record_type: str, fields: Fields, block: bytes) -> bytes:
    fields = {"WARC-Type": record_type, **fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    """Derive a deterministic record ID from the content so that task retries write identical bytes."""
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{segment}')}>"
    )


def _split_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]
