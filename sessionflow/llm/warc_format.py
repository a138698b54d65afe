"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"

_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the convention in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding spaces and control characters."""
    return _UNSAFE_IN_FIELD.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting None-valued fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in all_fields.items()
        if value is not None
    ]
    return CRLF.join([b"WARC/1.1", *lines, b"", block, CRLF])


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record of a plain or gzipped file, lower-casing field names."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise FormatError("no record begins here")
    except (EOFError, OSError, OverflowError, zlib.error) as error:
        raise FormatError(str(error)) from error


def _parse_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(block := stream.read(int(length))) < int(length):
        raise FormatError("the block is cut short or has no length")
    return fields, block


def http_head(*fields: bytes) -> bytes:
    return CRLF.join(
        [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", *fields, CRLF]
    )


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if the payload exceeds `chunk_bytes`."""
    if len(payload) <= chunk_bytes:
        return http_head(b"Content-Length: %d" % len(payload)) + payload
    chunks = [*split(payload, chunk_bytes), b""]
    framed = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return http_head(b"Transfer-Encoding: chunked") + b"".join(framed)


def response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response, without chunk sizes, chunk extensions or trailers."""
    header_end = _END_OF_HEAD.search(message)
    if not header_end or not message.startswith(b"HTTP/"):
        raise FormatError("not an HTTP response")
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while chunk_header := _CHUNK_SIZE.match(message, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = chunk_header.end() + size + len(CRLF)
        if message[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(message[chunk_header.end() : offset - len(CRLF)])
    raise FormatError("broken chunk framing")


def split(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]
