"""Read and write individual WARC records (ISO 28500), uncompressed or one per gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
PAGE_ID_HEADER = "Stipple-Page-ID"

_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def build_page_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if the page duplicates ``original_id``."""
    digest = payload_digest(payload)
    is_revisit = original_id is not None
    block = (
        _HTTP_HEAD % len(payload)
        + _HEADER_TERMINATOR
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse WARC headers at the current position, keyed by lowercase name; None if invalid."""
    if stream.readline(16) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            field, value = line.split(":", 1)
            headers[name := field.lower()] = value.strip()
        else:
            return None
    length = headers.get("content-length", "")
    return (
        headers if length.isascii() and length.isdigit() and len(length) < 19 else None
    )


def plain_record_end(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the end offset of the record at ``offset``, or None if it is invalid or truncated."""
    file.seek(offset)
    if (headers := _read_headers(file)) is None:
        return None
    end = file.tell() + int(headers["content-length"]) + len(_HEADER_TERMINATOR)
    if end > file_size:
        return None
    file.seek(end - len(_HEADER_TERMINATOR))
    return end if file.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR else None


def gzip_member_end(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the end offset of the gzip member at ``offset``.

    Returns None if the member is truncated, corrupt or contains non-WARC data.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        if file.tell() >= file_size:
            return None
        try:
            prefix = (prefix + decompressor.decompress(file.read(8192)))[
                : len(PLAIN_MAGIC)
            ]
        except zlib.error:
            return None
        if not PLAIN_MAGIC.startswith(prefix):
            return None
    return file.tell() - len(decompressor.unused_data)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's WARC headers and payload until EOF, stripping any HTTP headers."""
    while stream.peek(1):
        if (headers := _read_headers(stream)) is None:
            raise ValueError("a gzip member holds something else after its records")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError("a record does not have the length that it declares")
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        yield headers, block.partition(_HEADER_TERMINATOR)[2] if is_http else block
