"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping

_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


class FormatError(ValueError):
    """Raised when WARC or HTTP framing is malformed."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response for an HTML payload, omitting the body if `payload` is None."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return header
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def http_payload(response: bytes) -> bytes:
    """Return the HTTP response body, decoding chunked transfer encoding if present."""
    header, body = [*_HTTP_HEAD_END.split(response, maxsplit=1), b""][:2]
    if "chunked" not in parse_fields(header).get("transfer-encoding", "").lower():
        return body
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, pos):
        start = chunk_header.end()
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        if start + size > len(body) or not (
            end := _CHUNK_END.match(body, start + size)
        ):
            break
        chunks.append(body[start : start + size])
        pos = end.end()
    raise FormatError("broken chunks")


def write_record(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record as one gzip member, or one per segment if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _member(headers, block)
        return
    yield _member({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin = headers["WARC-Record-ID"]
    for number, pos in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin}{number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if pos + segment_bytes >= len(block) else None
            ),
        }
        yield _member(continuation_headers, block[pos : pos + segment_bytes])


def _member(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compresslevel=1, mtime=0
    )


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record or segment in an optionally gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise FormatError("broken archive")
            headers = parse_fields(
                b"\n".join(iter(lambda: stream.readline().rstrip(), b""))
            )
            length = parse_non_negative_int(headers.get("content-length"))
            if (
                length is None
                or length >= 2**31
                or len(block := stream.read(length)) < length
            ):
                raise FormatError("broken archive")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise FormatError("broken archive") from error


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def parse_non_negative_int(value: str | None) -> int | None:
    """Parse a non-negative integer of up to 18 digits (so it fits in 64 bits), or return None."""
    return int(value) if value and re.fullmatch(r"[0-9]{1,18}", value) else None
