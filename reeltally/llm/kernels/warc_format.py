"""Framing of individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"
# Terminates both a header section and a record.
BLANK_LINE = CRLF + CRLF
# A gzip member ends with its uncompressed size, whose last byte is zero for sizes below 16 MB.
MEMBER_END = b"\0"

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_MAX_HEADER_BYTES = 1 << 20

Fields = dict[str, str]


class FramingError(ValueError):
    """Raised when a record's bytes do not match its declared framing."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``payload``, as used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def compress_record(record: bytes) -> bytes:
    """Compress ``record`` as its own gzip member for random access. The result always ends with ``MEMBER_END``."""
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    member = compressor.compress(record) + compressor.flush()
    return member if member.endswith(MEMBER_END) else member + compress_record(b"")


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[Fields, bytes, str | None]]:
    """Yield ``(fields, block, error)`` for each record of a file streamed as arbitrarily sized ``chunks``.

    Field names are lowercased. After a corrupt record, parsing resumes at the next WARC version line.
    """
    chunks, buffer, resyncing = iter(chunks), bytearray(), False

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (
            not (start_match := _RECORD_START.search(buffer))
            and len(buffer) < _MAX_HEADER_BYTES
            and read_more()
        ):
            pass
        at_eof = not start_match and len(buffer) < _MAX_HEADER_BYTES
        skip_bytes = (
            start_match.start()
            if start_match
            else len(buffer) if at_eof else len(buffer) - len(b"WARC/1.1\r")
        )
        if not resyncing and buffer[:skip_bytes].strip():
            resyncing = True
            yield {}, b"", "bytes outside any record"
        del buffer[:skip_bytes]
        if at_eof:
            return
        if not start_match:
            continue
        while (
            (header_end := buffer.find(BLANK_LINE)) < 0
            and len(buffer) < _MAX_HEADER_BYTES
            and read_more()
        ):
            pass
        fields = _parse_fields(buffer[: max(header_end, 0)])
        length = parse_integer(fields.get("content-length"))
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + (length or 0)
        while len(buffer) < block_end + len(BLANK_LINE) and read_more():
            pass
        resyncing = (
            length is None or length < 0 or not buffer.startswith(BLANK_LINE, block_end)
        )
        if resyncing:
            yield fields, b"", "record is cut off or has a wrong length"
            del buffer[:1]
        else:
            yield fields, bytes(buffer[block_start:block_end]), None
            del buffer[: block_end + len(BLANK_LINE)]


def parse_integer(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """``payload`` in chunked transfer coding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + BLANK_LINE
    )


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked ``body``, ignoring chunk extensions and trailer fields."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[start:end])
        position = end + len(CRLF)
    raise FramingError("broken chunked transfer coding")


def http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body without its transfer framing. Content codings such as gzip are not decoded."""
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise FramingError("HTTP header has no end")
    is_chunked = (
        _parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunks(body) if is_chunked else body


def _parse_fields(header: bytes) -> Fields:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
