"""Serialize and parse individual WARC (ISO 28500) records, uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Magic bytes of an uncompressed record and a gzip member, followed by the record terminator.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_BYTES = 8192


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit if ``original_page_id`` is set. URL whitespace is percent-encoded."""
    digest = sha1_base32(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += payload if original_page_id is None else b""
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": (
            None if original_page_id is None else _record_id(original_page_id, digest)
        ),
        "WARC-Profile": None if original_page_id is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1" + header.encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def skip_record(stream: BinaryIO, file_size: int, gzipped: bool) -> None:
    """Advance the stream past the record or gzip member at its current position."""
    if gzipped:
        for _ in _inflate(stream):
            pass
    else:
        _parse_record_frame(stream, file_size)


def read_records(
    stream: BinaryIO, file_size: int, gzipped: bool
) -> list[tuple[dict[str, str], bytes]]:
    """Read the next record, or all records in the next gzip member, as ``(fields, payload)`` with lowercase keys."""
    if gzipped:
        member = b"".join(_inflate(stream))
        member_stream, records = io.BytesIO(member), []
        while member_stream.tell() < len(member):
            records += read_records(member_stream, len(member), False)
        return records
    fields, block_start, length = _parse_record_frame(stream, file_size)
    stream.seek(block_start)
    block = stream.read(length + len(BLANK_LINE))[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return [(fields, block.partition(BLANK_LINE)[2] if is_http else block)]


def _parse_record_frame(
    stream: BinaryIO, file_size: int
) -> tuple[dict[str, str], int, int]:
    """Parse an uncompressed record, seeking past its block. Return the header fields, block offset and block length."""
    if stream.readline(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := re.fullmatch(rb"([!-9;-~]+):(.*)\r\n", line):
            fields[name := match[1].decode().lower()] = (
                match[2].strip().decode(errors="replace")
            )
        else:
            raise InvalidRecordError("malformed field")
    block_start = stream.tell()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or block_start + int(length) > file_size:
        raise InvalidRecordError("no valid length")
    stream.seek(block_start + int(length))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("no blank line after the block")
    return fields, block_start, int(length)


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise InvalidRecordError("gzip member is cut off")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError("not a gzip member") from error
    stream.seek(stream.tell() - len(decompressor.unused_data))
