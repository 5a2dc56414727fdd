"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_FIELD_LINE = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_CHUNK_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and end file offset."""

    fields: dict[str, str]
    block: bytes
    end: int


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the web archive convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record to bytes, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    if not compressed:
        return record
    compressor = zlib.compressobj(level=1, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def read_record_at(
    stream: BinaryIO, offset: int, with_block: bool = True
) -> WarcRecord | None:
    """Read the record at `offset`, or return None if no complete, well-formed one starts there."""
    stream.seek(offset)
    is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(offset)
    if not is_gzip:
        parsed = _parse_record(stream, with_block)
        return parsed and WarcRecord(*parsed, stream.tell())
    member = _GzipMemberReader(stream)
    decompressed = io.BufferedReader(member)
    try:
        parsed = _parse_record(decompressed, with_block)
        return (
            WarcRecord(*parsed, member.end())
            if parsed and not decompressed.read(1)
            else None
        )
    except (zlib.error, EOFError):
        return None


def _parse_record(
    stream: BinaryIO, with_block: bool
) -> tuple[dict[str, str], bytes] | None:
    if not _VERSION_LINE.fullmatch(stream.readline(16)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif field_match := _FIELD_LINE.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        else:
            return None
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,12}", length):
        return None
    block = stream.read(int(length)) if with_block else _skip_bytes(stream, int(length))
    return (fields, block) if stream.read(len(BLANK_LINE)) == BLANK_LINE else None


def _skip_bytes(stream: BinaryIO, num_bytes: int) -> bytes:
    """Skip bytes without buffering them, since a false-positive record can declare any length."""
    if stream.seekable():
        stream.seek(num_bytes, io.SEEK_CUR)
    else:
        while num_bytes and (chunk := stream.read(min(num_bytes, _CHUNK_BYTES))):
            num_bytes -= len(chunk)
    return b""


class _GzipMemberReader(io.RawIOBase):
    """A reader that decompresses the single gzip member at a stream's current position."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not content:
                raise EOFError("The file ends inside a gzip member")
        buffer[: len(content)] = content
        return len(content)

    def end(self) -> int:
        """Return the file offset just past the member. Only valid once it has been fully read."""
        return self._stream.tell() - len(self._inflater.unused_data)
