"""Serialization and fault-tolerant parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Limits task memory in case of a corrupt length or a decompression bomb. Larger records are reported as gaps.
MAX_RECORD_BYTES = 256 * 2**20

_MAX_HEADER_BYTES = 16 * 2**20
_READ_BYTES = 2**13
_GZIP_WINDOW = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}


class Record(NamedTuple):
    """A validated record with lowercase field names. Offsets refer to the enclosing gzip member, if any."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """An unrecoverable byte range and its first validation error."""

    start: int
    end: int
    damage: str


class _RecordValidationError(Exception):
    pass


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, 4, _GZIP_WINDOW)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting fields whose value is None."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def recover_records(
    file: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES, decompressed: bool = False
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of an uncompressed or gzipped archive. Together they cover the whole file.

    After a validation error, the parser resynchronizes by trying each later gzip header or WARC version line.
    """
    size, offset, gap = file.size(), 0, None
    while offset < size:
        try:
            is_gzip_member = (
                not decompressed
                and file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
            )
            entries, end = (_read_member if is_gzip_member else _read_record)(
                file, offset, max_bytes
            )
        except _RecordValidationError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_record_start(file, offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _find_next_record_start(file: pa.NativeFile, start: int) -> int:
    for offset in range(start, file.size(), _READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            file.read_at(_READ_BYTES + len(b"WARC/1.1\r\n"), offset)
        ):
            return offset + match.start()
    return file.size()


def _read_member(
    file: pa.NativeFile, start: int, max_bytes: int
) -> tuple[list[Record | Gap], int]:
    """Return a gzip member's entries and end offset. Decompressing it fully verifies its checksum and length."""
    decompressor, content, offset = zlib.decompressobj(_GZIP_WINDOW), bytearray(), start
    while not decompressor.eof:
        if not (chunk := file.read_at(_READ_BYTES, offset)):
            raise _RecordValidationError("gzip member is cut short")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _RecordValidationError("gzip member is corrupt") from error
        if len(content) > max_bytes:
            raise _RecordValidationError("gzip member is too large")
        offset += len(chunk)
    end = offset - len(decompressor.unused_data)
    return [
        item._replace(start=start, end=end)
        for item in recover_records(pa.BufferReader(content), max_bytes, True)
    ], end


def _read_record(
    file: pa.NativeFile, start: int, max_bytes: int
) -> tuple[list[Record], int]:
    header = _read_header(file, start)
    fields = {}
    for line in re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))[1:]:
        name, colon, value = line.partition(":")
        if not colon or (name.lower() in _MANDATORY_FIELDS and name.lower() in fields):
            raise _RecordValidationError("header is malformed")
        fields[name.lower()] = value.replace("\r\n", "").strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _RecordValidationError("header lacks a mandatory field")

    length = int(fields["content-length"])
    block_start = start + len(header) + len(_BLANK_LINE)
    end = block_start + length + len(_BLANK_LINE)
    if (
        end > file.size()
        or file.read_at(len(_BLANK_LINE), block_start + length) != _BLANK_LINE
    ):
        raise _RecordValidationError("block does not end where its length says")
    if length > max_bytes:
        raise _RecordValidationError("record is too large")
    block = file.read_at(length, block_start)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _RecordValidationError("block does not fit its digest")
    return [Record(start, end, fields, block)], end


def _read_header(file: pa.NativeFile, start: int) -> bytes:
    size = _READ_BYTES
    while size <= _MAX_HEADER_BYTES:
        header, terminator, _ = file.read_at(size, start).partition(_BLANK_LINE)
        if not _VERSION_LINE.match(header):
            raise _RecordValidationError("version line is missing")
        if terminator:
            return header
        size *= 2
    raise _RecordValidationError("header does not end")


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Verify a block against a hex or base32 digest. Return True if the digest is missing or its algorithm unknown."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
