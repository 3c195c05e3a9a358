"""Serialise WARC records (ISO 28500) and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, takewhile
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_ANY_START = re.compile(b"|".join(map(re.escape, (_GZIP_START, *_VERSION_LINES))))
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_GZIP_FORMAT = 31
_GZIP_LEVEL = 3
_CHUNK_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24

# Gzip members above this decompressed size are decompressed twice instead of buffered during checksum verification.
HELD_MEMBER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. The header is empty for non-HTTP blocks."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header, payload


@dataclass(frozen=True)
class Extent:
    """A byte range containing either a valid ``record`` or a gap, with the gap's first error code in ``damage``."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise a record with its block digest and length, as a separate gzip member if ``compress`` is set."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    record = b"".join([_VERSION_LINES[-1], header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT) if compress else record


def recover_records(
    file: BinaryIO, largest: int, start: int = 0, stop: int | None = None
) -> Iterator[Extent]:
    """Yield the records that begin in ``[start, stop)`` and the gaps between them, in file order.

    After a validation failure, scanning resumes from the next byte, looking for a gzip header or version line, so an
    incorrect length cannot cause later records to be skipped. ``largest`` is the maximum block size in bytes.

    Records in the same gzip member share its extent, and scanning continues inside the member. If some of them are
    corrupt, or the member is truncated at EOF, the valid records are followed by a gap with the same extent.
    """
    size = file.seek(0, io.SEEK_END)
    stop = size if stop is None else min(stop, size)
    offset, gap = start, None
    while offset < stop:
        extents = _read_next(file, offset, size, largest)
        try:
            first_extent = next(extents)
        except CorruptRecordError as error:
            gap = gap or (offset, str(error))
            offset = _next_start(file, offset + 1, stop)
            continue
        if gap:
            yield Extent(gap[0], offset - gap[0], damage=gap[1])
        yield from chain([first_extent], extents)
        offset, gap = offset + first_extent.length, None
    if gap:
        yield Extent(gap[0], stop - gap[0], damage=gap[1])
    elif stop < offset < size:
        # Only this reader knows where its last record ends, so it must report any corruption directly after it.
        trailing_extents = recover_records(
            file, largest, offset, offset + (stop - offset) % (stop - start)
        )
        yield from takewhile(lambda extent: extent.damage, trailing_extents)


def _next_start(file: BinaryIO, offset: int, stop: int) -> int:
    for position in range(offset, stop, _CHUNK_BYTES):
        file.seek(position)
        if match := _ANY_START.search(file.read(_CHUNK_BYTES + len(_VERSION_LINES[0]))):
            return position + match.start()
    return stop


def _read_next(
    file: BinaryIO, offset: int, size: int, largest: int
) -> Iterator[Extent]:
    """Read the record or gzip member at ``offset``. Raise ``CorruptRecordError`` if no record is valid."""
    file.seek(offset)
    if file.read(len(_GZIP_START)) != _GZIP_START:
        file.seek(offset)
        record = _read_record(file, size, largest)
        yield Extent(offset, file.tell() - offset, record)
        return

    content, content_size, end = _open_member(file, offset)
    position = 0
    error_code = None if end else "truncated"
    has_valid_record = False
    while position < content_size:
        content.seek(position)
        try:
            record = _read_record(content, content_size, largest)
        except CorruptRecordError as error:
            position, error_code = _next_start(
                content, position + 1, content_size
            ), error_code or str(error)
            continue
        position = content.tell()
        # A single-record member is all-or-nothing, so keep a record from a truncated member only if another follows.
        if end or content.read(len(_VERSION_LINES[0])) in _VERSION_LINES:
            end = end or _next_member(file, offset, size)
            has_valid_record = True
            yield Extent(offset, end - offset, record)
    if not has_valid_record:
        raise CorruptRecordError(error_code or "no_version_line")
    if error_code:
        yield Extent(offset, end - offset, damage=error_code)


def _open_member(file: BinaryIO, offset: int) -> tuple[BinaryIO, int, int | None]:
    """Return a gzip member's decompressed stream, decompressed size and end offset (``None`` if truncated)."""
    reader = _GzipMemberReader(file, offset)
    buffer = io.BytesIO()
    size = 0
    while (chunk := reader.unpack_more()) is not None:
        size += len(chunk)
        if size <= HELD_MEMBER_BYTES:
            buffer.write(chunk)
    return (
        buffer if size <= HELD_MEMBER_BYTES else _GzipMemberReader(file, offset),
        size,
        reader.end,
    )


def _next_member(file: BinaryIO, offset: int, size: int) -> int:
    """Find the next gzip member's offset, since later members can decompress as if part of a truncated one."""
    while (offset := _next_start(file, offset + 1, size)) < size:
        with suppress(CorruptRecordError):
            if (
                _GzipMemberReader(file, offset).read(len(_VERSION_LINES[0]))
                in _VERSION_LINES
            ):
                break
    return offset


class _GzipMemberReader(io.IOBase):
    """Streaming reader for a gzip member of any size. A seek discards earlier bytes, so no later seek may precede it."""

    def __init__(self, file: BinaryIO, offset: int):
        self.end = None
        self._file = file
        self._offset = offset
        self._unpacker = zlib.decompressobj(_GZIP_FORMAT)
        self._held = bytearray()
        self._first = 0
        self._position = 0

    def unpack_more(self) -> bytes | None:
        self._file.seek(self._offset)
        if self.end or not (compressed := self._file.read(_CHUNK_BYTES)):
            return None
        try:
            chunk = self._unpacker.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("bad_gzip") from error
        self._offset += len(compressed) - len(self._unpacker.unused_data)
        self.end = self._offset if self._unpacker.eof else None
        return chunk

    def read(self, count: int) -> bytes:
        start = self._position - self._first
        while (
            len(self._held) < start + count
            and (chunk := self.unpack_more()) is not None
        ):
            self._held += chunk
        content = bytes(self._held[start : start + count])
        self._position += len(content)
        return content

    def peek(self, count: int) -> bytes:
        """Read ahead without advancing, so the inherited ``readline`` can read more than one byte at a time."""
        content = self.read(max(count, _CHUNK_BYTES))
        self._position -= len(content)
        return content

    def seek(self, position: int) -> int:
        del self._held[: position - self._first]
        self._first = self._position = position
        return position

    def tell(self) -> int:
        return self._position


def _read_record(file: BinaryIO, size: int, largest: int) -> Record:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no_version_line")
    fields = _read_fields(file)
    length = int(fields["content-length"])
    if length + len(_BLANK_LINE) > size - file.tell():
        raise CorruptRecordError("truncated")
    if length > largest:
        raise CorruptRecordError("too_large")
    record = Record(fields, file.read(length))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong_length")
    if "warc-block-digest" in fields:
        _check_digest(record.block, fields["warc-block-digest"])
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(record.http_parts()[1], fields["warc-payload-digest"])
    return record


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse the header fields of a record.

    A truncated header runs into the next record, which is detected by a version line or a repeated mandatory field.
    """
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\r\n"):
            raise CorruptRecordError("bad_header")
        if name and line[0] in b" \t":
            fields[name] += " " + line.decode(errors="replace").strip()
            continue
        name, colon, value = line.decode(errors="replace").partition(":")
        name = name.lower()
        if (
            not colon
            or name in _MANDATORY_FIELDS
            and (name in fields or line.endswith(_VERSION_LINES))
        ):
            raise CorruptRecordError("bad_header")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _check_digest(content: bytes, digest_field: str) -> None:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in _DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("wrong_digest")
