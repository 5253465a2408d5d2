"""Serialize and parse WARC records (ISO 28500), and recover them from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from io import BytesIO
from itertools import chain, takewhile
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST = re.compile(r"(md5|sha-?(?:1|256|512)):([0-9a-z]+)=*")

_CORRUPT = "corrupt gzip member"
_TRUNCATED = "truncated gzip member"

_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 4 << 20
_READ_CHUNK_BYTES = 16 << 10


@dataclass(frozen=True)
class Record:
    """A valid record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it holds an HTTP message."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_RECORD_END)[2]
        return self.block


@dataclass(frozen=True)
class Gap:
    """A byte range that contains no valid record, and the first check that failed."""

    start: int
    end: int
    reason: str


class _CorruptDataError(Exception):
    pass


def serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record with the given fields, adding the block digest and content length."""
    computed_fields = {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in (fields | computed_fields).items()],
    ]
    return "\r\n".join(lines).encode() + _RECORD_END + block + _RECORD_END


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def sha1_digest_to_hex(digest_field: str) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest field to hex. Return None for any other value."""
    algorithm, digest = _parse_digest(digest_field)
    return digest.hex() if algorithm == "sha1" else None


def recover_records(
    stream: BinaryIO, size: int, max_record_bytes: int, may_inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the file's valid records and the gaps between them, which together cover every byte.

    After a failed check, reading resumes at the next valid gzip member or version line.
    Records and gaps within the same gzip member all report that member's offsets.
    Such a member may be any size. If it is truncated, only the data from its last record onward
    is lost. If it is corrupt, records that decompress and match their block digest are kept.
    """
    source = _BufferedSource(stream, size)
    offset = 0
    gap = None
    while offset < size:
        try:
            if may_inflate and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_member(source, offset, max_record_bytes)
            else:
                entries = [_read_record(source, offset, max_record_bytes)]
        except _CorruptDataError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = source.next_resume_point(offset + 1)
            continue
        if gap:
            yield replace(gap, end=offset)
        for entry in entries:
            yield entry
        offset, gap = entry.end, None
    if gap:
        yield gap


class _BufferedSource:
    """Random-access reader with a single buffer, so memory use is independent of file size."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self.size = stream, size
        self._start, self._buffer = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._stream.seek(offset)
            n_buffered = min(max(n_bytes, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._stream.read(n_buffered)
        return self._buffer[offset - self._start : end - self._start]

    def next_resume_point(self, offset: int) -> int:
        for start in range(offset, self.size, _READ_CHUNK_BYTES):
            if match := _RESYNC_PATTERN.search(
                self.read(start, _READ_CHUNK_BYTES + 16)
            ):
                return start + match.start()
        return self.size


class _Inflation:
    """Decompression state of a gzip member: input offset ``at`` and ``n_bytes`` of output."""

    def __init__(
        self,
        source: _BufferedSource,
        offset: int,
        end: int,
        n_bytes: int = 0,
        decompressor=None,
    ):
        self._source = source
        self._end = end
        self.at = offset
        self.n_bytes = n_bytes
        self._inflater = decompressor or zlib.decompressobj(wbits=31)

    def copy(self) -> "_Inflation":
        return _Inflation(
            self._source, self.at, self._end, self.n_bytes, self._inflater.copy()
        )

    def parts_until(self, n_bytes: int) -> Iterator[bytes]:
        while self.n_bytes < n_bytes:
            compressed = self._source.read(
                self.at, min(_READ_CHUNK_BYTES, self._end - self.at)
            )
            chunk = self._inflater.decompress(compressed, n_bytes - self.n_bytes)
            if not compressed and not chunk:
                raise EOFError("The archive changed while it was read")
            self.at += len(compressed) - len(self._inflater.unconsumed_tail)
            self.n_bytes += len(chunk)
            yield chunk

    def skip_to(self, n_bytes: int) -> "_Inflation":
        deque(self.parts_until(n_bytes), maxlen=0)
        return self


class _DecompressedStream:
    """Seekable view of a gzip member. Backward seeks resume at a recent checkpoint or the start."""

    def __init__(self, source: _BufferedSource, start: int, end: int):
        self._first = _Inflation(source, start, end)
        self._recent = deque(maxlen=8)
        self._at = 0

    def seek(self, offset: int) -> None:
        self._at = offset

    def read(self, n_bytes: int) -> bytes:
        checkpoints = (state for state in self._recent if state.n_bytes <= self._at)
        nearest = max(checkpoints, key=lambda state: state.n_bytes, default=self._first)
        cursor = nearest.copy().skip_to(self._at)
        self._recent.extend([cursor.copy(), cursor])
        self._at += n_bytes
        return b"".join(cursor.parts_until(self._at))


@dataclass(frozen=True)
class _GzipMember:
    """A gzip member whose byte range decompresses to ``size`` bytes of ``content``."""

    start: int
    end: int
    size: int
    content: BytesIO | _DecompressedStream
    damage: str | None

    def items(self, max_bytes: int) -> Iterator[Record | Gap]:
        """Yield entries with offsets into ``content``. Corrupt members require block digests."""
        for entry in recover_records(
            self.content, self.size, max_bytes, may_inflate=False
        ):
            needs_digest = self.damage == _CORRUPT and isinstance(entry, Record)
            if (
                needs_digest
                and not _parse_digest(entry.fields.get("warc-block-digest", ""))[0]
            ):
                yield Gap(entry.start, entry.end, _CORRUPT)
            else:
                yield entry


def _scan_member(
    source: _BufferedSource, start: int, bytewise_from: int
) -> _GzipMember:
    """Decompress a member as far as possible, keeping it in memory only if it fits one buffer."""
    decompressor = zlib.decompressobj(wbits=31)
    buffer = BytesIO()
    offset = start
    size = 0
    damage = None
    while not decompressor.eof:
        compressed = source.read(
            offset, _READ_CHUNK_BYTES if offset < bytewise_from else 1
        )
        if not compressed:
            damage = _TRUNCATED
            break
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            # A failed call returns no output, so retry that chunk byte by byte.
            if offset < bytewise_from:
                return _scan_member(source, start, offset)
            damage = _CORRUPT
            break
        offset = offset + len(compressed) - len(decompressor.unused_data)
        size = size + len(chunk)
        if size <= _BUFFER_BYTES:
            buffer.write(chunk)
    content = (
        buffer if size <= _BUFFER_BYTES else _DecompressedStream(source, start, offset)
    )
    return _GzipMember(start, offset, size, content, damage)


def _read_member(
    source: _BufferedSource, start: int, max_bytes: int
) -> Iterator[Record | Gap]:
    member = _scan_member(source, start, source.size)
    if member.damage:
        return _recover_corrupt_member(source, member, max_bytes)
    entries = member.items(max_bytes)
    first = next(entries, Gap(0, 0, "no version line"))
    if first == Gap(0, member.size, "no version line"):
        raise _CorruptDataError(first.reason)
    if first == Gap(0, member.size, "oversized record"):
        raise _CorruptDataError("oversized gzip member")
    return (
        replace(entry, start=start, end=member.end) for entry in chain([first], entries)
    )


def _recover_corrupt_member(
    source: _BufferedSource, member: _GzipMember, max_bytes: int
) -> Iterator[Record | Gap]:
    """Return a damaged member's entries through its last valid record, then a gap for the rest."""
    n_bytes = 0
    for entry in member.items(max_bytes):
        # Attribute corruption to a member's only record, and truncation to its last record.
        is_suspect = entry.end == member.size and (
            entry.start == 0 or member.damage == _TRUNCATED
        )
        if isinstance(entry, Record) and not is_suspect:
            n_bytes = entry.end
    if not n_bytes:
        raise _CorruptDataError(member.damage)
    # Stop one output byte early so the decompressor cannot read into the next member.
    end = _Inflation(source, member.start, member.end).skip_to(n_bytes - 1).at
    recovered = takewhile(lambda entry: entry.end <= n_bytes, member.items(max_bytes))
    trailing_gap = Gap(end, source.next_resume_point(end), member.damage)
    return chain(
        (replace(entry, start=member.start, end=end) for entry in recovered),
        [trailing_gap],
    )


def _read_record(source: _BufferedSource, start: int, max_bytes: int) -> Record:
    prefix = source.read(start, 2048)
    version = _VERSION_LINE.match(prefix)
    if not version:
        raise _CorruptDataError("no version line")
    if _RECORD_END not in prefix:
        prefix = source.read(start, _MAX_HEADER_BYTES)
    if (header_size := prefix.find(_RECORD_END)) < 0:
        raise _CorruptDataError("unfinished header")
    fields = _parse_fields(prefix[version.end() : header_size].decode(errors="replace"))

    block_start = start + header_size + len(_RECORD_END)
    length = int(fields["content-length"])
    if source.read(block_start + length, len(_RECORD_END)) != _RECORD_END:
        raise _CorruptDataError("wrong content length")
    if length > max_bytes:
        raise _CorruptDataError("oversized record")
    block = source.read(block_start, length)
    algorithm, expected_digest = _parse_digest(fields.get("warc-block-digest", ""))
    if (
        algorithm
        and expected_digest
        != hashlib.new(algorithm, block, usedforsecurity=False).digest()
    ):
        raise _CorruptDataError("wrong block digest")
    return Record(start, block_start + length + len(_RECORD_END), fields, block)


def _parse_digest(digest_field: str) -> tuple[str | None, bytes]:
    """Parse a Base32 or Base16 digest field into (algorithm, digest), or (None, b"") if invalid."""
    if match := _DIGEST.fullmatch(digest_field.lower()):
        algorithm = match[1].replace("-", "")
        digits = match[2].upper()
        size = hashlib.new(algorithm, usedforsecurity=False).digest_size
        decode = base64.b16decode if len(digits) == 2 * size else base64.b32decode
        with suppress(ValueError):
            if len(digest := decode(digits + "=" * (-len(digits) % 8))) == size:
                return algorithm, digest
    return None, b""


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n"):
        match = _FIELD.fullmatch(line)
        # A mandatory field appears twice when a truncated record runs into the next one.
        if (
            not match
            or (name := match[1].lower()) in fields
            and name in _MANDATORY_FIELDS
        ):
            raise _CorruptDataError("malformed header")
        fields[name] = match[2].strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys():
        raise _CorruptDataError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("wrong content length")
    return fields
