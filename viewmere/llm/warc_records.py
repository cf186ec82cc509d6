"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MEMBER_PATTERN = re.compile(_GZIP_MAGIC)
_RECORD_OR_MEMBER_PATTERN = re.compile(
    _VERSION_LINE_PATTERN.pattern + b"|" + _GZIP_MAGIC
)
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record. ``offset`` is the file position of the record or its enclosing gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range in which no valid record starts. ``problem`` is the validation error at its start."""

    offset: int
    length: int
    problem: str


class _CorruptDataError(Exception):
    """A validation failure. For a truncated gzip member, ``beginning`` holds the bytes decompressed before EOF."""

    def __init__(self, problem: str, partial_content: bytes = b""):
        super().__init__(problem)
        self.beginning = partial_content


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into one gzip member with no timestamp, so task retries write identical bytes."""
    return zlib.compress(content, 1, _GZIP_WBITS)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _check_digest(digest_header: str, content: bytes, part: str) -> None:
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise _CorruptDataError(f"wrong {part} digest")


def _read_record(data: bytes, offset: int) -> Record:
    if not (version := _VERSION_LINE_PATTERN.match(data, offset)):
        raise _CorruptDataError("no version line")
    fields, position = {}, version.end()
    while field := _FIELD_PATTERN.match(data, position):
        name = field[1].decode().lower()
        # A header truncated mid-line merges with the next record's header, producing duplicate fields.
        if name in fields and name in _MANDATORY_FIELDS:
            raise _CorruptDataError("broken header")
        fields[name], position = (
            b" ".join(field[2].split()).decode(errors="replace"),
            field.end(),
        )
    length = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    if not (
        length
        and data.startswith(b"\r\n", position)
        and _MANDATORY_FIELDS <= fields.keys()
    ):
        raise _CorruptDataError("broken header")

    end = position + 2 + int(length[0])
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptDataError("wrong length")
    block = data[position + 2 : end]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields.get("warc-block-digest", ""), block, "block")
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields.get("warc-payload-digest", ""), payload, "payload")
    return Record(offset, end + len(_BLANK_LINE) - offset, fields, payload)


def _inflate(data: bytes, offset: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verify its checksum, and return its content and compressed length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = offset
    while not decompressor.eof:
        if not (chunk := data[position : position + _INFLATE_CHUNK_BYTES]):
            raise _CorruptDataError("cut-off gzip member", bytes(content))
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptDataError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptDataError("oversized gzip member")
        position += len(chunk)
    return bytes(content), position - len(decompressor.unused_data) - offset


def recover_records(
    data: bytes, max_member_bytes: int, inside_member: bool = False
) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped archive, and a gap for each corrupt byte range.

    After a validation failure, parsing resumes at the next gzip member or version line that passes all checks. Records
    and gaps inside a member are reported with that member's offset and length. A truncated member is reported as a
    gap, but its complete records are still yielded, validated as in an uncompressed file and with a length of 0.
    """
    resync_pattern = (
        _VERSION_LINE_PATTERN if inside_member else _RECORD_OR_MEMBER_PATTERN
    )
    offset, gap = 0, None
    while offset < len(data):
        try:
            if not inside_member and data.startswith(_GZIP_MAGIC, offset):
                content, length = _inflate(data, offset, max_member_bytes)
                entries = recover_records(content, max_member_bytes, inside_member=True)
            else:
                entries = [_read_record(data, offset)]
                length = entries[0].length
        except _CorruptDataError as error:
            for entry in recover_records(
                error.beginning, max_member_bytes, inside_member=True
            ):
                if isinstance(entry, Record):
                    if gap:
                        yield gap._replace(length=offset - gap.offset)
                    yield entry._replace(offset=offset, length=0)
                    # Resync on gzip headers only: in an uncompressed member, this record's version line would match again.
                    gap, resync_pattern = None, _MEMBER_PATTERN
            gap = gap or Gap(offset, 0, str(error))
            candidate = resync_pattern.search(data, offset + 1)
            offset = candidate.start() if candidate else len(data)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        for entry in entries:
            yield entry._replace(offset=offset, length=length)
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=offset - gap.offset)
