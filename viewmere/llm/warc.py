"""Read and write web pages as WARC archives, recovering valid records from corrupt files.

All I/O uses Spark's built-in readers and writers, so archives can be stored on any file system Spark supports, and
task retries leave no partial files. Each record is a separate gzip member, which isolates corruption to that record.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from viewmere.filesystem import Folder
from viewmere.functions.sql import named_exprs
from viewmere.llm.arrays import batch_by_weight, iter_rows
from viewmere.llm.corpus import deduplicate_by_key
from viewmere.llm.warc_records import (
    compute_digest,
    gzip_member,
    serialize_record,
    recover_records,
)
from viewmere.operators.joins import join_dimension
from viewmere.workspace import broadcast_if_small, stage

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(
    date: str, page_id: int, url: bytes | None, payload: bytes, refers_to: int | None
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{date}/{page_id}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": compute_digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(f"{date}/{refers_to}"),
    }
    return serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _build_archives(
    date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield archives without their final byte, which is always zero because each ends with an empty gzip member."""
    members = (
        gzip_member(_build_page_record(date, *page)) for page in iter_rows(batches)
    )
    for archive_members in batch_by_weight(members, len, archive_bytes):
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(compute_digest(archive_members[0])),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = gzip_member(
            serialize_record(
                warcinfo_fields,
                b"software: viewmere\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        yield pa.record_batch(
            {"archive": [b"".join([warcinfo, *archive_members, gzip_member(b"")[:-1]])]}
        )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder, in archives of about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisit records that refer to it. Duplicates are detected by SHA-256, without shuffling payloads.
    ``captured_at`` is in UTC.

    Null HTML is written as an empty payload, and an oversized page makes its archive exceed the target size. A null or
    empty URL is written as ``about:blank``. Spaces, line breaks and non-ASCII characters in URLs are percent-encoded.
    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored, and empty input
    produces a folder with no archives.
    """
    pages = pages.selectExpr(
        "page_id",
        "CAST(url AS BINARY) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    pages = deduplicate_by_key(pages, "page_id", "payload")
    revisit_candidates = pages.where(f"length(payload) >= {min_revisit_bytes}")
    digests = stage(
        revisit_candidates.selectExpr("page_id", "sha2(payload, 256) AS digest")
    )
    responses = (
        digests.groupBy("digest")
        .agg(*named_exprs(refers_to="max(page_id)", copies="count(*)"))
        .where("copies > 1")
    )
    revisits = (
        join_dimension(digests, responses, "digest")
        .where("page_id != refers_to")
        .select("page_id", "refers_to")
    )

    build_archives = partial(
        _build_archives, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    archives = pages.join(broadcast_if_small(revisits), "page_id", "left").mapInArrow(
        build_archives, "archive binary"
    )
    # The text writer copies each value's bytes unchanged, and its line separator supplies the final zero byte.
    archives.selectExpr("CAST(archive AS STRING)").write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.glob("part-*.txt"):
        if folder.size(name):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _parse_archives(
    max_member_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, content in iter_rows(batches):
        entries = (
            {"file": file, **entry._asdict()}
            for entry in recover_records(content, max_member_bytes)
        )
        for batch in batch_by_weight(
            entries, lambda entry: 1024 + len(entry.get("payload", b"")), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch, _ENTRY_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files under ``path`` into one row per valid record or corrupt byte range.

    Every row has ``file``, ``offset`` and ``length``. Records also have header ``fields``, keyed by lowercase name, and
    a ``payload``, validated against the gzip checksum, declared length and both digests. Corrupt ranges have a
    ``problem`` instead, and parsing resumes after them. A member that decompresses to more than ``max_member_bytes``
    is treated as corrupt. If a file is truncated mid-member, the member's complete records are still returned, with a
    ``length`` of 0 and no gzip checksum validation. Empty files and folders produce no rows. A task loads one whole
    file at a time, so each file must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    parse_archives = partial(_parse_archives, max_member_bytes)
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_ENTRY_SCHEMA)
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that :func:`read_warc` skipped: ``file``, ``offset``, ``length`` and ``problem``."""
    return entries.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )


def index_warc(spark: SparkSession, path: str, log_path: str) -> DataFrame:
    """Read archives once, write their quarantine log to a new table at ``log_path``, and return a page index.

    Each page has ``page_id``, ``payload_bytes``, ``payload_digest`` (without the algorithm prefix), ``record_type`` and
    its file location. A revisit takes its size from the response it ``refers_to``; both are null if that response is
    missing.
    """
    entries = stage(
        read_warc(spark, path).selectExpr(
            "try_cast(fields['page-id'] AS BIGINT) AS page_id",
            "bigint(length(payload)) AS stored_bytes",
            "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
            "fields['warc-target-uri'] AS url",
            "* EXCEPT (fields, payload)",
        )
    )
    quarantine_log(entries).write.parquet(log_path)
    responses = entries.where("record_type = 'response'").groupBy("response_id")
    responses = responses.agg(
        *named_exprs(response_page="max(page_id)", payload_bytes="max(stored_bytes)")
    )
    return join_dimension(
        entries.where("record_type IN ('response', 'revisit')"),
        responses,
        "response_id",
        "left",
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
        "url",
        "file",
        "offset",
        "length",
    )
