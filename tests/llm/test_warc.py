"""Tests for WARC round trips and record recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from datetime import datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ODD_TEXTS,
    collect_by_id,
    prose,
    read_column,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewmere.llm.queries import archived_pages
from viewmere.llm.warc import index_warc, read_warc, write_warc
from viewmere.llm.warc_records import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOW = datetime(2026, 1, 1)
PAYLOADS = [" ".join(prose(n, 40)).encode() for n in range(5)]
RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{n}>",
            "WARC-Date": "2026-01-01",
        },
        payload,
    )
    for n, payload in enumerate(PAYLOADS)
]


def expected_pages(html_by_id: dict, min_bytes: int = 0) -> dict:
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(html_by_id.items())
    }
    response_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_bytes
    }
    return {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    }


def extract_payloads(entries: list) -> list[bytes]:
    return [entry.payload for entry in entries if isinstance(entry, Record)]


def test_archives_sample_pages(spark, sample_dir):
    assert collect_by_id(archived_pages(spark, sample_dir)) == expected_pages(
        read_column(sample_dir, "pages", "html")
    )


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip_through_standard_gzip(
    spark, frame, tmp_path, as_on_a_cluster, min_bytes
):
    html_by_id = dict(
        enumerate(
            [*ODD_TEXTS, "one", RECORDS[0].decode(), " ".join(prose(1, 200_000))]
            + ["<p>hot"] * 20
        )
    )
    rows = [
        (page_id, None if page_id else "http://é/a b\r\nX: y", html)
        for page_id, html in html_by_id.items()
    ]
    pages = with_conflicting_columns(
        frame(PAGES_SCHEMA, [*rows, rows[4], (None, "u", "h")])
    )
    write_warc(pages, f"{tmp_path}/crawl", NOW, min_bytes, archive_bytes=600)

    index = index_warc(spark, f"{tmp_path}/crawl", f"{tmp_path}/log")
    assert collect_by_id(index.select(index.columns[:5])) == expected_pages(
        html_by_id, min_bytes
    )
    assert {row.url for row in index.collect()} == {
        "about:blank",
        "http://%C3%A9/a%20b%0D%0AX:%20y",
    }
    assert spark.read.parquet(f"{tmp_path}/log").count() == 0
    for row in (
        read_warc(spark, f"{tmp_path}/crawl")
        .filter("fields['warc-type'] = 'response'")
        .collect()
    ):
        assert row.payload == (html_by_id[int(row.fields["page-id"])] or "").encode()
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("crawl/*.warc.gz")
    ]
    assert len(archives) > 8 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for data in archives
    )


@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.floats(0, 1),
    st.binary(max_size=30),
)
@settings(deadline=None, max_examples=500)
def test_recovery_preserves_intact_records_and_covers_all_bytes(
    compressed, corrupt_idx, start, end, garbage
):
    chunks = [gzip_member(record) if compressed else record for record in RECORDS]
    start, end = sorted(
        int(fraction * len(chunks[corrupt_idx])) for fraction in (start, end)
    )
    chunks[corrupt_idx] = (
        chunks[corrupt_idx][:start] + garbage + chunks[corrupt_idx][end:]
    )
    entries = list(recover_records(b"".join(chunks), 1 << 20))
    assert extract_payloads(entries) in (
        PAYLOADS,
        PAYLOADS[:corrupt_idx] + PAYLOADS[corrupt_idx + 1 :],
    )
    offsets = list(accumulate((entry.length for entry in entries), initial=0))
    assert [entry.offset for entry in entries] == offsets[:-1] and offsets[-1] == sum(
        map(len, chunks)
    )


def test_reads_single_member_gzip_unless_oversized():
    data = gzip.compress(b"".join(RECORDS))
    assert extract_payloads(list(recover_records(data, 1 << 20))) == PAYLOADS
    assert list(recover_records(data, 100)) == [
        Gap(0, len(data), "oversized gzip member")
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_gzip_yields_each_complete_record_once(level):
    member = gzip.compress(b"".join(RECORDS), level)[:-60]
    entries = list(recover_records(b"junk" + member, 1 << 20))
    assert extract_payloads(entries) == PAYLOADS[:4]
    assert [entries[0], *entries[5:]] == [
        Gap(0, 4, "no version line"),
        Gap(4, len(member), "cut-off gzip member"),
    ]


def test_logs_gaps_with_byte_range_and_reason(spark, tmp_path):
    members = list(map(gzip_member, RECORDS))
    (tmp_path / "a.warc").write_bytes(
        b"junk" + RECORDS[0] + RECORDS[1].replace(b" w", b" v") + RECORDS[2]
    )
    (tmp_path / "b.warc.gz").write_bytes(members[3] + members[4][:50])
    (tmp_path / "c.warc").touch()
    index_warc(spark, str(tmp_path), f"{tmp_path}/log")
    expected_gaps = [
        (0, 4, "no version line"),
        (4 + len(RECORDS[0]), len(RECORDS[1]), "wrong block digest"),
        (len(members[3]), 50, "cut-off gzip member"),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/log").drop("file"), expected_gaps)
    valid_payloads = (
        read_warc(spark, str(tmp_path)).filter("problem IS NULL").select("payload")
    )
    assert_rows_equal(valid_payloads, [(PAYLOADS[i],) for i in (0, 2, 3)])


def test_empty_input_produces_empty_index(spark, frame, tmp_path):
    write_warc(frame(PAGES_SCHEMA, []), f"{tmp_path}/crawl", NOW)
    assert index_warc(spark, f"{tmp_path}/crawl", f"{tmp_path}/log").collect() == []
