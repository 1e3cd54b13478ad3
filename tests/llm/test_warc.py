import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from equilake.llm.warc import (
    SizeLimits,
    read_archives,
    run_warc_round_trip,
    write_archives,
)
from equilake.llm.warc_format import FormatError, http_payload, http_response
from tests.llm.corpora import random_text, read_sample_rows
from tests.support import LARGE_INPUT_CONF, assert_rows, make_df, settings

# Synthetic test pages. Page 3 embeds WARC and HTTP chunk delimiters in its URL and body.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.example/é\r\nWARC-Type: revisit", "\r\n\r\n0\r\n\r\nWARC/1.1\r\n"),
    (4, "http://a.example/", "漢字🙂" * 30_000),
    (5, "http://a.example/", "漢字🙂" * 30_000),
    (None, "http://b.example/", "no id"),
    *[(6, "http://c.example/", "repeated row")] * 2,
    *[
        (n, f"http://d.example/{n}", random_text(n, 50) if n % 3 else "hot")
        for n in range(100, 400)
    ],
]


def make_pages_df(spark, rows):
    pages_df = make_df(
        spark, "page_id long, url string, html string", rows
    ).repartition(3)
    return pages_df.withColumns(
        {name: lit(0) for name in ("payload", "content", "record_id")}
    )


def expected_summary(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    canonical_ids = {
        payload: n for n, payload in sorted(payloads, key=lambda row: row[0] or -1)
    }
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref


def segment(origin_id, segment_number, block, total_length=None):
    """Build a raw WARC segment, formatted as a third-party tool might write it."""
    type_and_id_field = (
        "resource\r\nWARC-Record-ID"
        if segment_number == 1
        else "continuation\r\nwarc-segment-origin-id"
    )
    headers = f"WARC/1.0\r\nWARC-Type: {type_and_id_field}:\r\n {origin_id}\r\nWARC-Segment-Number: {segment_number}\r\n"
    headers += f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    return f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips_any_payload(payload, chunk_bytes):
    assert http_payload(http_response(payload, chunk_bytes)) == payload


def test_http_payload_skips_extensions_and_trailers_and_rejects_malformed_chunks():
    headers = http_response(None, 1)
    assert (
        http_payload(headers + b"A;x=1\r\n0123456789\r\n0\r\nEtag: 1\r\n\r\n")
        == b"0123456789"
    )
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab") == b"2\r\nab"
    for body in (
        b"",
        b"5\r\nab",
        b"1\r\nab\r\n0\r\n\r\n",
        b"2\r\nab\r\n",
        b"f" * 30 + b"\r\n",
    ):
        with pytest.raises(FormatError):
            http_payload(headers + body)


def test_round_trip_preserves_sample_pages(spark, sample_data):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_data / "sf0.01", "pages")
    ]
    assert_rows(
        run_warc_round_trip(spark, sample_data / "sf0.01"), expected_summary(rows)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_handles_edge_cases_skewed_payloads_and_empty_input(
    spark, tmp_path, rows
):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows(run_warc_round_trip(spark, tmp_path), expected_summary(rows))


def test_segments_are_reassembled_across_files(spark, tmp_path):
    size_limits = SizeLimits(file=20_000, segment=333, chunk=50)
    pages_df = make_pages_df(spark, EDGE_CASE_PAGES)
    assert (
        write_archives(
            pages_df, str(tmp_path), least_revisit_bytes=4, sizes=size_limits
        )
        > 20
    )
    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "payload", "problem"
    )
    expected = [
        (n, None if n == 4 else (html or "").encode(), None)
        for n, _, html in EDGE_CASE_PAGES
    ]
    assert_rows(records_df, expected)


def test_duplicate_rows_are_preserved_with_and_without_segmentation(spark, tmp_path):
    rows = [(1, "http://a.example/", "short")] * 2 + [
        (2, "http://b.example/", random_text(1, 9000))
    ] * 3
    write_archives(make_pages_df(spark, rows), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "payload", "problem"
    )
    assert_rows(records_df, [(n, html.encode(), None) for n, _, html in rows])


def test_corruption_is_reported_per_record(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    valid = [segment("good", n, f"{n:02}", 22 * (n == 11)) for n in range(11, 0, -1)]
    corrupted = [
        segment("gap", 1, "a"),
        segment("gap", 3, "c", 2),
        segment("endless", 1, "a"),
    ]
    corrupted += [
        segment("short", 1, "a"),
        segment("short", 2, "b", 3),
        segment("tail", 2, "b", 2),
    ]
    bad_digest_headers = f"WARC/1.1\r\nWARC-Record-ID: forged\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    corrupted.append(f"{bad_digest_headers}Content-Length: 1\r\n\r\nx\r\n\r\n".encode())
    (tmp_path / "a.warc").write_bytes(b"".join(valid[:6] + corrupted))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid[5:] + valid[:1]))[:-20]
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("good", b"0102030405060708091011", None),
            *[
                (record_id, None, "missing segments")
                for record_id in ("gap", "endless", "tail")
            ],
            ("short", None, "wrong length"),
            ("forged", b"x", "wrong digest"),
            (None, None, "broken archive"),
        ],
    )
