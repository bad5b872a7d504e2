"""Test WARC write/read round trips and the handling of synthetically corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltally.llm import queries, warc
from reeltally.llm.kernels import warc_format
from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, get_sample_dir, read_sample_rows

HTTP = {"Content-Type": "application/http; msgtype=response"}
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nEnd: 1\r\n\r\n"


def record(block: bytes, **fields) -> bytes:
    headers = {
        f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
    }
    return warc_format.format_record(headers | HTTP, block)


def segments(
    record_id: str, total_length: int | None = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    continuation_fields = {
        "Type": "continuation",
        "Segment_Origin_ID": record_id,
        "Target_URI": record_id,
    }
    return [
        record(
            CHUNKED_RESPONSE[:30],
            Type="response",
            Record_ID=record_id,
            Target_URI=record_id,
            Segment_Number=1,
        ),
        record(
            CHUNKED_RESPONSE[30:62],
            Record_ID=f"{record_id} 2",
            Segment_Number=2,
            **continuation_fields,
        ),
        record(
            CHUNKED_RESPONSE[62:],
            Record_ID=f"{record_id} 3",
            Segment_Number=3,
            Segment_Total_Length=total_length,
            **continuation_fields,
        ),
    ]


def round_trip(spark, tmp_path, rows, **options):
    pages_df = documents(spark, rows, ", url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), **options)
    return warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out")))


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n0\r\n\r\n")),
    st.integers(1, 40),
)
def test_framing_preserves_arbitrary_bytes_for_any_chunk_size(payloads, chunk_size):
    archive = b"".join(
        record(warc_format.encode_chunks(payload, chunk_size)) for payload in payloads
    )
    records = warc_format.parse_records(
        archive[offset : offset + chunk_size]
        for offset in range(0, len(archive), chunk_size)
    )
    assert [warc_format.decode_chunks(block) for _, block, _ in records] == payloads


def test_edge_case_pages_round_trip_byte_for_byte(cramped, tmp_path):
    edge_case_html = "﻿\r\r\n\r\nWARC/1.1\r\n\x00é\r"
    long_html = generate_text("page", 30_000)
    rows = [
        (5, edge_case_html, "a b\r\nX: 1"),
        (3, None, None),
        (4, "", "e"),
        (None, edge_case_html, "n"),
        (-1, long_html, "l"),
    ]
    rows += [(7, "twice", "t")] * 2 + [(100 + i, "twice", "c") for i in range(40)]
    result_df = round_trip(cramped, tmp_path, rows, segment_bytes=500, chunk_bytes=7)
    assert_rows(
        result_df.select(
            "page_id", "url", "payload", "record_type", "refers_to", "fault"
        ),
        [
            (5, "a%20b%0D%0AX:%201", edge_case_html.encode(), "response", None, None),
            (None, "n", edge_case_html.encode(), "revisit", 5, None),
            (3, "about:blank", b"", "response", None, None),
            (4, "e", b"", "revisit", 3, None),
            (-1, "l", long_html.encode(), "response", None, None),
            (7, "t", b"twice", "response", None, None),
            (7, "t", b"twice", "revisit", 7, None),
            *((100 + i, "c", b"twice", "revisit", 7, None) for i in range(40)),
        ],
    )
    assert result_df.filter("page_id = -1").first().n_segments > 300


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    round_trip(
        spark,
        tmp_path,
        [(page_id, generate_text(page_id % 20, 30), "u") for page_id in range(30)],
    )
    errors_per_member = []
    for part_file in (tmp_path / "out").glob("part-*"):
        assert part_file.name.endswith(".warc.gz")
        remaining_bytes = part_file.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            errors_per_member.append(
                [
                    error
                    for _, _, error in warc_format.parse_records(
                        [decompressor.decompress(remaining_bytes)]
                    )
                ]
            )
            assert decompressor.eof
            remaining_bytes = decompressor.unused_data
    assert errors_per_member == [[None]] * 30


def test_record_over_16_mb_round_trips_with_adjacent_records(spark, tmp_path):
    rows = [(1, "ba", "u"), (2, "ko" * 9_000_000, "u"), (3, "ri", "u")]
    result_df = round_trip(spark, tmp_path, rows, segment_bytes=2**30)
    expected = [(page_id, len(html), 1) for page_id, html, _ in rows]
    assert_rows(
        result_df.selectExpr("page_id", "length(payload)", "n_segments"), expected
    )


def test_duplicate_rows_get_distinct_record_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COPIES_PER_RUN", 7)
    grouped_records = round_trip(
        spark, tmp_path, [(1, "ba", "u")] * 50 + [(2, "ko", "u")] * 7
    ).groupBy("page_id", "refers_to")
    assert_rows(
        grouped_records.agg(F.count_distinct("record_id")),
        [(1, None, 1), (1, 1, 49), (2, None, 1), (2, 2, 6)],
    )


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    rows = [(1, "ab", "u"), (2, "ab", "u"), (3, "abc", "u"), (4, "abc", "u")]
    result_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
    assert_rows(
        result_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = segments("whole")
    (tmp_path / "a.warc").write_bytes(
        valid_segments[2]
        + valid_segments[0]
        + b"".join(segments("gap")[::2] + segments("long", 999))
    )
    members = [
        valid_segments[1],
        valid_segments[1],
        *segments("unfinished")[:2],
        *segments("headless")[1:],
    ]
    members += [
        record(b"cut off", Target_URI="cut")[:-7],
        record(CHUNKED_RESPONSE[:-20], Target_URI="chunks"),
        record(
            CHUNKED_RESPONSE, Target_URI="digest", Payload_Digest="sha1:" + "A" * 32
        ),
        b"noise",
        record(b"HTTP/1.1 200 OK\r\n\r\nplain", Target_URI="plain"),
        record(b"", Type="revisit", Target_URI="orphan", Refers_To="gap"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert_rows(
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).select(
            "url", "payload", "fault"
        ),
        [
            ("whole", b"abc0123456789", None),
            ("plain", b"plain", None),
            ("gap", None, "segments are missing or in conflict"),
            ("headless", None, "segments are missing or in conflict"),
            ("unfinished", None, "the last segment is missing"),
            ("long", None, "segments do not add up to their total length"),
            ("cut", None, "record is cut off or has a wrong length"),
            ("chunks", None, "broken chunked transfer coding"),
            ("digest", None, "payload does not match its digest"),
            ("orphan", None, "the revisited record is missing or faulty"),
            (None, None, "bytes outside any record"),
        ],
    )


def test_sample_pages_round_trip_with_expected_lengths_and_digests(spark):
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
            None,
        )
        for page_id, html in read_sample_rows("pages", "page_id", "html")
    ]
    result_df = queries.warc_round_trip(spark, get_sample_dir())
    assert_rows(
        result_df.select("page_id", "payload_bytes", "payload_digest", "fault"),
        expected,
    )
