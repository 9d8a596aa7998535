"""Test lossless WARC round trips and corruption reporting. The corrupt records are synthetic."""

from __future__ import annotations

import gzip
import zlib

from rollbook.llm import warc
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, sort_rows, sha256, collect_sorted, utc

PAGES_DDL = "page_id BIGINT, url STRING, html STRING"
CRAWL_TIME = utc("2026-07-01")
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nA: b\r\n\r\n"


def test_pages_round_trip_when_segmented_across_files(spread_out, tmp_path):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 2000
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        warc_like_html,
        "é" * 50,
        *[warc_like_html] * 20,
    ]
    rows = [
        (page_id, "https://a.example/b c\r\n", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[5], rows[6], (None, None, warc_like_html)]
    archive_dir = str(tmp_path / "crawl")
    pages_df = with_clashing_columns(
        make_df(spread_out, PAGES_DDL, rows).repartition(3)
    )
    warc.write_archives(
        pages_df, archive_dir, CRAWL_TIME, segment_bytes=999, archive_bytes=20_000
    )
    records_df = warc.read_archives(spread_out, archive_dir)

    revisit_targets = {6: 4} | dict.fromkeys(range(7, 27), 5)
    expected_responses = [
        (page_id, (html or "").encode())
        for page_id, _, html in rows
        if page_id not in revisit_targets
    ]
    assert collect_sorted(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == sort_rows(expected_responses)
    resolved_df = warc.resolve_revisits(records_df)
    assert collect_sorted(
        resolved_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "problem",
    ) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            revisit_targets.get(page_id),
            None,
        )
        for page_id, _, html in rows
    )
    assert set(collect_sorted(resolved_df, "url")) == {
        ("https://a.example/b%20c%0D%0A",),
        ("about:blank",),
    }

    files = list((tmp_path / "crawl").glob("*.warc.gz"))
    assert len(files) > 10
    for file in files:
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        header, _, body = first_member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: ") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )


def record(
    record_id: str,
    block: bytes,
    segment_number: int | None = None,
    total_length: int | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    if segment_number and segment_number > 1:
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{record_id}{segment_number}",
            "WARC-Segment-Origin-ID": record_id,
        }
    fields |= {
        "warc-segment-number": segment_number,
        "WARC-Segment-Total-Length": total_length,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    return b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def test_reassembles_segments_in_order_and_reports_each_corruption_type(
    spark, tmp_path
):
    def make_segments(
        record_id: str, total_length: int = len(CHUNKED_RESPONSE)
    ) -> list[bytes]:
        return [
            record(record_id, CHUNKED_RESPONSE[:20], 1),
            record(record_id, CHUNKED_RESPONSE[20:55], 2),
            record(record_id, CHUNKED_RESPONSE[55:], 3, total_length),
        ]

    valid_segments = make_segments("sound")
    bad_digest_record = record("forged", CHUNKED_RESPONSE).replace(
        b"\r\n", b"\r\nWARC-Payload-Digest: sha256:%064d\r\n" % 0, 1
    )
    corrupt_records = [
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
        *make_segments("short", 500),
    ]
    corrupt_records += [
        *make_segments("twice"),
        record("twice", b"other", 2),
        record("cut", CHUNKED_RESPONSE[:60]),
        bad_digest_record,
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([valid_segments[2], *corrupt_records, valid_segments[1]])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join(
                [
                    valid_segments[1],
                    valid_segments[0],
                    record("lost", CHUNKED_RESPONSE)[:-9],
                ]
            )
        )
    )

    assert collect_sorted(
        warc.read_archives(spark, str(tmp_path)), "record_id", "problem", "payload"
    ) == [
        (None, "damaged_archive", None),
        ("cut", "broken_framing", None),
        ("endless", "missing_segment", None),
        ("forged", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("short", "wrong_length", None),
        ("sound", None, b"abc0123456789"),
        ("twice", "conflicting_segments", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        make_df(spark, PAGES_DDL, []), str(tmp_path / "crawl"), CRAWL_TIME
    )
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "crawl"))
    ).isEmpty()
