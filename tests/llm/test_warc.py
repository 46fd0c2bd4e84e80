"""Tests for writing and reading WARC archives. All records, including corrupt ones, are synthetic."""

import gzip
import random
import tracemalloc
import zlib
from hashlib import sha1

import pytest

from casewright.llm import queries, warc
from casewright.llm.warc_format import (
    FormatError,
    format_record,
    parse_records,
    decode_chunked,
)
from tests.helpers import assert_rows_equal
from tests.llm.helpers import (
    assert_matches_reference_sql,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    b"4;note=1\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)
DECODED_PAYLOAD = b"ab\r\n0123456789"


def make_segmented_records(
    name, block=CHUNKED_RESPONSE, size=9, total=None, **extra_first_headers
):
    segments = [block[i : i + size] for i in range(0, len(block), size)]
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    segment_headers = [first_headers | extra_first_headers] + [continuation_headers] * (
        len(segments) - 2
    )
    segment_headers.append(
        continuation_headers | {"WARC-Segment-Total-Length": total or len(block)}
    )
    return [
        format_record(headers | {"WARC-Segment-Number": number}, segment)
        for number, (headers, segment) in enumerate(zip(segment_headers, segments), 1)
    ]


def test_sample_pages_match_reference_sql(spark, sample_data):
    result = queries.archived_pages(spark, sample_data / "sf0.1")
    assert_matches_reference_sql(result, sample_data / "sf0.1", "archived_pages")
    assert result.filter("segments > 1").count() > 0


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 5
    long_html = "ü" * 100_000
    rows = [
        (1, "http://a/", adversarial_html),
        (3, "x\r\nWARC-Type: y", adversarial_html),
        (3, "x", adversarial_html),
    ]
    rows += [
        (2, None, adversarial_html),
        (None, "", adversarial_html),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "small"),
    ]
    rows += [(7, "u", "small"), (8, "u", long_html), (None, None, long_html[1:])]
    layout = warc.ArchiveLayout(
        20, segment_bytes=100, chunk_bytes=33, records_per_file=500
    )
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "digest", "payload", "original"
    )
    warc.write_warc(pages_df, f"{tmp_path}/out", layout)
    original_ids = [3, None, None, 3, 3, *[None] * 6]
    expected = [
        (
            page_id,
            len(body),
            sha1(body).hexdigest(),
            None if original_id else body,
            original_id,
            None,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids, strict=True)
        for body in [(html or "").encode()]
    ]
    records_df = warc.resolve_revisits(warc.read_warc(spark, f"{tmp_path}/out"))
    assert_rows_equal(
        records_df,
        "page_id payload_bytes payload_digest payload refers_to problem",
        expected,
    )

    largest_archive = max(
        (file.read_bytes() for file in tmp_path.glob("out/*.warc.gz")), key=len
    )
    first_member = zlib.decompressobj(31).decompress(largest_archive)
    assert len(list(parse_records(first_member))) == 1
    assert gzip.decompress(largest_archive).endswith(b"\r\n\r\n")


def test_empty_table_round_trips(spark, tmp_path):
    warc.write_warc(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.resolve_revisits(warc.read_warc(spark, f"{tmp_path}/out")).isEmpty()


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    gap_records = make_segmented_records("gap")
    records = [
        *make_segmented_records("whole"),
        make_segmented_records("whole")[2],
        *gap_records[:3] + gap_records[4:],
        *make_segmented_records("unfinished")[:-1],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("too long", total=5),
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A\r", b"B\r")),
        *make_segmented_records(
            "digest", **{"WARC-Payload-Digest": "sha1:" + "0" * 40}
        ),
        format_record({"WARC-Type": "revisit", "WARC-Record-ID": "lost"}, b""),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:-9])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc").write_bytes(b"<html>")
    expected = [
        ("whole", DECODED_PAYLOAD, None),
        ("gap", None, "missing_segment"),
        ("unfinished", None, "missing_segment"),
        ("headless", None, "no_first_segment"),
        ("too long", None, "wrong_total_length"),
        ("chunks", None, "bad_chunks"),
        ("digest", DECODED_PAYLOAD, "wrong_digest"),
        ("lost", None, "no_response"),
        (None, None, "cut_off"),
        (None, None, "not_a_record"),
    ]
    result = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path)))
    assert_rows_equal(result, "record_id payload problem", expected)


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"3\r\nab", b"x\r\n", b"F" * 30 + b"\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        decode_chunked(body)


def test_compressed_record_plus_line_separator_is_valid_gzip_at_any_size():
    for size in (0, 2**24 + 1):
        assert gzip.decompress(warc._compress_record(bytes(size)) + b"\0") == bytes(
            size
        )


def test_corrupt_content_length_does_not_cause_large_allocation():
    archive = gzip.compress(b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort")
    tracemalloc.start()
    try:
        with pytest.raises(FormatError, match="cut_off"):
            list(parse_records(archive))
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
