"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import gzip
import zlib

import pytest
from pyspark.sql import functions as F

from sessionflow.llm import plans, plans_sql, warc_format
from sessionflow.llm.warc_reader import read_archives, read_records, resolve_revisits
from sessionflow.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, sort_rows
from tests.support import assert_same_rows, make_df, run_sql

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = (
    CHUNKED_HEADERS
    + b"5;ext=1\r\nHello\r\nA\r\n, \r\nworld!\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"Hello, \r\nworld!"


def pages(spark, rows):
    rows = make_df(spark, rows, "page_id bigint, url string, html string").repartition(
        3
    )
    return rows.withColumns(dict.fromkeys(["payload", "sha1", "copies"], F.lit("mine")))


def record(name, block, kind="response", **fields):
    headers = {
        f"WARC-{field.replace('_', '-')}": value for field, value in fields.items()
    }
    return warc_format.format_record(
        {"WARC-Type": kind, "WARC-Record-ID": name, **headers}, block
    )


def segments(name, total=len(RESPONSE)):
    first, second, third = warc_format.split(RESPONSE, 35)
    continuation_fields = {"kind": "continuation", "segment_origin_id": name}
    return [
        record(name, first, segment_number=1),
        record(f"{name}2", second, segment_number=2, **continuation_fields),
        record(
            f"{name}3",
            third,
            segment_number=3,
            segment_total_length=total,
            **continuation_fields,
        ),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        ArchiveLayout(min_revisit_bytes=10**9),
        ArchiveLayout(10**9, chunk_bytes=700, segment_bytes=90, file_bytes=90_000),
    ],
    ids=["usual sizes", "segments over several files"],
)
def test_round_trip_preserves_payloads(spark, tmp_path, layout):
    framing_bodies = [
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "0\r\n\r\n" * 999,
        CHUNKED_HEADERS.decode(),
    ]
    bodies = [*EDGE_CASE_TEXTS, *framing_bodies, "é" * 100_000]
    rows = [(n, f"http://a.org/{n}", html) for n, html in enumerate(bodies)]
    rows += [
        (None, None, "no id"),
        (-(2**63), "http://a.org/\r\nPage-ID: 7", "x"),
        rows[3],
    ]
    write_archives(pages(spark, rows), str(tmp_path / "crawl"), layout)
    actual = read_archives(spark, str(tmp_path / "crawl")).select(
        "page_id", "payload", "problem"
    )
    assert sort_rows(actual) == sort_rows(
        (page_id, (html or "").encode(), None) for page_id, _, html in rows
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    rows = [(1, "http://a.org/", "x" * 40_000), (2, "http://b.org/", "x" * 40_000)]
    write_archives(pages(spark, rows), str(tmp_path / "crawl"))
    record_types = []
    for path in (tmp_path / "crawl").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            content, remaining = (
                decompressor.decompress(remaining),
                decompressor.unused_data,
            )
            assert (decompressor.eof, content[:10], content[-4:]) == (
                True,
                b"WARC/1.1\r\n",
                b"\r\n\r\n",
            )
            record_types += [
                fields["warc-type"] for fields, _ in warc_format.parse_records(content)
            ]
    assert sorted(record_types) == [
        "continuation",
        "continuation",
        "response",
        "revisit",
    ]
    assert read_records(spark, str(tmp_path / "crawl")).count() == 4


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, min_revisit_bytes
):
    page_ids_by_html = {
        "big": [5, 9, 9, None, 2],
        "é": [3, 4],
        None: [6],
        "": [1],
        "alone": [7],
    }
    rows = [
        (page_id, None, html)
        for html, page_ids in page_ids_by_html.items()
        for page_id in page_ids
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "crawl"), ArchiveLayout(min_revisit_bytes)
    )
    resolved = resolve_revisits(read_archives(spark, str(tmp_path / "crawl")))
    revisits = resolved.filter("record_type = 'revisit'")[
        "page_id", "refers_to", "payload_bytes"
    ]
    small_revisits = [] if min_revisit_bytes else [(3, 4, 2), (1, 6, 0)]
    assert sort_rows(revisits) == sort_rows(
        [(5, 9, 3), (9, 9, 3), (None, 9, 3), (2, 9, 3), *small_revisits]
    )
    assert resolved.filter("problem IS NULL").select(
        "record_id"
    ).distinct().count() == len(rows)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = segments("whole")
    edge_case_records = [
        *segments("gap")[::2],
        *segments("no end")[:2],
        *segments("no start")[1:],
        *segments("short", total=999),
        record("chunks", RESPONSE.replace(b"A\r\n", b"9\r\n")),
        record(
            "digest", RESPONSE, payload_digest=f"sha1:{warc_format.digest(b'other')}"
        ),
        record("lost", b"", "revisit", refers_to="gap"),
        record("again", b"", "revisit", refers_to="whole"),
        record("asked", b"GET / HTTP/1.1\r\n\r\n", "request"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([valid_segments[2], valid_segments[0], *edge_case_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_segments[1] + valid_segments[1])
    )
    (tmp_path / "cut.warc").write_bytes(
        record("before", RESPONSE) + record("cut", RESPONSE)[:-20]
    )
    (tmp_path / "empty.warc").touch()
    records = read_archives(spark, str(tmp_path))
    assert sort_rows(records.select("record_id", "payload").dropna()) == [
        ("before", PAYLOAD),
        ("whole", PAYLOAD),
    ]
    assert dict(
        sort_rows(resolve_revisits(records).select("record_id", "problem"))
    ) == {
        **dict.fromkeys(["whole", "before", "again"]),
        **dict.fromkeys(["gap", "no end", "no start"], "missing_segments"),
        "short": "wrong_length",
        "chunks": "bad_http",
        "digest": "wrong_digest",
        "lost": "missing_original",
        None: "unreadable_file",
    }


def test_deduplicates_binary_segments_and_keeps_null_ids_separate(spark, tmp_path):
    payload = bytes(range(256))
    response = warc_format.format_response(payload, chunk_bytes=100)
    last_segment_fields = {
        "segment_origin_id": "a",
        "segment_number": 2,
        "segment_total_length": len(response),
    }
    segment_pair = record("a", response[:280], segment_number=1)
    segment_pair += record("b", response[280:], "continuation", **last_segment_fields)
    null_id_segment = record(None, RESPONSE, segment_number=1)
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc").write_bytes(
            segment_pair * 2_000 + null_id_segment
        )
    actual = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert (
        sort_rows(actual)
        == [("a", payload, None)] + [(None, None, "missing_segments")] * 3
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nHello\r\n", b"5\r\nHel", b"-1\r\n\r\n", b"zz\r\n"]
)
def test_malformed_chunked_encoding_raises_format_error(body):
    with pytest.raises(warc_format.FormatError):
        warc_format.response_payload(CHUNKED_HEADERS + body)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "crawl"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "crawl"))).count() == 0


def test_plan_matches_reference_sql(spark, medium_data):
    actual = plans.warc_round_trip(spark, medium_data)
    assert_same_rows(actual, run_sql(medium_data, plans_sql.WARC_ROUND_TRIP))
