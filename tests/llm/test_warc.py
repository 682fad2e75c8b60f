"""WARC archives. The pages and the damage are made up for the tests."""

import gzip
import hashlib
import io
import random

import pytest

from tallyhouse.llm import expected_sql, queries, warc_records
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_records import gzip_record, read_records
from tests.support import assert_matches_sql, assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"good")


def make_gzip_member(
    *headers: str, block: bytes = b"hello", end: bytes = b"\r\n\r\n"
) -> bytes:
    return gzip.compress(
        "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + end, mtime=0
    )


def test_archived_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, expected_sql.ARCHIVED_PAGES
    )


def test_payloads_round_trip_and_revisits_reference_original_response(
    spark, frame, tmp_path
):
    html = "<p>" + "é" * 600
    pages = [
        (1, "http://a.example/x y", html),
        (None, None, html),
        (9, "http://b.example", html),
    ]
    assert (
        write_warc(frame(pages, PAGE_SCHEMA), str(tmp_path)).groupBy().sum().first()[0]
        == 3
    )
    records = {row.page_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert records[9].payload == html.encode()
    assert [records[page_id].url for page_id in (1, None)] == [
        "http://a.example/x%20y",
        "about:blank",
    ]
    for revisit in (records[1], records[None]):
        assert (revisit.payload, revisit.payload_bytes) == (None, len(html.encode()))
        assert (revisit.refers_to, revisit.refers_to_record) == (
            9,
            records[9].record_id,
        )
    for record in records.values():
        file_bytes = (tmp_path / record.file.rpartition("/")[2]).read_bytes()
        record_bytes = gzip.decompress(
            file_bytes[record.offset : record.offset + record.length]
        )
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            b"\r\n\r\n"
        )


@pytest.mark.parametrize("chunk", [4, 7, 64, 1 << 16])
def test_parsing_is_independent_of_chunk_boundaries(monkeypatch, chunk):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk)
    blocks = [
        b"",
        b"\r\n\r\n",
        VALID_RECORD,
        random.Random(1).randbytes(3000),
        bytes(70_000),
    ]
    members = [gzip_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(r.payload, r.length, r.problem) for r in records] == [
        (block, len(member), None)
        for block, member in zip(blocks, members, strict=True)
    ]


def test_reader_consumes_stream_lazily():
    stream = io.BytesIO(VALID_RECORD * 50_000)
    assert next(read_records(stream)).payload == b"good"
    assert stream.tell() <= warc_records.CHUNK_BYTES


def test_reader_accepts_folded_headers_and_other_digest_algorithms():
    digest_header = (
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'hello').hexdigest()}"
    )
    (record,) = read_records(
        io.BytesIO(
            make_gzip_member("content-length:  5", "X-Note: a\r\n b", digest_header)
        )
    )
    assert (record.problem, record.payload, record.headers["x-note"]) == (
        None,
        b"hello",
        "a b",
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_gzip_member("Content-Length: 4"), "does not fit"),
        (make_gzip_member("Content-Length: 6"), "does not fit"),
        (make_gzip_member("Content-Length: 5", end=b"\r\n\r\nmore"), "does not fit"),
        (make_gzip_member("Content-Length: -5"), "missing or too large"),
        (make_gzip_member("Content-Length: 99999999999"), "missing or too large"),
        (make_gzip_member("WARC-Type: resource"), "missing or too large"),
        (
            make_gzip_member(
                "Content-Length: 5", f"WARC-Block-Digest: sha1:{'A' * 32}"
            ),
            "block digest",
        ),
        (
            make_gzip_member(
                "Content-Length: 5", f"WARC-Payload-Digest: sha1:{'0' * 40}"
            ),
            "payload digest",
        ),
        (
            make_gzip_member("Content-Length: 5", "WARC-Block-Digest: sha1:??"),
            "unreadable",
        ),
        (gzip.compress(b"<html>\r\n\r\n", mtime=0), "not a WARC"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "header check"),
    ],
)
def test_corrupt_record_is_reported_without_affecting_adjacent_records(
    damaged, problem
):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert problem in corrupt.problem
    assert (corrupt.offset, corrupt.length) == (len(VALID_RECORD), len(damaged))
    assert before.payload == after.payload == b"good"


def test_detects_truncation_at_any_byte():
    for truncated_length in range(1, len(VALID_RECORD)):
        intact, truncated = read_records(
            io.BytesIO(VALID_RECORD + VALID_RECORD[:truncated_length])
        )
        assert (
            intact.problem is None
            and truncated.problem
            and truncated.length == truncated_length
        )


def test_corrupt_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "a b%.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    permissive_df = read_warc(spark, str(tmp_path), strict=False).select(
        "offset", "payload", "problem"
    )
    assert_rows(
        permissive_df,
        [
            (0, b"good", None),
            (len(VALID_RECORD), None, "the file ends inside a record"),
        ],
    )
    with pytest.raises(Exception, match=f"at byte {len(VALID_RECORD)}"):
        read_warc(spark, str(tmp_path)).collect()
