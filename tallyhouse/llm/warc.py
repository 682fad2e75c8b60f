"""Write web pages to WARC archives and read archives record by record."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.llm.batches import SLICE_BYTES, Columns, map_batches, slice_batches
from tallyhouse.llm.files import (
    create_file,
    create_output_folder,
    open_file,
    part_file_name,
)
from tallyhouse.llm.warc_records import (
    MAX_BLOCK_BYTES,
    CorruptRecordError,
    Record,
    gzip_record,
    labelled_digest,
    parse_digest,
    read_records,
    parse_int64,
)
from tallyhouse.sources.scratch import ScratchSpace

RECORD_SCHEMA = (
    "file string, offset long, length long, problem string, "
    "record_type string, record_id string, refers_to_record string, url string, date string, "
    "page_id long, refers_to long, content_type string, "
    "payload_bytes long, payload_digest string, payload binary"
)
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_OVERHEAD_BYTES = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the largest ``page_id`` becomes the response record and the rest become
    revisit records that refer to it. Rows tied for that id are all responses, and null ids rank
    lowest. A null URL is written as about:blank. Ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers. Other columns are ignored.

    Each task with rows streams one file, so empty input produces no archives. Returns the file
    list, which is saved alongside the archives as ``manifest`` once they are all complete.
    """
    spark = pages.sparkSession
    target = create_output_folder(spark, folder)
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    rows = pages.select(
        *aliased_columns(
            page_id="bigint(page_id)",
            url="string(url)",
            payload="coalesce(binary(html), X'')",
        )
    ).withColumns(exprs(content="unhex(sha2(payload, 256))"))
    with ScratchSpace(spark, "warc") as scratch:
        revisits = _find_revisits(
            rows.where(f"length(payload) >= {min_revisit_bytes}"), scratch
        )
        # Include the page id in the join key to avoid skew from heavily duplicated payloads.
        join_condition = F.expr("page_id <=> copy_id AND content = copied")
        joined = rows.join(revisits, join_condition, "left").drop(
            "content", "copy_id", "copied"
        )
        write = partial(
            _write_part, folder=target.path, date=f"{date:%Y-%m-%dT%H:%M:%SZ}"
        )
        map_batches(joined, write, "file string, n_records long").write.parquet(
            (target / "manifest").path
        )
    return spark.read.parquet((target / "manifest").path)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Spark assigns files to tasks by size. Each task decompresses one gzip member at a time, reads
    Content-Length bytes, and verifies the block and payload digests, without loading a whole file
    into memory. A corrupt record fails the job if ``strict`` is true; otherwise it becomes a row
    with ``problem`` set.

    ``payload_bytes`` and the hex ``payload_digest`` describe the full payload even for revisit
    records, whose ``payload`` is null. The digest comes from the header, falling back to SHA-1.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path).select("path")
    read = partial(_read_files, strict=strict, max_block_bytes=max_block_bytes)
    return map_batches(files, read, RECORD_SCHEMA)


def _find_revisits(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find pages with duplicate payloads. Only digests are shuffled, with map-side aggregation."""
    digests = scratch.save(rows.select("page_id", "content"))
    originals = scratch.save(
        digests.groupBy("content")
        .agg(*aliased_columns(refers_to="max(page_id)", n="count(*)"))
        .where("n > 1")
    )
    duplicates = digests.join(originals, "content").where("NOT page_id <=> refers_to")
    return scratch.save(
        duplicates.selectExpr(
            "page_id AS copy_id", "content AS copied", "refers_to"
        ).distinct()
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = part_file_name(".warc.gz")
    n_records = 0
    with create_file(f"{folder}/{file_name}") as stream:
        for page in chain([first_page], pages):
            stream.write(_page_record(date, **page))
            n_records += 1
    yield [file_name], [n_records]


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return gzip_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(date, refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return gzip_record(headers | revisit_headers, http_head)


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic id so that a revisit can reference a response from another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, max_block_bytes: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as stream:
            for record in read_records(stream, max_block_bytes):
                if strict and record.problem:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                rows.append(_record_row(path, record))
                buffered_bytes += RECORD_OVERHEAD_BYTES + len(record.payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _record_row(path: str, record: Record) -> tuple:
    get_header = record.headers.get
    digest_header = get_header("warc-payload-digest")
    digest = parse_digest(digest_header)[1].hex() if digest_header else None
    if record.is_revisit or record.problem:
        payload_fields = (
            parse_int64(record.http_headers.get("content-length")),
            digest,
            None,
        )
    else:
        digest = digest or hashlib.sha1(record.payload).hexdigest()
        payload_fields = len(record.payload), digest, record.payload
    return (
        *(path, record.offset, record.length, record.problem),
        *map(
            get_header,
            (
                "warc-type",
                "warc-record-id",
                "warc-refers-to",
                "warc-target-uri",
                "warc-date",
            ),
        ),
        parse_int64(get_header("page-id")),
        parse_int64(get_header("refers-to-page-id")),
        record.http_headers.get("content-type", get_header("content-type")),
        *payload_fields,
    )
