"""Tests for image header parsing and photo ingestion. All file contents are synthetic."""

import hashlib
import os
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.plans.images import feeds, ingest, queries
from tallyhouse.plans.images.headers import JPEG_SIGNATURE, PNG_SIGNATURE, image_size
from tallyhouse.sources.folder_trees import ENTRIES_PER_TASK, list_files
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.storage import Location
from tallyhouse.streaming.runs import start_foreach_batch, await_streams
from tests.support import assert_rows, fetch_sql_rows


def make_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_jpeg(
    width: int, height: int, leading_segments: bytes = b"", marker: int = 0xC0
) -> bytes:
    frame_header = make_jpeg_segment(marker, struct.pack(">BHHB", 8, height, width, 0))
    return JPEG_SIGNATURE + leading_segments + frame_header + b"\xff\xd9"


def png(width: int, height: int) -> bytes:
    return PNG_SIGNATURE + struct.pack(">I4sII", 13, b"IHDR", width, height)


@pytest.mark.parametrize(
    ("content", "size"),
    [
        pytest.param(make_jpeg(640, 480), (640, 480), id="baseline"),
        pytest.param(make_jpeg(640, 480, marker=0xC2), (640, 480), id="progressive"),
        pytest.param(
            make_jpeg(640, 480, make_jpeg_segment(0xE1, make_jpeg(16, 12))),
            (640, 480),
            id="thumbnail",
        ),
        pytest.param(
            make_jpeg(9, 8, make_jpeg_segment(0xFE, b"\xff\xc0" * 30_000) * 2),
            (9, 8),
            id="comments",
        ),
        pytest.param(
            make_jpeg(9, 8, make_jpeg_segment(0xC4, bytes(20)) + b"\xff\xff"),
            (9, 8),
            id="padding",
        ),
        pytest.param(make_jpeg(9, 8)[:11], (9, 8), id="cut after the size"),
        pytest.param(make_jpeg(9, 8)[:10], None, id="cut in the size"),
        pytest.param(
            make_jpeg(9, 8, make_jpeg_segment(0xDA, b"")),
            None,
            id="scan without a frame",
        ),
        pytest.param(png(70_000, 3), (70_000, 3), id="png"),
        pytest.param(png(7, 3)[:-1], None, id="cut png"),
        pytest.param(b"<html>", None, id="html"),
    ],
)
def test_image_size_is_read_from_main_header(content, size):
    assert image_size(content) == size


@settings(database=None, derandomize=True)
@given(st.sampled_from([b"", JPEG_SIGNATURE + b"\xff", png(1, 1)[:16]]), st.binary())
def test_image_size_handles_arbitrary_bytes(prefix, payload):
    size = image_size(prefix + payload)
    assert size is None or all(0 <= dimension < 2**31 for dimension in size)


def test_incremental_ingest_loads_only_new_photos(warehouse, tmp_path):
    source_dir = tmp_path / "tree"
    table_dir = tmp_path / "table"
    expected = []

    def add_file(path, content, *expected_metadata):
        (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / path).write_bytes(content)
        if expected_metadata:
            expected.append(
                (
                    path,
                    *expected_metadata,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )

    def run_ingest():
        return feeds.ingest_folder(
            warehouse, str(source_dir), str(table_dir), str(tmp_path / "progress")
        )

    add_file("photos/Sea holly/a 100%.jpg", make_jpeg(400, 400), "Sea holly", 400, 400)
    add_file("photos/iris/photos/b.jpg", png(400, 399), "iris", 400, 399)
    add_file("loose/c.jpg", b"<html>", "", None, None)
    add_file("photos/rose/_DSC0001.jpg", make_jpeg(2, 1), "rose", 2, 1)
    add_file("photos/_new/.b[1]:*.jpg", make_jpeg(2, 1), "_new", 2, 1)
    add_file("photos/iris/empty.jpg", b"")
    add_file("photos/iris/d.JPG", make_jpeg(1, 1))
    assert_rows(run_ingest(), expected)
    add_file("photos/iris/copy.jpg", make_jpeg(400, 400), "iris", 400, 400)
    for _ in range(2):
        assert_rows(run_ingest(), expected)

    assert_rows(
        ingest.count_photos_by_label(warehouse),
        [
            ("Sea holly", 1, 1),
            ("iris", 2, 1),
            ("", 1, 0),
            ("rose", 1, 0),
            ("_new", 1, 0),
        ],
    )
    footers = [pq.read_metadata(path) for path in table_dir.glob("*.parquet")]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"UNCOMPRESSED"}


@pytest.mark.parametrize(
    ("entries_per_task", "rounds"), [(ENTRIES_PER_TASK, 1), (0, 4)]
)
def test_recursive_listing_is_complete_regardless_of_entries_per_task(
    spark, tmp_path, entries_per_task, rounds
):
    paths = ["top", "a/one", "a/b/c/deep", "_d/.two", "_d/e/three"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    (tmp_path / "empty").mkdir()
    with ScratchSpace(spark, "listing") as scratch:
        files_df = list_files(scratch, str(tmp_path), entries_per_task)
        assert_rows(
            files_df.select("file_path", "size"), [(path, len(path)) for path in paths]
        )
        assert len(scratch.folder.names()) == rounds


def test_label_counts_match_python_reference(spark, tables):
    photo_counts = Counter()
    large_photo_counts = Counter()
    for path, content in fetch_sql_rows(
        tables, "SELECT file_path, file_content FROM image_files"
    ):
        if path.endswith(".jpg") and content:
            label = path.partition("photos/")[2].partition("/")[0]
            photo_counts[label] += 1
            large_photo_counts[label] += min(image_size(content) or [0]) >= 400
    expected = [
        (label, count, large_photo_counts[label])
        for label, count in photo_counts.items()
    ]
    assert_rows(queries.label_counts(spark, tables), expected)


def test_stream_photos_batches_oldest_files_first(spark, tmp_path):
    (tmp_path / "tree").mkdir()
    for name, mtime in zip("abcdef", [6, 1, 4, 2, 5, 3], strict=True):
        (tmp_path / "tree" / f"{name}.jpg").write_bytes(b"x")
        os.utime(tmp_path / "tree" / f"{name}.jpg", (mtime, mtime))
    root, batches = Location(spark, str(tmp_path)), []

    def record_batch(batch_df, _):
        batches.append("".join(sorted(row.file_path[0] for row in batch_df.collect())))

    stream = ingest.stream_photos(root / "tree", root / "listings", files_per_batch=2)
    await_streams(start_foreach_batch(stream, record_batch, (root / "progress").path))
    assert batches == ["bd", "cf", "ae"]
