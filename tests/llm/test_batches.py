"""Tests for slicing Arrow batches, adding computed columns and writing files from tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import batches, files, minhash
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows


def test_slices_are_bounded_and_preserve_rows_and_shingles(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 200)
    texts = [f"Text number {n} of quite a Few" for n in range(100)] + EDGE_CASE_TEXTS
    chunks = [
        batch["text"]
        for batch in batches.slice_batches([pa.record_batch({"text": texts})], "text")
    ]
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert max(map(len, chunks)) < 15
    sliced_shingles = [
        shingles for chunk in chunks for shingles in minhash.shingle_sets(chunk, 5)
    ]
    assert all(
        map(np.array_equal, sliced_shingles, minhash.shingle_sets(pa.array(texts), 5))
    )


def test_flatten_bytes_respects_slice_bounds():
    data, offsets = batches.flatten_bytes(pa.array(["no", "é", None, "ab", "no"])[1:4])
    assert batches.to_binary_array(data, offsets).to_pylist() == [
        "é".encode(),
        b"",
        b"ab",
    ]


def test_computed_column_replaces_only_column_with_same_name(frame):
    df = frame(
        [("abc", 1, [2], None)], "Text string, SIZE int, `a.b` array<int>, _0 date"
    )
    result_df = batches.with_computed_columns(
        df, "text", lambda texts: [pc.utf8_length(texts)], "size long"
    )
    assert result_df.columns == ["Text", "a.b", "_0", "size"]
    assert_rows(result_df, [("abc", [2], None, 3)])


def test_failed_write_leaves_no_output_and_retry_overwrites(tmp_path):
    path = f"file:{tmp_path}/part 1%.bin"
    with pytest.raises(ConnectionError), files.create_file(path) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.glob("part*"))
    for content in (b"first", b"second"):
        with files.create_file(path) as stream:
            stream.write(content)
    assert files.open_file(path).read() == b"second"


def test_non_empty_output_dir_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "mine").write_text("keep")
    with pytest.raises(FileExistsError):
        files.create_output_folder(spark, str(tmp_path))
    assert (tmp_path / "mine").read_text() == "keep"
