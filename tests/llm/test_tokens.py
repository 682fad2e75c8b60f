"""Tests for tokenization, variable-byte encoding and token files."""

import json
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, varbyte
from tallyhouse.llm.batches import flatten_bytes
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import TextEncoder
from tallyhouse.llm.words import WordCache, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, library_ids
from tests.support import assert_rows

deterministic_settings = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)
FRAGMENTS = [*" \n\t  　\x85\x1c'é€1.|<\r", " ", "s", "ll", "the", "<|endoftext|>"]
ID_SCHEMA = "doc_id long, token_ids binary"


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder: TextEncoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(Path(tokenizer_file(queries.BYTE_VOCABULARY)).read_bytes())


@deterministic_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_falls_back_to_full_text_encoding_when_normalizer_spans_words():
    config = json.loads(Path(tokenizer_file(queries.BYTE_VOCABULARY)).read_bytes())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "d m"},
        "content": "!",
    }
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [reference_tokenizer.encode(text or "").ids for text in EDGE_CASE_TEXTS]
    assert (
        encode_texts(TextEncoder(json.dumps(config).encode()), EDGE_CASE_TEXTS)
        == expected
    )


def test_cache_eviction_keeps_frequent_words_and_preserves_results():
    cache_misses = []

    def encode_as_integers(words):
        cache_misses.extend(words)
        return np.array(list(map(int, words)), "<u4"), np.arange(len(words) + 1)

    cache = WordCache(encode_as_integers, capacity=200)
    for n in [*range(1, 40), *range(1, 40)]:
        data, offsets = flatten_bytes(pa.array([f" 0 {n} {n}"]))
        assert cache.encode(data, offsets, data == ord(" "))[0].tolist() == [0, n, n]
    assert cache_misses.count(b" 0") == 1 and len(cache_misses) > 60


def test_varbyte_stores_lengths_in_control_byte_and_values_in_data():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**32 - 1]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tobytes().hex() == "ff" + "0001" + "000001" + "ffffffff"


@deterministic_settings
@given(st.lists(st.tuples(*[st.integers(0, 32).map(lambda bits: 2**bits - 1)] * 4)))
def test_varbyte_round_trip(groups):
    values = np.array(groups, "<u4").ravel()
    assert varbyte.decode(*varbyte.encode(values)).tolist() == values.tolist()


def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        documents(data_dir), key=lambda doc: (doc[0] is not None, doc[0])
    ):
        ids = [*library_ids(text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, data_dir), expected)


def test_frequent_ids_use_one_byte_regardless_of_value(spark, frame, tmp_path):
    docs = [
        (2, pack_token_ids([70_000] * 8000 + [9, 5])),
        (1, None),
        (3, pack_token_ids([300, 300])),
    ]
    write_token_files(frame(docs, ID_SCHEMA), str(tmp_path))
    assert (tmp_path / "ranks.bin").read_bytes() == pack_token_ids([70_000, 300, 5, 9])
    assert sum(path.stat().st_size for path in tmp_path.glob("*.tok")) < 1.3 * 8000
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        [(1, 0, 0, b""), (2, 0, 8002, docs[0][1]), (3, 8002, 2, docs[2][1])],
    )


def test_start_offsets_are_cumulative_across_blocks_and_files(spark, tmp_path):
    tokens_per_doc = 1_500_001
    docs_df = spark.range(16).selectExpr(
        "id AS doc_id", f"binary(repeat('a\\0\\0\\0', {tokens_per_doc})) AS token_ids"
    )
    write_token_files(docs_df, str(tmp_path))
    stored_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "crc32(token_ids)"
    )
    assert_rows(
        stored_df,
        [
            (n, n * tokens_per_doc, zlib.crc32(pack_token_ids([97]) * tokens_per_doc))
            for n in range(16)
        ],
    )


def test_small_and_large_ids_from_different_tasks_share_a_block(spark, frame, tmp_path):
    docs = [
        (n, pack_token_ids([n, 7] if n % 2 else [n + 65_536, 7, 2**21]))
        for n in range(40)
    ]
    docs_df = frame(docs[::2], ID_SCHEMA).union(frame(docs[1::2], ID_SCHEMA))
    write_token_files(docs_df, str(tmp_path))
    assert_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "token_ids"), docs
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs_df = spark.range(4000).selectExpr("7 AS doc_id", "X'01000000' AS token_ids")
    doc_counts = [
        part.n_docs for part in write_token_files(docs_df, str(tmp_path), 500).collect()
    ]
    assert sum(doc_counts) == 4000 and max(doc_counts) < 1000


# Simulate corruption by overwriting the last byte, truncating the file or emptying it.
@pytest.mark.parametrize(
    "damage", [lambda b: b[:-1] + b"\x07", lambda b: b[:-1], lambda b: b""]
)
def test_reading_corrupt_file_raises(spark, frame, tmp_path, damage):
    write_token_files(frame([(1, pack_token_ids([1, 2, 3]))], ID_SCHEMA), str(tmp_path))
    (part_file,) = tmp_path.glob("*.tok")
    part_file.write_bytes(damage(part_file.read_bytes()))
    with pytest.raises(Exception, match="damaged block|manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()
