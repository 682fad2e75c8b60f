"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import pieces, queries
from tallyhouse.llm.pieces import LibraryMismatchError, PieceModel, merge_symbols
from tallyhouse.llm.words import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, documents
from tests.support import assert_rows, column

deterministic_settings = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel(Path(model_path).read_bytes())


def test_round_trip_digests_match_sentencepiece(spark, data_dir, library):
    def summarize_round_trip(text):
        ids = library.encode(text, add_eos=True)
        outputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    expected = [
        (doc_id, *summarize_round_trip(text)) for doc_id, text in documents(data_dir)
    ]
    assert_rows(queries.piece_round_trip(spark, data_dir), expected)


def test_merges_lowest_rank_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "abc": 3, "bcd": 2, "ab": 9}) == ["a", "bcd"]
    assert merge_symbols("", {}) == []


@deterministic_settings
@given(st.lists(st.text() | st.text(" ▁\nethan.é😀"), max_size=6))
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    ids, offsets = model.encode(texts)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library.encode, texts)
    )


@pytest.mark.parametrize("run", ["a", " ", "-", "=-", "the", "漢"])
def test_encode_matches_sentencepiece_for_long_text_without_word_boundaries(
    model, library, run
):
    text = run * 20_001
    assert model.encode(["", text])[0].tolist() == library.encode(text)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([1, 2, 28705, 229, 153, 132]))
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) or "" for ids in id_lists]


def test_null_lists_and_null_ids_decode_to_empty_strings(model):
    assert model.decode(
        pa.array([None, [], [None, 264, None]], pa.list_(pa.int32()))
    ) == ["", "", "a"]


def test_incorrect_merge_anywhere_in_batch_raises_mismatch_error(
    model_path, monkeypatch
):
    monkeypatch.setattr(pieces, "merge_symbols", lambda word, _: list(word))
    with pytest.raises(LibraryMismatchError):
        PieceModel(Path(model_path).read_bytes()).encode(["", "something"])


def test_edge_case_texts_pass_full_validation(frame, model_path, library):
    docs_df = frame(enumerate(EDGE_CASE_TEXTS), TEXT_SCHEMA)
    encoded_df = pieces.encode_pieces(
        docs_df, model_path, add_end=False, check_every_text=True
    )
    decoded_df = pieces.decode_pieces(encoded_df, model_path, check_every_text=True)
    assert column(decoded_df, "piece_ids", "doc_id") == [
        library.encode(text or "") for text in EDGE_CASE_TEXTS
    ]
