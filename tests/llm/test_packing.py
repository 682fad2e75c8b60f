"""Tests for packing documents into sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    padded_sequences,
)
from tests.llm.corpus import documents, library_ids
from tests.support import assert_rows, get_final_plan


def get_validated_sequence_sizes(pieces, capacity: int) -> list[int]:
    """Return each sequence's size, asserting that its pieces are contiguous and within capacity."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values(), default=0) <= capacity
    return list(sizes.values())


@pytest.fixture
def docs_of(frame):
    """Return a factory for single-partition DataFrames of documents with token IDs 1..size."""

    def make_docs(sizes):
        rows = [
            (doc_id, np.arange(1, size + 1, dtype="<u4").tobytes())
            for doc_id, size in enumerate(sizes)
        ]
        return frame(rows, "doc_id long, token_ids binary").coalesce(1)

    return make_docs


def test_packs_each_token_once_with_at_most_one_partial_sequence(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(size < 2048 for size in get_validated_sequence_sizes(pieces, 2048)) <= 1
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for (doc_id, text), n_copies in Counter(documents(data_dir)).items():
        ids = np.array([*library_ids(text), 1], "<u4")
        coverage = np.zeros(len(ids), int)
        for piece in pieces_by_doc.pop(doc_id):
            span = slice(piece.start, piece.start + piece.length)
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[span]),
            )
            coverage[span] += 1
        assert (coverage == n_copies).all()
    assert not pieces_by_doc


def test_packer_minimizes_sum_of_squares_and_breaks_ties_by_fullest_sequence():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(20)

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for size in rng.choices(range(1, 20), k=2000):
        candidate_levels = [
            level for level in range(21 - size) if level == 0 or packer.counts[level]
        ]
        min_cost, negated_level = min(
            (compute_placement_cost(level, size), -level) for level in candidate_levels
        )
        assert packer.best_level(size) == -negated_level
        list(packer.add(Piece(0, size, 0, np.zeros(size))))
        assert (packer.counts**2).sum() == min_cost


def test_packs_densely_without_splitting_when_top_up_is_disabled(docs_of):
    sizes = random.Random(3).choices(range(1, 60), k=3000)
    pieces = pack_documents(docs_of(sizes), capacity=100, top_up=False).collect()
    assert len(pieces) == len(sizes)
    assert sum(sizes) > 0.99 * 100 * len(get_validated_sequence_sizes(pieces, 100))


@pytest.mark.parametrize(("max_open", "sequences"), [(4096, 60), (5, 60), (1, 100)])
def test_top_up_splits_documents_too_large_to_share_a_sequence(
    docs_of, max_open, sequences
):
    pieces = pack_documents(
        docs_of([60] * 100), capacity=100, max_open=max_open
    ).collect()
    sizes = get_validated_sequence_sizes(pieces, 100)
    assert (len(sizes), sum(sizes)) == (sequences, 6000)


def test_exact_multiples_of_capacity_pack_without_empty_pieces_or_shuffle(docs_of):
    pieces_df = pack_documents(docs_of([16, 0, 8]), capacity=8)
    assert_rows(
        pieces_df.select("doc_id", "start", "length"), [(0, 0, 8), (0, 8, 8), (2, 0, 8)]
    )
    assert "Exchange" not in get_final_plan(pieces_df)


@pytest.mark.parametrize(
    ("sizes", "ids"), [([3, 1], [1, 2, 3, 1]), ([3, 2], [1, 2, 3, 1, 2, 300, 300, 300])]
)
def test_sequences_are_padded_unless_length_is_a_power_of_two(docs_of, sizes, ids):
    sequences_df = padded_sequences(
        pack_documents(docs_of(sizes), 8), capacity=8, pad_id=300
    )
    assert_rows(sequences_df, [(0, sum(sizes), [0, 3], np.array(ids, "<u4").tobytes())])
