"""Tests for MinHash, connected components and near-duplicate grouping against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import expected_sql, minhash, near_duplicates, queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import ScratchSpace
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, documents, generate_text
from tests.support import assert_matches_sql, assert_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(
    docs, is_candidate_pair=lambda a, b: True
) -> list[tuple]:
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in docs}
    valid_ids = [
        doc_id
        for doc_id, shingle_set in shingles_by_id.items()
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_ids, 2)
        if is_candidate_pair(a, b)
        and 175 * len(shingles_by_id[a] & shingles_by_id[b])
        >= 75 * (len(shingles_by_id[a]) + len(shingles_by_id[b]))
    ]
    labels = label_connected_components(shingles_by_id, edges)
    return [
        (doc_id, len(shingles_by_id[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, _ in docs
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_duplicate_groups_match_sql(spark, tables):
    assert_matches_sql(
        queries.duplicate_groups(spark, tables), tables, expected_sql.DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("data_dir", ["odd_tables", "empty_tables"], indirect=True)
def test_edge_case_documents_match_brute_force(spark, data_dir):
    assert_rows(
        queries.duplicate_groups(spark, data_dir),
        brute_force_near_duplicates(documents(data_dir)),
    )


def test_shingles_use_ascii_only_lowercasing_and_whitespace_splitting():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB\n",
        "b a",
        "é",
        "É",
        "a b",
        "a b a b a b a b a b",
    ]
    shingle_hashes = minhash.shingle_sets(pa.array(texts), 5)
    assert list(map(len, shingle_hashes)) == [len(shingles(text)) for text in texts]
    for (a, left), (b, right) in combinations(
        zip(texts, shingle_hashes, strict=True), 2
    ):
        assert minhash.intersection_size(left, right) == len(shingles(a) & shingles(b))


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(union):
    hashes = np.random.default_rng(union).integers(
        2**64, size=(400, union), dtype=np.uint64
    )
    full_signatures = minhash.signatures(list(np.sort(hashes)), 128)
    subset_signatures = minhash.signatures(
        list(np.sort(hashes[:, : union * 3 // 4])), 128
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.02
    )
    assert np.isin(full_signatures[0], hashes[0]).all()


def test_connected_components_handles_long_chains_and_large_stars(spark, frame):
    rng = random.Random(1)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = [*pairwise(nodes[:100]), *pairwise(sorted(nodes[100:200]))]
    edges += [(max(nodes[200:600]), node) for node in nodes[200:600]]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)]
    expected = [
        (node, label)
        for node, label in label_connected_components(nodes, edges).items()
        if node != label
    ]
    with ScratchSpace(spark, "test") as scratch:
        assert_rows(
            connected_components(frame(edges * 2, "a long, b long"), scratch), expected
        )


def test_skewed_buckets_and_threshold_boundary_match_brute_force_without_broadcast(
    spark, frame, monkeypatch
):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    texts = [original] * 150 + [
        edited(rng, original, rng.randint(1, 8)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    texts += [
        make_numbered_words(1000 + 10 * step, 1100 + 10 * step) for step in range(12)
    ]
    texts += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(200, 304),
        make_numbered_words(200, 278),
    ]
    docs = list(zip(rng.sample(range(9999), len(texts)), texts, strict=True))
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            near_duplicate_groups(frame(docs, TEXT_SCHEMA)),
            brute_force_near_duplicates(docs),
        )


def test_finds_all_matches_in_bucket_with_dissimilar_centre(frame):
    rng = random.Random(6)
    shared_prefix = generate_text(rng, 80)
    texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(12, 50))}" for _ in range(40)
    ]
    texts += [edited(rng, text, rng.randint(1, 4)) for text in texts * 2]
    (buckets,) = minhash.band_keys(minhash.shingle_sets(pa.array(texts), 5), 1, 1).T
    docs = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        frame(docs, TEXT_SCHEMA), SimilarityConfig(bands=1, rows_per_band=1)
    )
    actual_labels, bucket_labels, exact_labels = (
        {row[0]: row[2] for row in rows}
        for rows in (
            groups_df.collect(),
            brute_force_near_duplicates(docs, lambda a, b: buckets[a] == buckets[b]),
            brute_force_near_duplicates(docs),
        )
    )
    assert all(
        actual_labels[doc_id] == actual_labels[label]
        for doc_id, label in bucket_labels.items()
    )
    assert all(
        exact_labels[doc_id] == exact_labels[label]
        for doc_id, label in actual_labels.items()
    )
    assert (
        len({label for doc_id, label in bucket_labels.items() if doc_id != label}) > 20
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame):
    text = make_numbered_words(0, 50)
    expected = [
        ("a", 1, text),
        ("b", 5, None),
        ("c", 6, None),
        ("d", None, text),
        ("e", 7, "alone"),
    ]
    duplicates = [
        expected[0],
        ("f", 2, text.upper()),
        ("g", 3, text + " more"),
        expected[4],
    ]
    docs_df = frame([*duplicates, *expected], "kept string, doc_id long, text string")
    assert_rows(drop_near_duplicates(docs_df), expected)
