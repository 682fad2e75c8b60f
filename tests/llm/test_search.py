"""Tests for approximate and exact vector search against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tallyhouse.llm import expected_sql, mtree, neighbours, queries, routing, vectors
from tallyhouse.llm.neighbours import PartitionIndex, build_partition_index
from tallyhouse.llm.top_scores import (
    MetricTree,
    RootPage,
    build_metric_tree,
    quantize_embeddings,
)
from tests.llm.corpus import read_table_rows
from tests.support import assert_matches_sql, assert_rows

DOUBLE_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def make_clustered_vectors(n_rows: int, spread: float = 0.1) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=n_rows)] + spread * rng.normal(
        size=(n_rows, 16)
    )


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def cosine(a, b) -> float:
    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))


def brute_force_top_k(rows, query_stride: int, k: int, score_fn) -> list[tuple]:
    results = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in rows if vec_id % query_stride == 0
    }.items():
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def recall(actual, expected) -> float:
    expected_pairs = {(row[0], row[2]) for row in expected}
    return (
        sum((row[0], row[2]) in expected_pairs for row in actual) / len(expected)
        if expected
        else 1.0
    )


def test_approximate_search_has_high_recall_and_exact_cosine_scores(spark, data_dir):
    rows = [
        (vec_id, vector)
        for vec_id, vector in read_table_rows(
            data_dir, "embeddings", "vec_id", "embedding"
        )
        if vec_id is not None
        and vector
        and None not in vector
        and 0 < dot(vector, vector) < math.inf
    ]
    actual = sorted(queries.nearest_neighbours(spark, data_dir).collect())
    expected = brute_force_top_k(rows, 50, 5, cosine)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9
    vectors_by_id = dict(rows)
    for row in actual:
        assert row.score == pytest.approx(
            cosine(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), abs=1e-12
        )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_vectors(2000, spread=0.5)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    knn_graph = routing.neighbour_graph(unit_vectors, 10)
    partition_ids = routing.balanced_partition(
        knn_graph, 10, unit_vectors, np.random.default_rng(0)
    )
    assert (
        190 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 210
    )
    assert (partition_ids[knn_graph] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_need_few_probes_and_probing_all_partitions_is_exact(frame):
    rows = list(enumerate(make_clustered_vectors(2000).tolist()))
    df = frame(rows, DOUBLE_EMBEDDING_SCHEMA)
    index = build_partition_index(df)
    queries_df = df.where("vec_id % 50 = 0")
    expected = brute_force_top_k(rows, 50, 5, cosine)
    assert index.rows.count() == len(rows)
    assert index.probes <= index.router.n_partitions / 5 and index.recall >= 0.97
    assert recall(index.search(queries_df).collect(), expected) >= 0.9
    assert_rows(index.search(queries_df, probes=index.router.n_partitions), expected)


def test_duplicate_vectors_are_sharded_and_ties_break_by_id(frame):
    rows = [
        (vec_id, [0.1] * 16 if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(make_clustered_vectors(1500).tolist())
    ]
    df = frame(rows, DOUBLE_EMBEDDING_SCHEMA)
    index = build_partition_index(df)
    assert (
        index.rows.groupBy("cell", "shard").count().agg({"count": "max"}).first()[0]
        < 200
    )
    nearest_df = index.search(df.where("vec_id = 6")).select("rank", "vec_id")
    assert_rows(nearest_df, enumerate([0, 3, 9, 12, 15], 1))


def test_small_index_returns_all_candidates_and_handles_extreme_magnitudes(frame):
    df = frame(
        [
            (0, [1e200, 0.0]),
            (1, [1e-200, 1e-200]),
            (2, [-3.0, 0.0]),
            (3, [1.0]),
            (4, []),
        ],
        DOUBLE_EMBEDDING_SCHEMA,
    )
    nearest_df = build_partition_index(df).search(df.where("vec_id IN (0, 3)"))
    assert_rows(nearest_df, [(0, 1, 1, 0.5**0.5), (0, 2, 2, -1.0)])


def test_top_inner_products_match_sql(spark, data_dir):
    actual_df = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(actual_df, data_dir, expected_sql.TOP_INNER_PRODUCTS)


def test_search_is_exact_with_small_tiles_varying_norms_and_ties(frame, monkeypatch):
    monkeypatch.setattr(
        vectors, "TILE_NUMBERS", 16 * (16 + 3 * 7 + vectors.ROW_OVERHEAD)
    )
    rng = np.random.default_rng(3)
    points = np.floor(
        make_clustered_vectors(2400) * rng.choice([0, 1, 3, 20], size=(2400, 1))
    ).astype(int)
    points[::3] = points[1]
    rows = list(enumerate(points.tolist()))
    df = frame(rows, INTEGER_EMBEDDING_SCHEMA)
    actual_df = build_metric_tree(df).search(df.where("vec_id % 40 = 0"), k=7)
    assert_rows(actual_df, brute_force_top_k(rows, 40, 7, dot))


def test_scores_beyond_double_precision_stay_exact(frame):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 0])]
    df = frame(
        [*rows, (4, [2**40, 0]), (5, [1, None]), (6, [1])], INTEGER_EMBEDDING_SCHEMA
    )
    assert_rows(build_metric_tree(df).search(df), brute_force_top_k(rows, 1, 20, dot))


@pytest.mark.parametrize(
    ("largest", "n_bytes"), [(127, 1), (128, 2), (32_767, 2), (32_768, 4)]
)
def test_pages_use_smallest_lossless_component_type(largest, n_bytes):
    rows = np.array([[largest], [-largest]])
    stored = rows.astype(
        RootPage(mtree.Sphere(largest), rows, np.zeros(2)).component_type
    )
    assert stored.tolist() == rows.tolist()
    assert stored.itemsize == n_bytes


def test_quantization_rounds_components_down(frame):
    assert_rows(
        quantize_embeddings(
            frame([(1, [-0.001, 0.999, 1.0])], DOUBLE_EMBEDDING_SCHEMA)
        ),
        [(1, [-1, 63, 64])],
    )


class TestTree:
    rows = np.floor(64 * make_clustered_vectors(6000)).astype(np.int64)
    sphere = mtree.Sphere(mtree.row_norms(rows).max())
    pages = mtree.bulk_load(np.arange(len(rows)), rows, rows[0], sphere)

    def beneath(self, page_id: int, router: np.ndarray) -> list[int]:
        """Return the IDs in a page's subtree, validating parent distances and covering radii."""
        page = self.pages[page_id]
        points = self.sphere.points(self.rows)
        assert len(page.ids) <= mtree.PAGE_ENTRIES
        expected_distances = np.linalg.norm(points[page.ids] - router, axis=1)
        assert page.parent_distances == pytest.approx(expected_distances, abs=1e-7)
        if page.children[0] == mtree.NO_CHILD:
            return page.ids.tolist()
        subtree_ids = []
        for entry_id, radius, child in zip(
            page.ids, page.radii, page.children, strict=True
        ):
            child_ids = self.beneath(child, points[entry_id])
            assert (
                np.linalg.norm(points[child_ids] - points[entry_id], axis=1).max()
                <= radius + 1e-7
            )
            subtree_ids += child_ids
        return subtree_ids

    def test_each_row_is_in_one_leaf_and_within_all_ancestor_radii(self):
        root_router = self.sphere.points(self.rows[:1])[0]
        assert sorted(self.beneath(0, root_router)) == list(range(len(self.rows)))

    def test_pruning_skips_most_inner_products_and_preserves_top_k(self):
        total_scored = 0
        for query_id in range(20):
            initial_thresholds = np.array([mtree.NO_SCORE])
            search = mtree.BestFirstSearch(
                np.array([query_id]),
                self.rows[[query_id]],
                initial_thresholds,
                5,
                self.sphere,
            )
            *_, scores = search.run(self.pages, self.rows[0])
            assert (
                sorted(scores)[-5:]
                == sorted(np.delete(self.rows @ self.rows[query_id], query_id))[-5:]
            )
            total_scored += search.n_scored
        assert total_scored < 0.15 * 20 * len(self.rows)


def test_search_probes_more_partitions_until_it_has_k_candidates(frame):
    df = frame(enumerate(make_clustered_vectors(600).tolist()), DOUBLE_EMBEDDING_SCHEMA)
    large_k_index = replace(build_partition_index(df), k=200)
    assert large_k_index.search(df.where("vec_id < 3"), probes=1).count() == 3 * 200


def test_ties_among_many_duplicates_break_by_smallest_id_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(mtree, "MOST_HITS", 300)
    ids = np.arange(3000)[::-1]
    rows = np.ones((3000, 4), np.int64)
    sphere = mtree.Sphere(2)
    search = mtree.BestFirstSearch(
        np.array([1]), rows[:1], np.array([mtree.NO_SCORE]), 3, sphere
    )
    _, result_ids, _ = search.run(mtree.bulk_load(ids, rows, rows[0], sphere), rows[0])
    assert result_ids.tolist() == [0, 2, 3]


def test_block_size_is_limited_by_memory_and_cluster_parallelism():
    query_counts = [40_000, 0, 500]
    shard_counts = [4, 9, 1]
    assert vectors.blocks_per_cell(
        query_counts, shard_counts, most_queries=50_000, cores=4
    ) == [1, 0, 1]
    assert vectors.blocks_per_cell(
        query_counts, shard_counts, most_queries=10_000, cores=4
    ) == [4, 0, 1]
    assert vectors.blocks_per_cell(
        query_counts, shard_counts, most_queries=50_000, cores=32
    ) == [8, 0, 1]
    assert vectors.rows_per_tile(4096) * 4096 <= vectors.TILE_NUMBERS


def test_reranking_in_small_batches_matches_brute_force(monkeypatch):
    monkeypatch.setattr(neighbours, "COSINES_PER_STEP", 1000)
    ids = np.arange(300)
    points = make_clustered_vectors(300)
    batches = list(neighbours._top_k_by_cosine(ids[::10], points[::10], ids, points, 5))
    query_indices, result_ids, _ = map(np.concatenate, zip(*batches, strict=True))
    expected = brute_force_top_k(list(enumerate(points.tolist())), 10, 5, cosine)
    assert len(batches) == 10
    assert list(zip(10 * query_indices, result_ids, strict=True)) == [
        (row[0], row[2]) for row in expected
    ]


def test_all_queries_get_results_when_count_exceeds_batch_size(frame):
    points = np.floor(64 * make_clustered_vectors(2500)).astype(int)
    df = frame(enumerate(points.tolist()), INTEGER_EMBEDDING_SCHEMA)
    scores = points @ points.T
    np.fill_diagonal(scores, mtree.NO_SCORE)
    expected = [
        (query_id, 1, int(query_scores.argmax()), int(query_scores.max()))
        for query_id, query_scores in enumerate(scores)
    ]
    assert_rows(build_metric_tree(df, max_cells=4).search(df, k=1), expected)


@pytest.mark.parametrize("n_rows", [0, 400])
@pytest.mark.parametrize(
    ("build", "kind", "other_kind"),
    [
        (build_partition_index, PartitionIndex, MetricTree),
        (build_metric_tree, MetricTree, PartitionIndex),
    ],
)
def test_save_and_load_preserves_search_results(
    spark, frame, tmp_path, n_rows, build, kind, other_kind
):
    df = frame(
        enumerate(np.floor(64 * make_clustered_vectors(n_rows)).astype(int).tolist()),
        INTEGER_EMBEDDING_SCHEMA,
    )
    index = build(df)
    queries_df = df.where("vec_id % 50 = 0")
    index.save(str(tmp_path))
    assert_rows(
        kind.load(spark, str(tmp_path)).search(queries_df),
        index.search(queries_df).collect(),
    )
    with pytest.raises(FileExistsError):
        index.save(str(tmp_path))
    with pytest.raises(FileNotFoundError, match="holds no whole"):
        other_kind.load(spark, str(tmp_path))
