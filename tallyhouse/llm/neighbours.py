"""Approximate nearest neighbour search by cosine similarity over learned partitions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs
from tallyhouse.llm import vectors
from tallyhouse.llm.batches import Columns, map_batches, with_computed_columns
from tallyhouse.llm.files import load_index, save_index
from tallyhouse.llm.routing import Router, learn_router
from tallyhouse.session import checkpoint_dataframe

INDEX_KIND = "partition-index"
HIT_SCHEMA = "query_id long, vec_id long, score double"
SAMPLE_ROWS_PER_PARTITION = 32
# Well above the rounding error of a matrix product, which varies from row to row.
ROUNDING_TOLERANCE = 1e-9
COSINES_PER_STEP = 1 << 22
PAIRS_PER_CHUNK = 8192


@dataclass(frozen=True)
class PartitionIndex:
    """An index that assigns each valid row to the router's most probable partition.

    ``probes`` is the number of partitions searched per query. ``recall`` is the recall at that
    setting, measured on held-out rows against a brute-force search of all rows.
    """

    rows: DataFrame
    rows_per_partition: list[int]
    shards_per_partition: list[int]
    router: Router
    dimension: int
    k: int
    probes: int
    recall: float

    def search(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

        Queries follow the same schema and validity rules as indexed rows. The score is the exact
        cosine similarity in double precision, and ties go to the smaller id. Queries are
        deduplicated by id and never match their own id.
        """
        route_fn = partial(
            _route_queries,
            router=self.router,
            probes=probes or self.probes,
            sizes=np.array(self.rows_per_partition),
            k=self.k,
        )
        unique_queries = vectors.deduplicate_queries(
            _nonzero_vectors(queries), self.dimension
        )
        routed = checkpoint_dataframe(
            with_computed_columns(
                unique_queries, "embedding", route_fn, "cells array<int>"
            )
        )
        rerank_fn = partial(_rerank, dimension=self.dimension, k=self.k)
        hits = vectors.search_tiles(
            self.rows,
            self.shards_per_partition,
            routed,
            rerank_fn,
            HIT_SCHEMA,
            self.dimension,
            self.k,
        )
        return vectors.rank_hits(hits, self.k)

    def save(self, folder: str) -> None:
        """Write the index into a new folder, so that later sessions can search it."""
        metadata = {**vars(self), "router": vars(self.router)}
        save_index(folder, INDEX_KIND, metadata.pop("rows"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PartitionIndex:
        """Load an index written by ``save``. It returns the same results as the original."""
        rows, metadata = load_index(spark, folder, INDEX_KIND)
        router_params = metadata.pop("router")
        biases = np.array(router_params["biases"])
        weights = np.array(router_params["weights"]).reshape(
            metadata["dimension"], len(biases)
        )
        return cls(rows=rows, router=Router(weights, biases), **metadata)


def build_partition_index(
    rows: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    training_rows: int = 16_384,
    held_out_rows: int = 512,
    max_partitions: int = 256,
) -> PartitionIndex:
    """Build a ``k``-nearest-neighbour index over rows of ``vec_id`` and ``embedding``.

    The router is trained on a sample of at most ``training_rows``. Up to ``held_out_rows`` others
    are searched by brute force against all rows, and the index uses the fewest probes that reach
    ``target_recall`` on them. Clustered vectors need few probes; unstructured ones need many.

    Rows are skipped if their id is null, or if their vector is null, zero, contains a null or
    non-finite component, or differs from the most common dimension. Duplicate rows are all indexed.
    Other columns are ignored, and an empty index returns no hits.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and target_recall above 0 and at most 1")
    dimension, n_rows = vectors.most_common_dimension(_nonzero_vectors(rows))
    valid_rows = _nonzero_vectors(rows).where(f"size(embedding) = {dimension}")
    ids, sample = vectors.sample_vectors(
        valid_rows, training_rows + held_out_rows, dimension, n_rows
    )
    n_held_out = min(held_out_rows, len(ids) // 4)
    training_vectors = np.unique(
        _unit_vectors(sample[n_held_out:][:training_rows]), axis=0
    )
    trainable_partitions = len(training_vectors) // max(
        SAMPLE_ROWS_PER_PARTITION, 4 * k
    )
    router = learn_router(
        training_vectors,
        max(1, min(max_partitions, math.isqrt(n_rows) // 2, trainable_partitions)),
    )

    assigned = with_computed_columns(
        valid_rows, "embedding", partial(_assign_partitions, router=router), "cell int"
    )
    indexed = checkpoint_dataframe(
        assigned.withColumns(exprs(slot="monotonically_increasing_id()"))
    )
    probes, recall = router.n_partitions, 1.0
    if router.n_partitions > 1 and n_held_out:
        recall_curve = _recall_by_probes(
            indexed, router, ids[:n_held_out], sample[:n_held_out], k
        )
        probes = 1 + int(recall_curve.searchsorted(target_recall))
        recall = float(recall_curve[probes - 1])
    sizes = vectors.cell_sizes(indexed, router.n_partitions)
    sharded, shards = vectors.with_shards(indexed, sizes, dimension)
    return PartitionIndex(
        sharded.drop("slot"), sizes, shards, router, dimension, k, probes, recall
    )


def _recall_by_probes(
    indexed: DataFrame, router: Router, ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the recall when probing each query's top 1, 2, ... partitions."""
    ids, first_idx = np.unique(ids, return_index=True)
    queries = queries[first_idx]

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            row_ids = batch["vec_id"].to_numpy()
            rows = vectors.to_matrix(batch["embedding"], queries.shape[1])
            for query_idx, row_idx, scores in _top_k_by_cosine(
                ids, queries, row_ids, rows, k
            ):
                yield ids[query_idx], row_ids[row_idx], scores, batch["cell"].take(
                    row_idx
                )

    candidates = map_batches(indexed, brute_force_search, f"{HIT_SCHEMA}, cell int")
    ground_truth = vectors.rank_hits(candidates, k).toArrow()
    partition_ranks = router.most_probable(_unit_vectors(queries)).argsort(axis=1)
    probe_ranks = partition_ranks[
        ids.searchsorted(ground_truth["query_id"].to_numpy()),
        ground_truth["cell"].to_numpy(),
    ]
    if not len(probe_ranks):
        return np.ones(router.n_partitions)
    return np.bincount(probe_ranks, minlength=router.n_partitions).cumsum() / len(
        probe_ranks
    )


def _nonzero_vectors(rows: DataFrame) -> DataFrame:
    return vectors.finite_vectors(rows).where("exists(embedding, x -> x != 0)")


def _assign_partitions(lists: pa.Array, router: Router) -> Columns:
    return [
        router.partition_of(
            _unit_vectors(vectors.to_matrix(lists, len(router.weights)))
        )
    ]


def _route_queries(
    lists: pa.Array, router: Router, probes: int, sizes: np.ndarray, k: int
) -> Columns:
    """Return each query's top ``probes`` partitions, extended to cover ``k`` other rows."""
    probe_order = router.most_probable(
        _unit_vectors(vectors.to_matrix(lists, len(router.weights)))
    )
    min_probes = 1 + (sizes[probe_order].cumsum(axis=1) <= k).sum(axis=1)
    return [
        [
            partitions[: max(probes, n)]
            for partitions, n in zip(probe_order.tolist(), min_probes, strict=True)
        ]
    ]


def _rerank(
    rows: pa.Table, queries: pa.Table, dimension: int, k: int
) -> Iterator[Columns]:
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix, row_matrix = (
        vectors.to_matrix(table["embedding"], dimension) for table in (queries, rows)
    )
    for query_idx, row_idx, scores in _top_k_by_cosine(
        query_ids, query_matrix, row_ids, row_matrix, k
    ):
        yield query_ids[query_idx], row_ids[row_idx], scores


def _top_k_by_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, row indices and cosine scores for each query's ``k`` nearest rows.

    A matrix product selects candidates for each chunk of queries. These are then rescored pair by
    pair, so that identical vectors get identical scores regardless of their position.
    """
    retained_idx = _limit_duplicate_vectors(row_ids, rows, k)
    row_ids = row_ids[retained_idx]
    rows = _rescale_rows(rows[retained_idx])
    row_norms = _lengths(rows)
    kth = max(0, len(rows) - k)
    unit_rows = rows / row_norms[:, None]
    for query_slice in vectors.chunk_slices(
        len(queries), COSINES_PER_STEP // len(rows)
    ):
        query_chunk = _rescale_rows(queries[query_slice])
        approx_scores = _unit_vectors(query_chunk) @ unit_rows.T
        not_self = query_ids[query_slice, None] != row_ids
        approx_scores[~not_self] = -np.inf
        min_scores = (
            np.partition(approx_scores, kth, axis=1)[:, [kth]] - ROUNDING_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(not_self & (approx_scores >= min_scores))
        scores = np.empty(len(query_idx))
        for pair_slice in vectors.chunk_slices(len(query_idx), PAIRS_PER_CHUNK):
            scores[pair_slice] = (
                query_chunk[query_idx[pair_slice]] * rows[row_idx[pair_slice]]
            ).sum(axis=1)
        scores /= _lengths(query_chunk)[query_idx] * row_norms[row_idx]
        top_k = vectors.top_k_per_query(query_idx, row_ids[row_idx], scores, k)
        yield query_slice.start + query_idx[top_k], retained_idx[
            row_idx[top_k]
        ], scores[top_k]


def _limit_duplicate_vectors(ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Return row indices for the ``k + 1`` smallest ids per vector; no others can rank in top k."""
    ids_by_vector, retained_idx = defaultdict(set), []
    for idx in ids.argsort().tolist():
        seen_ids = ids_by_vector[rows[idx].tobytes()]
        seen_ids.add(ids.item(idx))
        if len(seen_ids) <= k + 1:
            retained_idx.append(idx)
    return np.array(retained_idx)


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale rows, as doubles, by a power of two. This preserves cosines and keeps squares in range."""
    doubles = rows.astype(np.float64)
    return np.ldexp(
        doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True, initial=0))[1]
    )


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _unit_vectors(rows: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(rows)
    return scaled / _lengths(scaled)[:, None]
