"""Exact top-k maximum inner product search over a distributed M-tree.

The root page is small and shipped to every task. Each root entry points to a cell of rows, stored
as one subtree per shard in a DataFrame of pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.llm import mtree, vectors
from tallyhouse.llm.batches import (
    Columns,
    arrow_schema,
    sizes_to_offsets,
    map_batches,
    record_batch,
    with_computed_columns,
)
from tallyhouse.llm.files import load_index, save_index
from tallyhouse.session import checkpoint_dataframe

INDEX_KIND = "metric-tree"
PAGE_SCHEMA = (
    "cell int, shard int, page int, ids array<long>, rows binary, "
    "parent_distances array<double>, radii array<double>, children array<long>"
)
VISIT_SCHEMA = "vec_id long, embedding array<long>, floor long, cells array<int>"
HIT_SCHEMA = "query_id long, vec_id long, score long"
SQUARED_NORM = "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x)"
# Keeping squared norms below this limit ensures that inner products fit in 64 bits.
MAX_SQUARED_NORM = 2**62
MIN_CELLS = 16
SAMPLE_ROWS_PER_CELL = 8
# Number of queries batched into one subtree traversal.
QUERIES_PER_TRAVERSAL = 1024


def quantize_embeddings(rows: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantizing each component x to floor(scale * double(x)).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    quantize_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return vectors.finite_vectors(rows).withColumns(exprs(embedding=quantize_expr))


@dataclass(frozen=True)
class RootPage:
    """The routing vector and covering radius of each cell."""

    sphere: mtree.Sphere
    rows: np.ndarray
    radii: np.ndarray

    @property
    def dimension(self) -> int:
        return self.rows.shape[1]

    @property
    def component_type(self) -> np.dtype:
        """The storage dtype for components: the narrowest integer that holds the maximum norm."""
        return np.min_scalar_type(-1 - math.ceil(self.sphere.longest)).newbyteorder("<")

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        scores = queries.astype(np.float64) @ self.rows.astype(np.float64).T
        return self.sphere.query_distances(scores, mtree.row_norms(queries)[:, None])

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within each cell's covering radius."""
        min_dists = np.maximum(
            0, self.query_distances(queries) - self.radii - mtree.DISTANCE_TOLERANCE
        )
        scale = np.maximum(mtree.row_norms(queries), 1)[:, None] * self.sphere.longest
        return scale * (1 + mtree.DISTANCE_TOLERANCE - min_dists**2 / 2)


@dataclass(frozen=True)
class MetricTree:
    """An M-tree index made up of a root page and subtree ``pages`` with schema ``PAGE_SCHEMA``."""

    root: RootPage
    pages: DataFrame
    shards_per_cell: list[int]

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Each query searches its nearest cell first. The ``k``-th score from that cell is then used
        to prune other cells by covering radius, and to prune pages within the remaining cells.

        Queries use the same schema and validity rules as indexed rows, and are deduplicated by id.
        Ties go to the smaller id. Rows with the query's own id are excluded from its results.
        """
        if k < 1:
            raise ValueError("k must be positive")
        deduped = vectors.deduplicate_queries(
            _filter_by_max_norm(queries), self.root.dimension
        )
        assign = partial(_nearest_cell, root=self.root)
        assigned = checkpoint_dataframe(
            with_computed_columns(deduped, "embedding", assign, "home int")
        )
        initial_visits = assigned.selectExpr(
            "vec_id", "embedding", "bigint(NULL) AS floor", "array(home) AS cells"
        )
        initial_hits = checkpoint_dataframe(
            vectors.rank_hits(self._visit(initial_visits, k), k)
        )

        thresholds = initial_hits.where(f"rank = {k}").select(
            *aliased_columns(vec_id="query_id", floor="score")
        )
        route = partial(_find_candidate_cells, root=self.root)
        remaining_visits = map_batches(
            assigned.join(thresholds, "vec_id", "left"), route, VISIT_SCHEMA
        )
        remaining_hits = self._visit(checkpoint_dataframe(remaining_visits), k)
        return vectors.rank_hits(initial_hits.drop("rank").union(remaining_hits), k)

    def save(self, folder: str) -> None:
        """Write the tree to a new folder so that later sessions can search it."""
        metadata = {
            "longest": self.root.sphere.longest,
            "dimension": self.root.dimension,
            "routers": self.root.rows,
            "radii": self.root.radii,
            "shards_per_cell": self.shards_per_cell,
        }
        save_index(folder, INDEX_KIND, self.pages, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MetricTree:
        """Load a tree written by ``save``. It returns the same results as the original."""
        pages, metadata = load_index(spark, folder, INDEX_KIND)
        radii = np.array(metadata["radii"])
        routers = np.array(metadata["routers"], np.int64).reshape(
            len(radii), metadata["dimension"]
        )
        root = RootPage(mtree.Sphere(metadata["longest"]), routers, radii)
        return cls(root, pages, metadata["shards_per_cell"])

    def _visit(self, queries: DataFrame, k: int) -> DataFrame:
        search = partial(_search_subtree, root=self.root, k=k)
        return vectors.search_tiles(
            self.pages,
            self.shards_per_cell,
            queries,
            search,
            HIT_SCHEMA,
            self.root.dimension,
            k,
        )


def build_metric_tree(rows: DataFrame, max_cells: int = 1024) -> MetricTree:
    """Build an M-tree index over rows with a ``vec_id`` and an integer ``embedding``.

    Up to ``max_cells`` routing vectors are chosen for the root from a sample of
    ``SAMPLE_ROWS_PER_CELL`` rows per cell. The choice affects search speed but never the results.

    Rows are dropped if the id is null, or if the vector is null, contains a null, does not have the
    most common dimension, or has a norm large enough to overflow scores. Zero vectors and duplicate
    rows are all indexed. Other columns are ignored. Searching an empty tree returns no hits.
    """
    dimension, n_rows = vectors.most_common_dimension(_filter_by_max_norm(rows))
    valid_rows = checkpoint_dataframe(
        _filter_by_max_norm(rows).where(f"size(embedding) = {dimension}")
    )
    sphere = mtree.Sphere(
        math.sqrt(
            valid_rows.selectExpr(f"greatest(max({SQUARED_NORM}), 1D)").first()[0]
        )
    )
    n_cells = min(
        max_cells, max(MIN_CELLS, math.ceil(n_rows / vectors.rows_per_tile(dimension)))
    )
    _, sample = vectors.sample_vectors(
        valid_rows, n_cells * SAMPLE_ROWS_PER_CELL, dimension, n_rows
    )
    routers = sample[mtree.farthest_point_sample(sphere.points(sample), n_cells)]

    assign = partial(_assign_cells, routers=routers, sphere=sphere)
    assigned = with_computed_columns(
        valid_rows, "embedding", assign, "cell int, distance double"
    )
    with_slots = checkpoint_dataframe(
        assigned.withColumns(exprs(slot="monotonically_increasing_id()"))
    )
    radii = dict(with_slots.groupBy("cell").max("distance").collect())
    root = RootPage(
        sphere, routers, np.array([radii.get(cell, 0) for cell in range(len(routers))])
    )

    sizes = vectors.cell_sizes(with_slots, len(routers))
    sharded, shards_per_cell = vectors.with_shards(with_slots, sizes, dimension)
    shards = sharded.groupBy("cell", "shard")
    schema = arrow_schema(PAGE_SCHEMA)
    pages = shards.applyInArrow(
        lambda shard: _bulk_load_subtree(shard, root, schema), PAGE_SCHEMA
    )
    return MetricTree(root, checkpoint_dataframe(pages), shards_per_cell)


def _filter_by_max_norm(rows: DataFrame) -> DataFrame:
    typed_rows = rows.selectExpr("bigint(vec_id)", "CAST(embedding AS array<long>)")
    return typed_rows.where(
        f"vec_id IS NOT NULL AND {SQUARED_NORM} < {MAX_SQUARED_NORM}"
    )


def _assign_cells(
    lists: pa.Array, routers: np.ndarray, sphere: mtree.Sphere
) -> Columns:
    cosines = (
        sphere.points(vectors.to_matrix(lists, routers.shape[1]))
        @ sphere.points(routers).T
    )
    return cosines.argmax(axis=1), mtree.chord_distances(cosines.max(axis=1))


def _nearest_cell(lists: pa.Array, root: RootPage) -> Columns:
    return [
        root.query_distances(vectors.to_matrix(lists, root.dimension)).argmin(axis=1)
    ]


def _find_candidate_cells(
    batches: Iterator[pa.RecordBatch], root: RootPage
) -> Iterator[Columns]:
    """Yield each query with the cells that could score at least ``floor``, excluding ``home``."""
    for batch in filter(len, batches):
        upper_bounds = root.ceilings(
            vectors.to_matrix(batch["embedding"], root.dimension)
        )
        is_candidate = (
            upper_bounds >= batch["floor"].fill_null(mtree.NO_SCORE).to_numpy()[:, None]
        )
        is_candidate[np.arange(len(batch)), batch["home"].to_numpy()] = False
        offsets = sizes_to_offsets(is_candidate.sum(axis=1))
        cells = np.nonzero(is_candidate)[1]
        candidate_cells = pa.LargeListArray.from_arrays(offsets, cells)
        yield batch["vec_id"], batch["embedding"], batch["floor"], candidate_cells


def _bulk_load_subtree(shard: pa.Table, root: RootPage, schema: pa.Schema) -> pa.Table:
    shard = shard.sort_by("slot")
    cell = shard["cell"][0].as_py()
    shard_id = shard["shard"][0].as_py()
    rows = vectors.to_matrix(shard["embedding"], root.dimension)
    pages = mtree.bulk_load(
        shard["vec_id"].to_numpy(), rows, root.rows[cell], root.sphere
    )
    page_rows = [
        (cell, shard_id, i, *_serialize_page(page, root))
        for i, page in enumerate(pages)
    ]
    return pa.table(record_batch(list(zip(*page_rows, strict=True)), schema))


def _serialize_page(page: mtree.Page, root: RootPage) -> tuple:
    row_bytes = page.rows.astype(root.component_type).tobytes()
    return page.ids, row_bytes, page.parent_distances, page.radii, page.children


def _deserialize_pages(stored: pa.Table, root: RootPage) -> Iterator[mtree.Page]:
    columns = ["rows", "ids", "parent_distances", "radii", "children"]
    for row_bytes, *lists in zip(
        *stored.sort_by("page").select(columns).columns, strict=True
    ):
        ids, *routing_fields = (list_scalar.values.to_numpy() for list_scalar in lists)
        rows = np.frombuffer(row_bytes.as_py(), root.component_type)
        yield mtree.Page(ids, rows.reshape(len(ids), root.dimension), *routing_fields)


def _search_subtree(
    stored: pa.Table, queries: pa.Table, root: RootPage, k: int
) -> Iterator[Columns]:
    pages = list(_deserialize_pages(stored, root))
    router = root.rows[stored["cell"][0].as_py()]
    ids = queries["vec_id"].to_numpy()
    embeddings = vectors.to_matrix(queries["embedding"], root.dimension)
    thresholds = queries["floor"].fill_null(mtree.NO_SCORE).to_numpy()
    for chunk in vectors.chunk_slices(len(ids), QUERIES_PER_TRAVERSAL):
        search = mtree.BestFirstSearch(
            ids[chunk], embeddings[chunk], thresholds[chunk], k, root.sphere
        )
        yield search.run(pages, router)
