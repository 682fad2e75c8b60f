"""Shared vector search utilities: validating vectors and cogrouping queries and rows into tiles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import uniform_draw
from tallyhouse.functions.sql import exprs, is_finite, literal, aliased_columns
from tallyhouse.llm.batches import Columns, arrow_schema, record_batch, run_starts
from tallyhouse.operators.ranking import first_per_key, top_k_per_key
from tallyhouse.session import distribute_package

# Approximate number of values on each side of a tile (32 MB as doubles). Each side is replicated
# once per tile it belongs to, so larger tiles reduce shuffle volume.
TILE_NUMBERS = 1 << 22
# Per-row overhead on top of the vector components, measured in values.
ROW_OVERHEAD = 16
# Minimum size when query blocks are shrunk to keep otherwise idle cores busy.
MIN_QUERIES_PER_BLOCK = 1024


def finite_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of rows with a non-null id and only finite components."""
    is_valid = f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite('x')})"
    return rows.selectExpr("bigint(vec_id)", "embedding").where(is_valid)


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension and its row count. Ties go to the larger dimension."""
    counts = vectors.groupBy(*aliased_columns(dimension="size(embedding)")).count()
    return tuple(
        counts.orderBy("count", "dimension", ascending=False).first() or (0, 0)
    )


def deduplicate_queries(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter queries to the given dimension and deduplicate by id, keeping the smallest vector."""
    return first_per_key(
        vectors.where(f"size(embedding) = {dimension}"), ["vec_id"], ["embedding"]
    )


def sample_vectors(
    vectors: DataFrame, size: int, dimension: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors for a deterministic, hash-based sample of ``size`` out of ``n_rows``.

    Rows are prefiltered within each task, so only a modest oversample is transferred.
    """
    fraction = (2 * size + 100) / max(1, n_rows)
    with_draws = vectors.withColumns(exprs(draw=uniform_draw(0, "vec_id", "embedding")))
    sample = (
        with_draws.where(f"draw < {literal(fraction)}")
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), to_matrix(sample["embedding"], dimension)


def to_matrix(lists: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), dimension)


def chunk_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of length ``size`` (at least 1) that cover ``count`` items."""
    size = max(1, size)
    return (slice(start, start + size) for start in range(0, count, size))


def rows_per_tile(values_per_row: int) -> int:
    """Return how many rows of the given width fit on one side of a tile."""
    return max(1, TILE_NUMBERS // (values_per_row + ROW_OVERHEAD))


def with_shards(
    rows: DataFrame, sizes: Sequence[int], dimension: int
) -> tuple[DataFrame, list[int]]:
    """Hash-partition each ``cell`` of materialized rows into shards by ``slot``.

    Returns the rows with a ``shard`` column, and the shard count per cell. No shard is much larger
    than one side of a tile or the average cell, so skew from duplicates cannot overload a task.
    """
    shard_size = max(
        1, min(rows_per_tile(dimension), 1.5 * sum(sizes) / max(1, len(sizes)))
    )
    shards = [math.ceil(size / shard_size) for size in sizes]
    return (
        rows.withColumns(
            exprs(shard=f"int(pmod(xxhash64(slot), {_lookup_by_cell(shards)}))")
        ),
        shards,
    )


def search_tiles(
    shards: DataFrame,
    shards_per_cell: Sequence[int],
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    dimension: int,
    k: int,
) -> DataFrame:
    """Call ``search`` on each shard with each block of queries whose ``cells`` include its cell.

    ``search`` yields up to ``k`` hits per query, matching ``schema``. Both inputs and the output of
    each tile are bounded in size, and neither the rows nor the queries are broadcast.
    """
    spark = shards.sparkSession
    distribute_package(spark)
    tile_keys = ["cell", "shard", "block"]
    hit_schema = arrow_schema(schema)
    visits = queries.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
    blocks = blocks_per_cell(
        cell_sizes(visits, len(shards_per_cell)),
        shards_per_cell,
        most_queries=rows_per_tile(dimension + k * len(hit_schema)),
        cores=spark.sparkContext.defaultParallelism,
    )
    query_blocks = visits.withColumns(
        exprs(block=f"int(pmod(xxhash64(vec_id), {_lookup_by_cell(blocks)}))")
    )

    def search_tile(rows: pa.Table, query_block: pa.Table) -> pa.Table:
        results = search(rows, query_block) if len(rows) and len(query_block) else []
        return pa.Table.from_batches(
            [record_batch(hits, hit_schema) for hits in results], hit_schema
        )

    return (
        _replicate_rows(shards, blocks, "block")
        .groupBy(tile_keys)
        .cogroup(
            _replicate_rows(query_blocks, shards_per_cell, "shard").groupBy(tile_keys)
        )
        .applyInArrow(search_tile, schema)
    )


def blocks_per_cell(
    visits: Sequence[int], shards: Sequence[int], most_queries: int, cores: int
) -> list[int]:
    """Return the fewest blocks for each cell's ``visits`` that still give every core a tile."""
    per_core = (
        sum(n * n_shards for n, n_shards in zip(visits, shards, strict=True)) / cores
    )
    block_size = min(most_queries, max(MIN_QUERIES_PER_BLOCK, per_core))
    return [math.ceil(n / block_size) for n in visits]


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores. Ties go to the smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    starts = run_starts(query_ids[order])
    ranks = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[ranks < k]


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, with a 1-based ``rank`` as the second column."""
    top_hits = top_k_per_key(hits, ["query_id"], ["score DESC", "vec_id"], k, "rank")
    return top_hits.selectExpr("query_id", "rank", "* EXCEPT (query_id, rank)")


def cell_sizes(rows: DataFrame, n_cells: int) -> list[int]:
    """Return the row count of each ``cell``."""
    sizes = dict(rows.groupBy("cell").count().collect())
    return [sizes.get(cell, 0) for cell in range(n_cells)]


def _lookup_by_cell(values: Sequence[int]) -> str:
    return f"array({', '.join(map(str, values or [0]))})[cell]"


def _replicate_rows(
    rows: DataFrame, copies_per_cell: Sequence[int], number: str
) -> DataFrame:
    copies_expr = _lookup_by_cell(copies_per_cell)
    return rows.where(f"{copies_expr} > 0").selectExpr(
        "*", f"explode(sequence(0, {copies_expr} - 1)) AS {number}"
    )
