"""Top-k rows per key, global top-k, and row indexing within groups.

``order_by`` lists SQL expressions, each optionally followed by ``DESC``; null is the lowest value.
It should break all ties between distinct rows, so results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import exprs, identifier, aliased_columns
from tallyhouse.session import checkpoint_dataframe


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key costs ``k`` rows per input task.
    """
    window = f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {', '.join(order_by)}"
    return df.withColumn(rank_col, F.expr(f"row_number() OVER ({window})")).where(
        f"{rank_col} <= {k}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_k_overall(
    df: DataFrame, order_by: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1. Each task keeps only its local top ``k``."""
    top_df = df.orderBy(*map(_parse_sort_column, order_by)).limit(k)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS {rank_col}", "*"
    )


def with_group_index(
    df: DataFrame, group_col: str, value_col: str, index_col: str
) -> DataFrame:
    """Index each group's distinct values from 0 in ascending order, for groups of any size.

    Rows are range-partitioned and sorted. Each partition numbers its rows locally, offset by the
    group's row count in earlier partitions. Range bounds are sampled, so a checkpoint is needed to
    keep them stable.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(group_col, value_col)
        .sortWithinPartitions(group_col, value_col)
        .withColumns(
            exprs(_range="spark_partition_id()", _id="monotonically_increasing_id()")
        )
    )
    offset_expr = f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY _range) - _size"
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(*aliased_columns(_size="count(*)", _first_id="min(_id)"))
        .withColumns(exprs(_earlier_rows=offset_expr))
    )
    joined_df = partitioned_df.join(offsets_df, [group_col, "_range"])
    return joined_df.selectExpr(
        *df.columns, f"_earlier_rows + _id - _first_id AS {index_col}"
    )


def _parse_sort_column(term: str) -> Column:
    column = F.expr(term.removesuffix(" DESC"))
    return column.desc() if term.endswith(" DESC") else column
