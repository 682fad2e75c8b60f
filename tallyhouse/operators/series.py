"""Ordered per-key computations that a single window function cannot express or run safely."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.functions.arrays import scan
from tallyhouse.functions.sql import exprs, aliased_columns

SEQUENCE_BLOCK_SIZE = 4096


def collect_daily_series(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Collect each key's remaining columns into a ``series`` array sorted by ``day_col``.

    Intended for panel data with one row per key and day, where the array length is bounded by the
    date range regardless of table size.
    """
    fields = [day_col, *(name for name in df.columns if name not in (*keys, day_col))]
    series_expr = f"sort_array(collect_list(struct({', '.join(fields)})))"
    return df.groupBy(*keys).agg(*aliased_columns(series=series_expr))


def with_daily_state(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    output_col: str,
    start: str,
    step: str,
    taken: Literal["before", "after"],
) -> DataFrame:
    """Add a running state column to panel data, computed from the previous day's state.

    ``start`` is the initial state and may reference the whole ``series``. ``step`` computes the
    next state from ``{state}`` and the current row ``item``. ``taken`` selects whether each row
    gets the state before or after its own update. The result stays partitioned by ``keys``, so
    downstream windows need no additional shuffle.
    """
    slice_start = {"before": 1, "after": 2}[taken]
    states = f"slice({scan('series', start, step)}, {slice_start}, size(series))"
    unpacked_cols = [
        column if column in keys else f"_day.{column}" for column in df.columns
    ]
    return (
        collect_daily_series(df, keys, day_col)
        .selectExpr(
            *keys, f"inline(arrays_zip(series, {states})) AS (_day, {output_col})"
        )
        .selectExpr(*unpacked_cols, output_col)
    )


def with_following_sum(
    df: DataFrame,
    key: str,
    sequence_col: str,
    value_col: str,
    output_col: str,
    block_size: int = SEQUENCE_BLOCK_SIZE,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` over rows with a greater ``sequence_col``, or null.

    Each window spans at most ``block_size`` sequence numbers, so a long history is distributed
    across tasks. The totals of the key's later blocks are then added to each block.
    """
    following_frame = "DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    within_block_sum = f"sum({value_col}) OVER (PARTITION BY {key}, _block ORDER BY bigint({sequence_col}) {following_frame})"
    later_blocks_sum = (
        f"sum(_total) OVER (PARTITION BY {key} ORDER BY _block {following_frame})"
    )
    blocks_df = df.withColumns(exprs(_block=f"{sequence_col} DIV {block_size}"))
    later_totals_df = (
        blocks_df.groupBy(key, "_block")
        .agg(*aliased_columns(_total=f"sum({value_col})"))
        .select(key, "_block", *aliased_columns(_beyond=later_blocks_sum))
        .where("_beyond IS NOT NULL")
    )
    return (
        blocks_df.withColumns(exprs(_within=within_block_sum))
        .join(later_totals_df, [key, "_block"], "left")
        .selectExpr(
            *df.columns,
            f"coalesce(_within + _beyond, _within, _beyond) AS {output_col}",
        )
    )
