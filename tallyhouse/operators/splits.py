"""Random splits that are disjoint, exhaustive and reproducible."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import uniform_draw
from tallyhouse.functions.sql import literal

SPLIT_COLUMN = "split_name"
COPIES_PER_CHUNK = 65_536


def with_split(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float], seed: int
) -> DataFrame:
    """Assign ``split_name`` in the given ``fractions`` by hashing ``seed`` and each row's ``keys``.

    Assignment is independent of all other columns, so each label class is split in the same
    expected proportions. It needs no shuffle and is stable when other rows are added or removed.
    """
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"Shares must be at least 0 and add up to 1: {dict(fractions)}"
        )
    uniform_expr = uniform_draw(seed, *keys)
    upper_bounds = zip(fractions, accumulate(fractions.values()), strict=True)
    cases = (
        f"WHEN {uniform_expr} < {literal(bound)} THEN {literal(name)}"
        for name, bound in upper_bounds
    )
    last_split = literal(list(fractions)[-1])
    return df.selectExpr(
        "*", f"CASE {' '.join(cases)} ELSE {last_split} END AS {SPLIT_COLUMN}"
    )


def explode_copies(
    df: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    This gives duplicate rows a unique key for split assignment. Rows with more than ``chunk``
    copies are divided into chunks and repartitioned across the cluster before being exploded.
    """
    low_count_df = df.where(f"{count_col} BETWEEN 1 AND {chunk}").selectExpr(
        "*", "1L AS _from"
    )
    chunked_df = (
        df.where(f"{count_col} > {chunk}")
        .selectExpr(
            "*", f"explode(sequence(1L, bigint({count_col}), {chunk}L)) AS _from"
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_from", count_col
        )
    )
    indices = f"sequence(_from, least(_from + {chunk - 1}, {count_col}))"
    return low_count_df.union(chunked_df).selectExpr(
        *df.columns, f"explode({indices}) AS {index_col}"
    )
