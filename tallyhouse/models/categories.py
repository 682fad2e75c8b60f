"""Index encoding for categorical columns that covers every value with a bounded vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import hash_bucket
from tallyhouse.functions.sql import identifier, literal, aliased_columns
from tallyhouse.operators.ranking import top_k_per_key

MAX_INDEXED_CATEGORIES = 500
NUM_HASH_BUCKETS = 64


@dataclass(frozen=True)
class CategoryEncoding:
    """Maps a column's ``values``, as strings, to 1-based indices. Null maps to 0.

    If the training data had more distinct values than are listed, out-of-vocabulary values are
    hashed into ``shared`` additional buckets. Otherwise they are unseen and treated as null.
    """

    values: Sequence[str]
    shared: int = 0

    @property
    def size(self) -> int:
        return 1 + len(self.values) + self.shared

    def number(self, column: str) -> str:
        """Return a SQL expression for the category index of ``column``."""
        value = f"string({identifier(column)})"
        vocabulary = (
            f"CAST(array({', '.join(map(literal, self.values))}) AS array<string>)"
        )
        fallback = (
            f"{len(self.values) + 1} + {hash_bucket(self.shared, value)}"
            if self.shared
            else "0"
        )
        index = f"nullif(array_position({vocabulary}, {value}), 0)"
        return f"int(if({value} IS NULL, 0, coalesce({index}, {fallback})))"


def fit_category_encodings(
    df: DataFrame, columns: Sequence[str], own_numbers: int = MAX_INDEXED_CATEGORIES
) -> dict[str, CategoryEncoding]:
    """Assign unique indices to up to ``own_numbers`` values per column, with no minimum frequency.

    Beyond that limit, the least frequent values share hash buckets, which bounds the amount of
    data collected to the driver.
    """
    if not columns:
        return {}
    counts_df = (
        df.select(
            *aliased_columns(
                **{name: f"string({identifier(name)})" for name in columns}
            )
        )
        .unpivot([], list(columns), "name", "value")
        .where("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
    )
    top_rows = top_k_per_key(
        counts_df, ["name"], ["count DESC", "value"], own_numbers + 1, "place"
    ).collect()
    high_cardinality_cols = {row.name for row in top_rows if row.place > own_numbers}
    return {
        name: CategoryEncoding(
            sorted(
                row.value
                for row in top_rows
                if row.name == name and row.place <= own_numbers
            ),
            NUM_HASH_BUCKETS if name in high_cardinality_cols else 0,
        )
        for name in columns
    }
