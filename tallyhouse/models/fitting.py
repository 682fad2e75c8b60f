"""Training data preparation for iterative estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dataframe

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000
MAX_SMALL_TASKS = 8


def prepare_training_data(
    df: DataFrame,
    keys: Sequence[str],
    encode: Callable[[DataFrame], DataFrame],
    fewest_per_task: int = MIN_ROWS_PER_TASK,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition ``df`` evenly, sort partitions by the unique ``keys``, encode and checkpoint.

    Estimators seed their sampling per partition, so partitioning depends only on the data, never
    on the cluster. Checkpointing truncates the lineage, so it is neither shipped with each pass's
    tasks nor recomputed after an executor is lost. Small inputs use few partitions because every
    pass incurs per-task overhead.
    """
    partitioned_df = df.repartition(
        num_training_partitions(df, fewest_per_task, max_rows_per_task), *keys
    )
    return checkpoint_dataframe(encode(partitioned_df.sortWithinPartitions(*keys)))


def num_training_partitions(
    df: DataFrame,
    fewest_per_task: int = MIN_ROWS_PER_TASK,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return the number of training partitions, based only on the row count."""
    num_rows = df.count()
    if num_rows == 0:
        raise ValueError("There are no rows to fit a model to")
    min_partitions = min(math.ceil(num_rows / fewest_per_task), MAX_SMALL_TASKS)
    return max(min_partitions, math.ceil(num_rows / max_rows_per_task))


def dense_vector(
    numeric_exprs: Sequence[str],
    name: str,
    category_sizes: Mapping[str, int] | None = None,
) -> Column:
    """Assemble SQL expressions into a vector: numeric features first, then categorical ones.

    ``category_sizes`` maps each categorical expression to its cardinality.
    """
    sizes = category_sizes or {}
    attrs_by_type = {
        "numeric": [{"idx": i} for i in range(len(numeric_exprs))],
        "nominal": [
            {"idx": i, "num_vals": n}
            for i, n in enumerate(sizes.values(), len(numeric_exprs))
        ],
    }
    vector = array_to_vector(F.expr(f"array({', '.join([*numeric_exprs, *sizes])})"))
    ml_attr = {
        "attrs": {
            attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
        },
        "num_attrs": len(numeric_exprs) + len(sizes),
    }
    return vector.alias(name, metadata={"ml_attr": ml_attr})


def with_vector_metadata(vector: Column, name: str, size: int) -> Column:
    """Attach size-only vector metadata, so estimators don't run a job to infer the size."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def with_nominal_metadata(index: Column, name: str, size: int) -> Column:
    """Mark a column as nominal with values 0 to ``size - 1``, avoiding a pass to infer them."""
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
    )


def positive_probability(probability_col: str = "probability") -> Column:
    """Extract the probability of class 1 from a classifier's probability vector."""
    return vector_to_array(probability_col)[1]
