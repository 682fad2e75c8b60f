"""Grid search for smoothing factors: all series of a batch and all factors advance together."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA_GRID = np.arange(101) / 100
FIT_RESULT_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("default_mse", "alpha", "fitted_mse")]
)


def compute_smoothing_mse(
    sales: pa.ListArray, initial_levels: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Compute the one-step-ahead mean squared error for each series (row) and alpha (column)."""
    values = sales.values.to_numpy(zero_copy_only=False).astype(float)
    offsets = sales.offsets.to_numpy()
    lengths = np.diff(offsets)
    # Sort by descending length so the active series always form a leading slice.
    order = np.argsort(-lengths, kind="stable")
    sorted_offsets = offsets[order]
    sorted_lengths = lengths[order]
    levels = np.repeat(initial_levels[order, None], len(alphas), axis=1)
    sum_squared_errors = np.zeros_like(levels)
    for step in range(sorted_lengths.max(initial=0)):
        num_active = np.count_nonzero(sorted_lengths > step)
        errors = values[sorted_offsets[:num_active] + step, None] - levels[:num_active]
        sum_squared_errors[:num_active] += errors * errors
        levels[:num_active] += alphas * errors
    return sum_squared_errors[np.argsort(order)] / np.maximum(lengths, 1)[:, None]


def make_fit_udf(default_alpha: float):
    """Build a UDF that fits alpha from a series and its initial level, returning ``FIT_RESULT_SCHEMA``."""
    alphas = np.concatenate([[default_alpha], ALPHA_GRID])

    def fit(sales: pa.Array, initial_levels: pa.Array) -> pa.Array:
        levels = initial_levels.to_numpy(zero_copy_only=False)
        losses = compute_smoothing_mse(sales, levels, alphas)
        results = (losses[:, 0], alphas[losses.argmin(axis=1)], losses.min(axis=1))
        columns = [
            pa.array(np.ascontiguousarray(values), mask=np.isnan(levels))
            for values in results
        ]
        return pa.StructArray.from_arrays(columns, FIT_RESULT_SCHEMA.names)

    return arrow_udf(fit, FIT_RESULT_SCHEMA)
