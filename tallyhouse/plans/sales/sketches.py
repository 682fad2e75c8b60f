"""Mergeable sketches for estimating distinct transaction counts without rescanning sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.features import Feature, FeatureSet, compute_features
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.plans.sales.customers import (
    CUSTOMER_KEY,
    TRANSACTION_KEY,
    compute_customer_features,
)
from tallyhouse.sources.warehouse import Warehouse

SKETCH_TABLE = "transaction_sketches"

# A theta sketch keeps the 2**12 smallest hashes, is exact up to that many, and can be intersected.
THETA_SKETCH = Feature(
    "sketch", f"xxhash64({TRANSACTION_KEY})", aggregate="theta_sketch_agg({}, 12)"
)
# A HyperLogLog sketch with 2**14 registers has under 1% standard error but supports only union.
HLL_SKETCH = Feature(
    "sketch", f"xxhash64({TRANSACTION_KEY})", aggregate="hll_sketch_agg({}, 14)"
)


def build_customer_sketches(
    sales: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Build theta sketches of each customer's transactions, one column per named condition."""
    features = FeatureSet(
        THETA_SKETCH.where(condition, name) for name, condition in conditions.items()
    )
    return compute_customer_features(sales, features)


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Replace each sketch column with its estimated distinct transaction count."""
    sketch_columns = [name for name in sketches.columns if name != CUSTOMER_KEY]
    return sketches.selectExpr(
        CUSTOMER_KEY, *(f"theta_sketch_estimate({c}) AS {c}" for c in sketch_columns)
    )


def estimate_overlap(
    sketches: DataFrame, left_column: str, right_column: str, name: str
) -> DataFrame:
    """Estimate each customer's transaction count in the intersection of two sketches."""
    overlap_expr = (
        f"theta_sketch_estimate(theta_intersection({left_column}, {right_column}))"
    )
    return sketches.selectExpr(CUSTOMER_KEY, f"{overlap_expr} AS {name}")


def save_month_sketches(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite ``transaction_sketches`` with a line count and HLL sketch per month and category."""
    keys = ["month_id", Feature("category", "coalesce(category, '')")]
    features = FeatureSet([Feature("line_count", "1", aggregate="count"), HLL_SKETCH])
    return warehouse.replace_table(
        SKETCH_TABLE, compute_features(sales, keys, features)
    )


def roll_up_sketches(month_sketches: DataFrame) -> DataFrame:
    """Sum line counts and merge sketches to estimate transactions by month, by category and overall."""
    aggregates = aliased_columns(
        line_count="coalesce(sum(line_count), 0)",
        transactions="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    grouped = month_sketches.groupingSets(
        [["month_id"], ["category"]], "month_id", "category"
    )
    subtotals = grouped.agg(*aggregates).selectExpr(
        "if(month_id IS NULL, 'category', 'month') AS grain",
        "coalesce(string(month_id), category) AS group_name",
        "line_count",
        "transactions",
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    return subtotals.union(
        month_sketches.agg(*aggregates).selectExpr("'all'", "'all'", "*")
    )
