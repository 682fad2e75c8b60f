"""Compute current stock as the latest count per store and item plus subsequent changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ranking import top_k_overall
from tallyhouse.plans.pos.by_store import STORE_ITEM_KEY

STOCK_SCHEMA = """
    store_id bigint, item_id bigint, snapshot_quantity int, change_quantity bigint,
    current_quantity bigint, date_time timestamp_ntz, counted_at timestamp_ntz"""


def filter_physical_changes(
    changes: DataFrame, stores: DataFrame, change_types: DataFrame
) -> DataFrame:
    """Return changes to physical stock that have a known store and change type.

    Both the online store and the fulfilling store report a pickup (BOPIS) order. To avoid double
    counting, it is kept only when the store is known not to be the online store.
    """
    return (
        changes.join(stores, "store_id")
        .join(change_types, "change_type_id")
        .where("change_type != 'bopis' OR store_name != 'online'")
        .selectExpr(*STORE_ITEM_KEY, "date_time", "bigint(quantity) AS change_quantity")
    )


def build_opening_stock(counts: DataFrame) -> DataFrame:
    """Return the stock as of each count, with no changes applied."""
    return counts.selectExpr(
        *STORE_ITEM_KEY,
        "quantity AS snapshot_quantity",
        "0L AS change_quantity",
        "date_time",
        "date_time AS counted_at",
    )


def filter_changes_since_count(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the physical changes dated at or after each store item's baseline count."""
    counts = stock.select(*STORE_ITEM_KEY, "snapshot_quantity", "counted_at")
    return changes.join(counts, list(STORE_ITEM_KEY)).where("date_time >= counted_at")


def sum_changes_by_timestamp(changes: DataFrame) -> DataFrame:
    """Sum physical changes by store, item and timestamp."""
    return changes.groupBy(*STORE_ITEM_KEY, "date_time").agg(
        *aliased_columns(change_quantity="sum(change_quantity)")
    )


def compute_batch_totals(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum each store item's changes since its count, salting the join for best-seller skew."""
    counts = stock.select(*STORE_ITEM_KEY, "snapshot_quantity", "counted_at")
    joined = salted_join(changes, counts, STORE_ITEM_KEY, spread_by="date_time")
    return total_stock(joined.where("date_time >= counted_at"))


def total_stock(*parts: DataFrame) -> DataFrame:
    """Union stock and change DataFrames and aggregate to one row per store and item."""
    columns = (
        *STORE_ITEM_KEY,
        "snapshot_quantity",
        "change_quantity",
        "date_time",
        "counted_at",
    )
    union_df = reduce(DataFrame.union, (df.select(*columns) for df in parts))
    return union_df.groupBy(*STORE_ITEM_KEY).agg(
        *aliased_columns(
            snapshot_quantity="max(snapshot_quantity)",
            change_quantity="coalesce(sum(change_quantity), 0)",
            current_quantity="max(snapshot_quantity) + coalesce(sum(change_quantity), 0)",
            date_time="max(date_time)",
            counted_at="max(counted_at)",
        )
    )


def apply_stock_changes(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply physical changes to ``stock``, which must not already include them.

    The stock is unioned into the aggregation as one extra row per item. An outer join would give
    the same result, but Spark could not split skewed partitions on the changes side.
    """
    return total_stock(stock, filter_changes_since_count(stock, changes))


def compute_current_stock(
    counts: DataFrame, changes: DataFrame, stores: DataFrame, change_types: DataFrame
) -> DataFrame:
    """Compute stock for each counted store item. ``counts`` must hold only the latest counts."""
    physical_changes = filter_physical_changes(changes, stores, change_types)
    return apply_stock_changes(build_opening_stock(counts), physical_changes).drop(
        "counted_at"
    )


def filter_below_safety_stock(stock: DataFrame, items: DataFrame) -> DataFrame:
    """Return store items at or below their safety stock, with the supplier and shortfall."""
    return (
        stock.join(items, "item_id")
        .where("current_quantity <= safety_stock_quantity")
        .selectExpr(
            *STORE_ITEM_KEY,
            "supplier_id",
            "current_quantity",
            "safety_stock_quantity",
            "safety_stock_quantity - current_quantity AS shortfall",
        )
    )


def get_lowest_stock(stock: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` store items with the least stock, breaking ties by latest change."""
    non_null_stock = stock.where("current_quantity IS NOT NULL")
    return top_k_overall(
        non_null_stock.select(*STORE_ITEM_KEY, "current_quantity", "date_time"),
        ["current_quantity", "date_time DESC", *STORE_ITEM_KEY],
        limit,
        "stock_rank",
    )
