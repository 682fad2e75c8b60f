"""Point-of-sale queries over ``pos_messages``, ``stock_counts``, ``stores`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.pos import counts, inventory, lists, messages
from tallyhouse.plans.pos.ledger import ChangeLedger
from tallyhouse.plans.pos.live import compute_stock_from_ledger
from tallyhouse.plans.pos.reconciliation import reconcile_counts
from tallyhouse.session import checkpoint_dataframe, side_by_side
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages and counts into a scratch warehouse and compute current stock from it."""
    warehouse = Warehouse.scratch(spark, "pos")
    # No later batch updates these counts, so there is no need to partition them by store.
    ledger = ChangeLedger(warehouse)
    latest_counts = counts.LatestCounts(warehouse, store_groups=1)
    side_by_side(
        spark,
        [
            lambda: ledger.add_messages(_load_messages(spark, data_dir), batch_id=0),
            lambda: latest_counts.add(load_table(spark, data_dir, "stock_counts")),
            lambda: lists.save_stock_lookup_tables(
                warehouse, load_table(spark, data_dir, "stores")
            ),
        ],
    )
    return compute_stock_from_ledger(
        ledger, inventory.build_opening_stock(latest_counts.read())
    ).drop("counted_at")


def below_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store items at or below catalog safety stock, with the supplier to reorder from."""
    items = load_table(spark, data_dir, "products").withColumnRenamed(
        "product_id", "item_id"
    )
    return inventory.filter_below_safety_stock(_stock(spark, data_dir), items)


def lowest_stock(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` store items with the lowest current stock across all stores."""
    return inventory.get_lowest_stock(_stock(spark, data_dir), top)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock count's discrepancy from the previous count plus intervening changes."""
    changes = inventory.filter_physical_changes(
        messages.extract_change_lines(_load_messages(spark, data_dir)),
        load_table(spark, data_dir, "stores"),
        lists.build_change_types(spark),
    )
    return reconcile_counts(load_table(spark, data_dir, "stock_counts"), changes)


def transaction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned JSON document per accepted transaction."""
    return messages.build_transaction_documents(
        messages.extract_change_lines(_load_messages(spark, data_dir))
    )


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per device and ingestion outcome (accepted, or the rejection reason)."""
    return messages.audit_messages(_load_messages(spark, data_dir))


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pos_messages")


def _stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.compute_current_stock(
        checkpoint_dataframe(
            counts.get_latest_counts(load_table(spark, data_dir, "stock_counts"))
        ),
        messages.extract_change_lines(_load_messages(spark, data_dir)),
        load_table(spark, data_dir, "stores"),
        lists.build_change_types(spark),
    )
