"""Incrementally update ``inventory_current``. Use only one of the two classes per warehouse.

Both filter each batch of changes against the current ``store`` and ``inventory_change_type``
lookup tables and add it to the published totals. The table records the last applied batch, so
retries are idempotent. A batch aggregates only its own items and rewrites only its stores'
partitions. Versions are published atomically, so readers never see a partial write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.time import floor_epoch
from tallyhouse.plans.pos import inventory
from tallyhouse.plans.pos.by_store import (
    STORE_GROUPS,
    STORE_ITEM_KEY,
    StorePartitionedTable,
)
from tallyhouse.plans.pos.counts import LatestCounts
from tallyhouse.plans.pos.ledger import ChangeLedger
from tallyhouse.plans.pos.lists import CHANGE_TYPE_TABLE, STORE_TABLE
from tallyhouse.session import cached, side_by_side
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import start_foreach_batch, await_streams

CURRENT_TABLE = "inventory_current"
REFRESH_INTERVAL = "15 minutes"


class LiveInventory:
    """End-to-end pipeline from raw messages and counts to the published stock table.

    A new count resets its item's total. Only those items are recomputed from the ledger, and only
    from their count time onward, so a cycle's cost does not grow with ledger size. This job must
    be the only writer to the ledger and the latest counts table.
    """

    def __init__(self, warehouse: Warehouse, store_groups: int = STORE_GROUPS) -> None:
        self.warehouse = warehouse
        self.ledger = ChangeLedger(warehouse)
        self.latest = LatestCounts(warehouse, store_groups)
        self.table = _get_current_table(warehouse, self.latest)

    def run_cycle(self, messages: DataFrame, counts: DataFrame) -> DataFrame:
        """Ingest the messages and counts received since the last cycle and publish the stock."""
        await_streams(
            start_foreach_batch(
                messages, self._add_messages, self.ledger.message_progress
            ),
            start_foreach_batch(counts, self._add_counts, self.ledger.count_progress),
        )
        # Recompute only after the totals include every ledger batch, to avoid double counting.
        self._restart_recounted_items()
        return self.table.read().drop("counted_at")

    def _add_messages(self, messages: DataFrame, batch_id: int) -> None:
        changes = _filter_physical_changes(
            self.warehouse, self.ledger.add_messages(messages, batch_id)
        )
        with cached(inventory.sum_changes_by_timestamp(changes)) as net_changes:
            totals = inventory.compute_batch_totals(
                self.table.read(stores_of=net_changes), net_changes
            )
            self.table.upsert(totals, inventory.total_stock, batch_id)

    def _add_counts(self, counts: DataFrame, batch_id: int) -> None:
        writes = [
            lambda: self.latest.add(counts),
            lambda: self.ledger.add_markers(counts, batch_id),
        ]
        with cached(counts, now=True):
            side_by_side(self.warehouse.spark, writes)

    def _restart_recounted_items(self) -> None:
        join_keys = (*STORE_ITEM_KEY, "counted_at", "snapshot_quantity")
        join_condition = " AND ".join(
            f"latest.{key} <=> stock.{key}" for key in join_keys
        )
        latest = inventory.build_opening_stock(self.latest.read()).alias("latest")
        stock = self.table.read().alias("stock")
        recounted = latest.join(stock, F.expr(join_condition), "left_anti")
        with cached(recounted):
            if recounted.count():
                self.table.upsert(compute_stock_from_ledger(self.ledger, recounted))


class RunningInventory:
    """Maintain stock between counts by streaming the ledger against a fixed snapshot of counts.

    Items are added when their marker appears in the ledger. Totals are tied to one version of the
    counts table, so restarting after newer counts arrive reprocesses the whole ledger.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        latest_counts = LatestCounts(warehouse)
        self.table = _get_current_table(warehouse, latest_counts)
        self._opening = inventory.build_opening_stock(latest_counts.read())
        self._stream_name = (
            f"{CURRENT_TABLE}_on_counts_{latest_counts.table.versions.version.number}"
        )

    def start(
        self, changes: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        checkpoint_path = self.warehouse.progress_path(self._stream_name)
        return start_foreach_batch(changes, self.add, checkpoint_path, every)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch of changes to the totals. Batch 0 overwrites any existing totals."""
        physical_changes = _filter_physical_changes(self.warehouse, changes)
        with cached(
            inventory.sum_changes_by_timestamp(physical_changes), now=True
        ) as net_changes:
            totals = inventory.compute_batch_totals(self._opening, net_changes)
            if batch_id == 0:
                self.table.replace(totals)
            else:
                self.table.upsert(totals, inventory.total_stock, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("counted_at")


def compute_stock_from_ledger(
    ledger: ChangeLedger, opening_stock: DataFrame
) -> DataFrame:
    """Apply ledger changes to ``opening_stock``, reading back only to its oldest count."""
    (min_count_epoch,) = opening_stock.selectExpr(
        floor_epoch("min(counted_at)")
    ).first()
    changes = (
        ledger.table.read([])
        if min_count_epoch is None
        else ledger.changes_since(min_count_epoch)
    )
    return inventory.apply_stock_changes(
        opening_stock, _filter_physical_changes(ledger.warehouse, changes)
    )


def _filter_physical_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    stores = warehouse.table(STORE_TABLE)
    change_types = warehouse.table(CHANGE_TYPE_TABLE)
    return inventory.filter_physical_changes(changes, stores, change_types)


def _get_current_table(
    warehouse: Warehouse, latest_counts: LatestCounts
) -> StorePartitionedTable:
    return StorePartitionedTable(
        warehouse,
        CURRENT_TABLE,
        inventory.STOCK_SCHEMA,
        latest_counts.table.store_groups,
    )
