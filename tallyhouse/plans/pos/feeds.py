"""Point-of-sale ingestion jobs for lookup tables and counts (CSV) and POS messages (Parquet)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans.pos import counts, lists
from tallyhouse.plans.pos.ledger import ChangeLedger
from tallyhouse.plans.pos.live import REFRESH_INTERVAL, LiveInventory, RunningInventory
from tallyhouse.plans.pos.messages import from_kafka_records, stream_messages
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import await_streams
from tallyhouse.streaming.sources import (
    FILES_PER_BATCH,
    RECORDS_PER_BATCH,
    read_kafka_stream,
)


def load_lists(
    warehouse: Warehouse, stores: str, items: str, change_types: str
) -> DataFrame:
    """Overwrite the store, item and change type tables from CSV files and return their entries."""
    csv_paths = {
        lists.STORE_TABLE: stores,
        lists.ITEM_TABLE: items,
        lists.CHANGE_TYPE_TABLE: change_types,
    }
    lists.load_lookup_tables(warehouse, csv_paths)
    return lists.read_lookup_entries(warehouse)


def ingest_messages(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream POS messages into the change ledger, deduplicating by transaction and item."""
    ledger = ChangeLedger(warehouse)
    message_stream = stream_messages(warehouse.spark, folder, files_per_batch)
    await_streams(ledger.start_messages(message_stream, every))
    return ledger.read()


def ingest_topic(
    warehouse: Warehouse,
    brokers: str,
    topic: str,
    every: str | None = None,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream POS messages from a Kafka topic into the change ledger."""
    ledger = ChangeLedger(warehouse)
    records = read_kafka_stream(warehouse.spark, brokers, topic, records_per_batch)
    await_streams(ledger.start_messages(from_kafka_records(records), every))
    return ledger.read()


def ingest_counts(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream count files into the append-only history table, without deduplication."""
    count_stream = counts.stream_counts(warehouse.spark, folder, files_per_batch)
    await_streams(counts.start_count_history_stream(warehouse, count_stream, every))
    return counts.read_count_history(warehouse)


def keep_latest_counts(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    store_groups: int = counts.STORE_GROUPS,
) -> DataFrame:
    """Stream count files and upsert the latest count for each store and item."""
    latest_counts = counts.LatestCounts(warehouse, store_groups)
    await_streams(
        latest_counts.start(
            counts.stream_counts(warehouse.spark, folder, files_per_batch), every
        )
    )
    return latest_counts.read()


def fill_ledger(
    warehouse: Warehouse,
    message_folder: str,
    count_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream messages and counts into the change ledger; each count adds a zero-quantity marker."""
    ledger = ChangeLedger(warehouse)
    message_stream = stream_messages(warehouse.spark, message_folder, files_per_batch)
    count_stream = counts.stream_counts(warehouse.spark, count_folder, files_per_batch)
    await_streams(*ledger.start_feeds(message_stream, count_stream, every))
    return ledger.read()


def follow_ledger(
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ledger changes into the stock table, using the counts at startup as the baseline."""
    running_inventory = RunningInventory(warehouse)
    await_streams(
        running_inventory.start(ChangeLedger(warehouse).stream(files_per_batch), every)
    )
    return running_inventory.read()


def refresh_inventory(
    warehouse: Warehouse,
    message_folder: str,
    count_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    store_groups: int = counts.STORE_GROUPS,
) -> DataFrame:
    """Ingest new messages and counts, then publish the current stock.

    This is the end-to-end job; schedule it at the desired refresh interval.
    """
    return LiveInventory(warehouse, store_groups).run_cycle(
        stream_messages(warehouse.spark, message_folder, files_per_batch),
        counts.stream_counts(warehouse.spark, count_folder, files_per_batch),
    )


def count_times(warehouse: Warehouse, exports: Sequence[str]) -> DataFrame:
    """Summarize each store's count times from CSV exports with UTC or offset timestamps."""
    return counts.summarize_count_times(counts.read_counts(warehouse.spark, exports))
