"""Ingest the CSV files that stores send after a physical stock count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.functions.time import parse_iso_time, truncate_to_second
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans.pos.by_store import (
    STORE_GROUPS,
    STORE_ITEM_KEY,
    StorePartitionedTable,
)
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import start_foreach_batch, build_stream_writer
from tallyhouse.streaming.sources import FILES_PER_BATCH, read_csv_stream

HISTORY_TABLE = "inventory_snapshot"
LATEST_TABLE = "latest_inventory_snapshot"

# Timestamps are read as strings because stores write them in UTC or with a local offset.
COUNT_FILE_SCHEMA = """
    row_no int, item_id bigint, employee_id bigint, store_id bigint,
    date_time string, quantity int, arrived_at string"""
COUNT_COLUMNS = ("item_id", "employee_id", "store_id", "date_time", "quantity")
LATEST_SCHEMA = """
    item_id bigint, employee_id bigint, store_id bigint, date_time timestamp_ntz,
    quantity int, arrived_at timestamp_ntz, row_no int"""

# When two counts share a timestamp, the later arrival is treated as a correction.
NEWEST_FIRST = [
    f"{column} DESC"
    for column in ("date_time", "arrived_at", "row_no", "quantity", "employee_id")
]
REQUIRED_FIELDS_FILTER = (
    "store_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL"
)


def read_counts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read count files into one DataFrame, normalizing timestamps to UTC."""
    return _parse_timestamps(read_csv(spark, paths, COUNT_FILE_SCHEMA))


def stream_counts(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving count files from a directory."""
    return _parse_timestamps(
        read_csv_stream(spark, folder, COUNT_FILE_SCHEMA, files_per_batch)
    )


def summarize_count_times(counts: DataFrame) -> DataFrame:
    """Count rows and distinct items per store and count timestamp, truncated to the second."""
    return (
        counts.groupBy(
            "store_id",
            *aliased_columns(date_time=truncate_to_second("date_time")),
            "item_id",
        )
        .count()
        .groupBy("store_id", "date_time")
        .agg(
            *aliased_columns(
                counted_rows="sum(if(date_time IS NOT NULL, count, 0))",
                counted_items="count(item_id)",
            )
        )
        # Filter on the aggregate: a filter on date_time would make Spark parse timestamps twice.
        .where("store_id IS NOT NULL AND counted_rows > 0")
        .selectExpr(
            "store_id",
            "date_time",
            "string(date_time) AS date_time_text",
            "counted_rows",
            "counted_items",
        )
    )


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count for each store and item."""
    return _deduplicate_counts(counts.where(REQUIRED_FIELDS_FILTER)).select(
        *COUNT_COLUMNS
    )


def start_count_history_stream(
    warehouse: Warehouse, counts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends all counts, including duplicates, to ``inventory_snapshot``."""
    history = counts.withColumns(
        exprs(date_time=truncate_to_second("date_time"))
    ).select(*COUNT_COLUMNS)
    table_dir = warehouse.folder(HISTORY_TABLE)
    table_dir.make_folder()
    if not warehouse.has_table(HISTORY_TABLE):
        warehouse.register_table(HISTORY_TABLE, table_dir, history.schema)
    writer = build_stream_writer(history, warehouse.progress_path(HISTORY_TABLE), every)
    return writer.format("parquet").start(table_dir.path)


def read_count_history(warehouse: Warehouse) -> DataFrame:
    """Refresh and read the history table, including all batches committed so far."""
    warehouse.spark.catalog.refreshTable(warehouse.qualified(HISTORY_TABLE))
    return warehouse.table(HISTORY_TABLE)


class LatestCounts:
    """The ``latest_inventory_snapshot`` table, holding the latest count per store and item.

    Rows retain their arrival metadata, so upserts are idempotent and independent of batch order.
    """

    def __init__(self, warehouse: Warehouse, store_groups: int = STORE_GROUPS) -> None:
        self.warehouse = warehouse
        self.table = StorePartitionedTable(
            warehouse, LATEST_TABLE, LATEST_SCHEMA, store_groups
        )

    def start(self, counts: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            counts, self.add, self.warehouse.progress_path(LATEST_TABLE), every
        )

    def add(self, counts: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``counts``, keeping the latest count for each store and item."""
        updates = _deduplicate_counts(
            counts.where(REQUIRED_FIELDS_FILTER).select(
                *COUNT_COLUMNS, "arrived_at", "row_no"
            )
        )
        self.table.upsert(updates, combine=_deduplicate_counts)

    def read(self) -> DataFrame:
        return self.table.read().select(*COUNT_COLUMNS)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    return first_per_key(counts, STORE_ITEM_KEY, NEWEST_FIRST)


def _parse_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        exprs(
            date_time=parse_iso_time("date_time"),
            arrived_at=parse_iso_time("arrived_at"),
        )
    )
