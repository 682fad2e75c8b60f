"""Streaming shelf jobs over a folder of Parquet files that hold complete days and arrive in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.shelf.forecast import ALPHA
from tallyhouse.plans.shelf.panel import PANEL_SCHEMA
from tallyhouse.plans.shelf.streams import (
    LateRecordsTable,
    PhantomAlertsTable,
    SalesLevelsTable,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import await_streams
from tallyhouse.streaming.sources import FILES_PER_BATCH, read_parquet_stream


def stream_phantom_alerts(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append a phantom inventory alert for each new day with a large unexplained stock change."""
    alerts_table = PhantomAlertsTable(warehouse)
    panel_stream = read_parquet_stream(
        warehouse.spark, folder, PANEL_SCHEMA, files_per_batch
    )
    await_streams(alerts_table.start(panel_stream, every))
    return alerts_table.read()


def stream_sales_levels(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    alpha: float = ALPHA,
) -> DataFrame:
    """Incrementally update the next-day sales forecast for each store and SKU."""
    levels_table = SalesLevelsTable(warehouse, alpha)
    panel_stream = read_parquet_stream(
        warehouse.spark, folder, PANEL_SCHEMA, files_per_batch
    )
    await_streams(levels_table.start(panel_stream, every))
    return levels_table.read()


def read_late_records(warehouse: Warehouse) -> DataFrame:
    """Return late records skipped by either stream, to identify series that need a batch rerun."""
    return LateRecordsTable(warehouse).read()
