"""Ingestion jobs for CSV exports of the grocery order history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.grocery import orders
from tallyhouse.sources.warehouse import Warehouse


def load_orders(
    warehouse: Warehouse, export: str, line_breaks: bool = False
) -> DataFrame:
    """Overwrite the ``orders`` table from CSV files, adding the days to each user's last order."""
    return orders.load_source(warehouse, "orders", export, line_breaks)


def load_history(
    warehouse: Warehouse, folder: str, line_breaks: bool = False
) -> DataFrame:
    """Overwrite all five order history tables and replace their denormalized view.

    ``folder`` contains one subfolder of CSV files per table: ``orders``,
    ``order_products``, ``products``, ``aisles`` and ``departments``.
    """
    paths = {table: f"{folder.rstrip('/')}/{table}" for table in orders.SOURCE_SCHEMAS}
    return orders.prepare_history(warehouse, paths, line_breaks)
