"""Slowly changing point-of-sale lookup tables: stores, items and change types."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import side_by_side
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.tables import small_frame
from tallyhouse.sources.warehouse import Warehouse

STORE_TABLE = "store"
ITEM_TABLE = "item"
CHANGE_TYPE_TABLE = "inventory_change_type"

LOOKUP_SCHEMAS = {
    STORE_TABLE: "store_id bigint, store_name string",
    ITEM_TABLE: "item_id bigint, item_name string, supplier_id bigint, safety_stock_quantity int",
    CHANGE_TYPE_TABLE: "change_type_id int, change_type string",
}

# Stock change types. "bopis" means buy online, pick up in store; "snapshot" marks a
# count and does not change stock.
MARKER_TYPE_ID = -1
CHANGE_TYPES = {
    MARKER_TYPE_ID: "snapshot",
    1: "sale",
    2: "restock",
    3: "shrinkage",
    4: "bopis",
}


def build_change_types(spark: SparkSession) -> DataFrame:
    """Return the standard change types as a DataFrame."""
    return small_frame(spark, CHANGE_TYPES.items(), LOOKUP_SCHEMAS[CHANGE_TYPE_TABLE])


def load_lookup_tables(warehouse: Warehouse, csv_paths: Mapping[str, str]) -> None:
    """Overwrite each named lookup table from its CSV files, converting empty strings to null."""

    def load_table(table_name: str) -> None:
        df = read_csv(
            warehouse.spark,
            csv_paths[table_name],
            LOOKUP_SCHEMAS[table_name],
            line_breaks=True,
        )
        warehouse.replace_table(table_name, df.replace("", None))

    side_by_side(
        warehouse.spark, [partial(load_table, table_name) for table_name in csv_paths]
    )


def save_stock_lookup_tables(warehouse: Warehouse, stores: DataFrame) -> None:
    """Save the lookup tables needed to compute stock: stores and the standard change types."""
    warehouse.replace_table(STORE_TABLE, stores)
    warehouse.replace_table(
        CHANGE_TYPE_TABLE, build_change_types(warehouse.spark).coalesce(1)
    )


def read_lookup_entries(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three lookup tables in a common schema."""
    return warehouse.spark.sql(f"""
        SELECT 'item' AS list_name, item_id AS entry_id, item_name AS entry_name,
            supplier_id, safety_stock_quantity
        FROM {warehouse.qualified(ITEM_TABLE)}
        UNION ALL
        SELECT 'store', store_id, store_name, NULL, NULL FROM {warehouse.qualified(STORE_TABLE)}
        UNION ALL
        SELECT 'change_type', change_type_id, change_type, NULL, NULL
        FROM {warehouse.qualified(CHANGE_TYPE_TABLE)}
        """)
