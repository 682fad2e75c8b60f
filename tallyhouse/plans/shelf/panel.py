"""The daily inventory panel: one row per day, store and SKU.

A series is one store and SKU ordered by date; only ``prepare_panel`` fills missing dates. A series
has at most one row per day, so a popular SKU or a large store adds series without causing skew.
All steps partition by series, so chaining them shuffles the panel only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import exprs

PREPARED_TABLE = "shelf_days_prepared"
PANEL_SCHEMA = """
    stock_date date, store_id bigint, sku bigint, product_category string,
    on_hand_inventory_units int, total_sales_units int, replenishment_units int,
    replenishment_flag int, units_on_order int, units_in_transit int, units_in_dc int"""

DATE_COLUMN = "stock_date"
SERIES_KEY = ("store_id", "sku")
DAY_KEY = (DATE_COLUMN, *SERIES_KEY)
FORWARD_FILL_COLUMNS = (
    "product_category",
    "on_hand_inventory_units",
    "units_on_order",
    "units_in_transit",
    "units_in_dc",
)

SERIES_WINDOW = "(PARTITION BY store_id, sku)"
ORDERED_WINDOW = "(PARTITION BY store_id, sku ORDER BY stock_date)"
CUMULATIVE_WINDOW = (
    "(PARTITION BY store_id, sku ORDER BY stock_date ROWS UNBOUNDED PRECEDING)"
)
PRECEDING_WINDOW = """(PARTITION BY store_id, sku ORDER BY stock_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def rolling_window_sql(window_size: int) -> str:
    """Return a per-series window spec for the current row and up to ``window_size - 1`` before it."""
    return f"(PARTITION BY store_id, sku ORDER BY stock_date ROWS {window_size - 1} PRECEDING)"


def prepare_panel(panel_df: DataFrame) -> DataFrame:
    """Fill date gaps within each series, marking the inserted rows with ``is_added``.

    Stock levels and category are forward-filled; leading nulls remain. Null movements become 0, and
    a null replenishment flag is derived from the units delivered. Non-null values are unchanged.
    """
    forward_fill_exprs = {
        name: f"last({name}, true) OVER {CUMULATIVE_WINDOW}"
        for name in FORWARD_FILL_COLUMNS
    }
    days_to_next_row = f"coalesce(datediff(lead({DATE_COLUMN}) OVER {ORDERED_WINDOW}, {DATE_COLUMN}), 1)"
    movement_exprs = {
        "total_sales_units": "coalesce(total_sales_units, 0)",
        "replenishment_units": "coalesce(replenishment_units, 0)",
        "replenishment_flag": "coalesce(replenishment_flag, if(replenishment_units > 0, 1, 0))",
    }
    zero_fill_exprs = {
        name: f"if(_later > 0, 0, {value})" for name, value in movement_exprs.items()
    }
    return (
        panel_df.withColumns(exprs(**forward_fill_exprs, _stretch=days_to_next_row))
        .where("_stretch > 0")
        .selectExpr("*", "explode(sequence(0, _stretch - 1)) AS _later")
        .withColumns(
            exprs(**zero_fill_exprs, stock_date=f"date_add({DATE_COLUMN}, _later)")
        )
        .selectExpr(*StructType.fromDDL(PANEL_SCHEMA).names, "_later > 0 AS is_added")
    )
