"""Load the order history and denormalize it to one row per order line."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.operators.series import with_following_sum
from tallyhouse.session import side_by_side
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.warehouse import Warehouse

DETAILS_VIEW = "order_details"
# Order lines compress so well that partitions sized by bytes are too large to aggregate in memory.
LINES_PER_TASK = 400_000

# Order tables have no free text, so their files are splittable. Catalog names may be multiline.
ORDER_SCHEMAS = {
    "orders": """order_id bigint, user_id bigint, eval_set string, order_number int,
        order_dow int, order_hour_of_day int, days_since_prior_order float""",
    "order_products": "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
}
CATALOG_SCHEMAS = {
    "products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "aisles": "aisle_id bigint, aisle string",
    "departments": "department_id bigint, department string",
}
SOURCE_SCHEMAS = ORDER_SCHEMAS | CATALOG_SCHEMAS

DETAIL_COLUMNS = (
    "eval_set",
    "user_id",
    "order_number",
    "order_id",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "days_prior_to_last_order",
    "product_id",
    "aisle_id",
    "department_id",
    "reordered",
)


def with_days_to_last_order(orders: DataFrame) -> DataFrame:
    """Add ``days_prior_to_last_order``: the sum of the gaps before the user's later orders.

    Without any known later gap it is 0, or null if the order's own gap is unknown too.
    """
    summed_df = with_following_sum(
        orders, "user_id", "order_number", "days_since_prior_order", "_later"
    )
    days_expr = "coalesce(_later, if(days_since_prior_order IS NULL, NULL, 0D))"
    return summed_df.withColumns(exprs(days_prior_to_last_order=days_expr)).drop(
        "_later"
    )


def build_purchases(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Inner join order lines to their orders and to each product's aisle and department.

    The lines are counted first to scale the number of partitions and keep partition size stable.
    """
    num_partitions = math.ceil(lines.count() / lines_per_task)
    if num_partitions > 1:
        lines, orders = (
            df.repartition(num_partitions, "order_id") for df in (lines, orders)
        )
    product_lookup = products.select("product_id", "aisle_id", "department_id")
    return lines.join(orders, "order_id").join(product_lookup, "product_id")


def order_details(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the denormalized order lines, including ``days_prior_to_last_order``."""
    return build_purchases(with_days_to_last_order(orders), lines, products).select(
        *DETAIL_COLUMNS
    )


def load_source(
    warehouse: Warehouse, table: str, csv_path: str, line_breaks: bool = False
) -> DataFrame:
    """Overwrite one of the five source tables from its CSV files.

    Catalog tables are always read in multiline mode. ``line_breaks`` also enables it for
    ``orders``, which limits parallelism to one task per file.
    """
    multiline = table in CATALOG_SCHEMAS or (line_breaks and table == "orders")
    df = read_csv(
        warehouse.spark, csv_path, SOURCE_SCHEMAS[table], line_breaks=multiline
    )
    if table == "orders":
        df = with_days_to_last_order(df)
    return warehouse.replace_table(table, df)


def prepare_history(
    warehouse: Warehouse, csv_paths: Mapping[str, str], line_breaks: bool = False
) -> DataFrame:
    """Load the tables in ``csv_paths`` concurrently and replace the ``order_details`` view."""
    load_fns = [
        partial(load_source, warehouse, *source, line_breaks)
        for source in csv_paths.items()
    ]
    side_by_side(warehouse.spark, load_fns)
    return warehouse.replace_view(
        DETAILS_VIEW,
        f"""
        SELECT {", ".join(DETAIL_COLUMNS)}
        FROM {warehouse.qualified("order_products")}
        JOIN {warehouse.qualified("orders")} USING (order_id)
        JOIN {warehouse.qualified("products")} USING (product_id)
        """,
    )
