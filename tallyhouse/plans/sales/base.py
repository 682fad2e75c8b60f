"""Build the denormalized sales table and write large fact tables partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.functions.time import is_weekend, month_number
from tallyhouse.sources.warehouse import Warehouse

SALES_TABLE = "sales"
MONTH_COLUMN = "month_id"
ROWS_PER_FILE = 20_000_000
CODEC = "snappy"


def build_sales_lines(
    line_items: DataFrame, orders: DataFrame, parts: DataFrame
) -> DataFrame:
    """Inner-join line items to parts and dated orders. Returned items have a negative amount."""
    dated_orders = orders.where("o_orderdate IS NOT NULL").selectExpr(
        "o_orderkey AS l_orderkey",
        "o_custkey AS customer_id",
        "date(o_orderdate) AS sale_date",
    )
    categories = parts.selectExpr("p_partkey AS l_partkey", "p_type AS category")
    priced_lines = line_items.selectExpr(
        "l_orderkey",
        "l_partkey",
        "l_suppkey AS store_id",
        "l_quantity AS quantity",
        "l_extendedprice * (1 - l_discount) * if(l_returnflag = 'R', -1, 1) AS net_paid",
    )
    return (
        priced_lines.join(categories, "l_partkey")
        .join(dated_orders, "l_orderkey")
        .selectExpr(
            "customer_id",
            "l_orderkey AS ticket_number",
            "store_id",
            "quantity",
            "net_paid",
            "sale_date",
            f"{is_weekend('sale_date')} AS is_weekend",
            "category",
            f"{month_number('sale_date')} AS {MONTH_COLUMN}",
        )
    )


def save_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite the ``sales`` table, partitioned by month and clustered by date and category."""
    return warehouse.replace_table(
        SALES_TABLE, _cluster_by_date_and_category(sales), [MONTH_COLUMN]
    )


def reload_months(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Overwrite the month partitions present in ``extract``, leaving all others unchanged."""
    return warehouse.replace_partitions(
        SALES_TABLE, _cluster_by_date_and_category(extract), [MONTH_COLUMN]
    )


def summarize_monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line count, return count and revenue by month."""
    return sales.groupBy(MONTH_COLUMN).agg(
        *aliased_columns(
            line_count="count(*)",
            return_lines="count_if(net_paid < 0)",
            total_sales="sum(if(net_paid > 0, net_paid, 0))",
        )
    )


def export_by_month(
    warehouse: Warehouse,
    table_name: str,
    facts: DataFrame,
    time_column: str,
    rows_per_file: int = ROWS_PER_FILE,
    codec: str = CODEC,
) -> DataFrame:
    """Write ``facts`` as an external table partitioned by the month of ``time_column``.

    Rows with a null timestamp are dropped. Rebalancing writes a small partition to one file and
    splits a large one across several.
    """
    df = facts.where(f"{time_column} IS NOT NULL").selectExpr(
        "*", f"{month_number(time_column)} AS {MONTH_COLUMN}"
    )
    return warehouse.replace_table(
        table_name,
        df.hint("rebalance", MONTH_COLUMN),
        [MONTH_COLUMN],
        maxRecordsPerFile=rows_per_file,
        compression=codec,
    )


def summarize_monthly_shipments(line_items: DataFrame) -> DataFrame:
    """Aggregate exported line items by month: line and order counts, quantity and ship date range."""
    return line_items.groupBy(MONTH_COLUMN).agg(
        *aliased_columns(
            line_count="count(*)",
            order_count="count(DISTINCT l_orderkey)",
            total_quantity="sum(l_quantity)",
            first_day="date(min(l_shipdate))",
            last_day="date(max(l_shipdate))",
        )
    )


def _cluster_by_date_and_category(sales: DataFrame) -> DataFrame:
    """Cluster rows by date and sort each date by category to enable data skipping.

    Rebalancing coalesces small partitions and splits skewed ones. Unlike range partitioning, it
    needs no sampling pass, which would recompute the joins upstream of ``sales``.
    """
    rebalanced = sales.hint("rebalance", MONTH_COLUMN, "sale_date")
    return rebalanced.sortWithinPartitions(MONTH_COLUMN, "sale_date", "category")
