"""Sales queries over the ``lineitem``, ``orders`` and ``part`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import FeatureStore
from tallyhouse.plans.sales import base, customers, sketches
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse

CATEGORIES = ("ECONOMY", "PROMO", "STANDARD")
LAST_QUARTER = (200012, 200011, 200010)
WHOLE_YEAR = tuple(range(200001, 200013))
SKETCH_CONDITIONS = {"promo_trans": customers.PROMO, "month_trans": "month_id = 200012"}


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items enriched with customer, date and category, without saving them."""
    tables = (
        load_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return base.build_sales_lines(*tables)


def base_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and save the sales table, partitioned by month and clustered by date and category."""
    warehouse = warehouse or Warehouse.scratch(spark, "sales")
    return base.save_sales(warehouse, sales_lines(spark, data_dir))


def external_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rows_per_file: int = base.ROWS_PER_FILE,
    codec: str = base.CODEC,
) -> DataFrame:
    """Export line items partitioned by ship month and summarize the registered table."""
    warehouse = warehouse or Warehouse.scratch(spark, "sales")
    line_items = load_table(spark, data_dir, "lineitem")
    exported = base.export_by_month(
        warehouse, "lineitem", line_items, "l_shipdate", rows_per_file, codec
    )
    return base.summarize_monthly_shipments(exported)


def customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    categories: Sequence[str] = CATEGORIES,
    months: Sequence[int] = LAST_QUARTER,
) -> DataFrame:
    """Save each customer's revenue by category and month as a feature table."""
    store = FeatureStore(warehouse or Warehouse.scratch(spark, "sales"))
    return customers.save_sales_grid(
        store, sales_lines(spark, data_dir), categories, months
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's overall and promo sales, transaction counts and derived features."""
    catalog = customers.FEATURE_CATALOG
    totals = catalog.pick("total_sales", "total_trans", "promo_trans", "avg_promo_sale")
    derived = catalog.pick("sales_per_trans", "is_promo_buyer")
    return customers.compute_customer_features(
        sales_lines(spark, data_dir), totals + derived
    )


def customer_monthly_stats(
    spark: SparkSession, data_dir: str, months: Sequence[int] = WHOLE_YEAR
) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each customer's monthly revenue."""
    return customers.compute_monthly_stats(sales_lines(spark, data_dir), months)


def customer_category_stats(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = CATEGORIES,
    months: Sequence[int] = WHOLE_YEAR,
) -> DataFrame:
    """Compute monthly revenue statistics per customer and category, ignoring months without sales."""
    return customers.compute_category_stats(
        sales_lines(spark, data_dir), categories, months
    )


def customer_shopping_rhythm(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute each customer's median days between purchases, overall and per category."""
    return customers.compute_purchase_frequency(
        sales_lines(spark, data_dir), categories
    )


def customer_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's promo and single-month transaction counts from sketches."""
    return sketches.estimate_cardinalities(_build_customer_sketches(spark, data_dir))


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each customer's transactions match both sketch conditions."""
    return sketches.estimate_overlap(
        _build_customer_sketches(spark, data_dir),
        *SKETCH_CONDITIONS,
        name="total_trans_promo_1m",
    )


def transaction_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save sketches per month and category, then roll them up into coarser distinct counts."""
    warehouse = warehouse or Warehouse.scratch(spark, "sales")
    return sketches.roll_up_sketches(
        sketches.save_month_sketches(warehouse, sales_lines(spark, data_dir))
    )


def _build_customer_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.build_customer_sketches(
        sales_lines(spark, data_dir), SKETCH_CONDITIONS
    )
