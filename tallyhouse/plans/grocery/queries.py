"""Grocery queries over ``grocery_orders``, ``grocery_lines`` and ``products`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.grocery import aisles, metrics, orders
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined with their order and product attributes, without saving them."""
    return orders.order_details(*_load_history_tables(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their buyer, aisle and department."""
    return orders.build_purchases(*_load_history_tables(spark, data_dir))


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders, users, products, departments and aisles over three horizons."""
    return metrics.compute_global_metrics(order_details(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's orders, buyers, reorders and order lines over three horizons."""
    return metrics.compute_product_metrics(order_details(spark, data_dir))


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user distinct counts, reorders and lines over three horizons, and order medians."""
    return metrics.compute_user_metrics(order_details(spark, data_dir))


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per product, as a cheaper alternative to exact counts."""
    return metrics.estimate_product_reach(order_details(spark, data_dir))


def aisle_buyer_similarity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the Jaccard similarity of the buyer sets of each pair of aisles using MinHash."""
    warehouse = warehouse or Warehouse.scratch(spark, "grocery")
    return aisles.compute_similarity_matrix(
        aisles.save_signatures(warehouse, purchases(spark, data_dir))
    )


def _load_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("grocery_orders", "grocery_lines", "products")
    return [load_table(spark, data_dir, name) for name in table_names]
