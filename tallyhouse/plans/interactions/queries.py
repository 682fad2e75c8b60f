"""Interaction queries over ``grocery_orders`` and ``grocery_lines`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.interactions import datasets
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse


def random_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Randomly split the interactions and save them as training, validation and test tables."""
    warehouse = warehouse or Warehouse.scratch(spark, "interactions")
    return datasets.save_splits(warehouse, _load_interactions(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of positive interactions per user and per user-item pair."""
    return datasets.describe_labels(_load_interactions(spark, data_dir))


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        load_table(spark, data_dir, name)
        for name in ("grocery_orders", "grocery_lines")
    )
    return datasets.build_order_interactions(*tables)
