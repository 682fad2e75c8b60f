"""Photo queries over the ``image_files`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.images import ingest
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse


def label_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the photo table and count total and large photos per label."""
    warehouse = warehouse or Warehouse.scratch(spark, "images")
    ingest.save_photos(warehouse, load_table(spark, data_dir, "image_files"))
    return ingest.count_photos_by_label(warehouse)
