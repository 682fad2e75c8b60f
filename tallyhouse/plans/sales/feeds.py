"""Sales jobs that ingest file feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.sales import base
from tallyhouse.sources.warehouse import Warehouse


def reload_months(warehouse: Warehouse, extract: str) -> DataFrame:
    """Overwrite the month partitions in a corrected extract, then summarize the full sales table.

    ``extract`` is the path to a Parquet dataset with the columns of the sales table.
    """
    df = warehouse.spark.read.parquet(extract)
    schema = warehouse.table(base.SALES_TABLE).schema
    return base.summarize_monthly_sales(
        base.reload_months(warehouse, df.select(schema.names).to(schema))
    )
