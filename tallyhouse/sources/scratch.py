"""Intermediate tables in the cluster's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import apply_defaults, get_shared_dir
from tallyhouse.sources.storage import Location


class ScratchSpace:
    """A unique directory for the intermediate tables of one run.

    Saved tables are materialized once, survive executor loss, and give the optimizer size
    statistics. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = (Location(spark, get_shared_dir(spark)) / "tallyhouse").new_child(
            prefix
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` to Parquet with the given options and read it back."""
        path = self.folder.new_child("table").path
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_counted(
        self, df: DataFrame, agg_expr: str = "count(*)"
    ) -> tuple[DataFrame, int]:
        """Save ``df`` and return it with the result of ``agg_expr`` (the row count by default)."""
        # An Observation would avoid this extra job, but in Spark 4.1 it leaves the session unable
        # to apply newly fitted classifiers.
        saved_df = self.save(df)
        return saved_df, saved_df.selectExpr(agg_expr).first()[0]
