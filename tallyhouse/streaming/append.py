"""An append-only table with exactly-once batch writes from multiple streams.

Spark's file sink allows one stream per directory and cannot be called from ``foreachBatch``.
Instead, each batch is written to a hidden staging directory and renamed to a path derived from its
batch ID. If that path exists, the batch is already committed. This requires a file system with
atomic directory renames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal
from tallyhouse.sources.catalog import parse_partition_value
from tallyhouse.sources.tables import small_frame
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sources import FILES_PER_BATCH, read_parquet_stream


class AppendTable:
    """An append-only table stored as batch directories. Created empty if it does not exist."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.root = warehouse.folder(name)
        self._fields = StructType.fromDDL(schema)
        if not warehouse.has_table(name):
            self.root.make_folder()
            options = {"recursiveFileLookup": "true"}
            warehouse.register_table(name, self.root, self._fields, options=options)

    def append(self, df: DataFrame, group: str, batch_id: int) -> DataFrame:
        """Idempotently append a batch to subdirectory ``group`` and return its committed rows."""
        return self.append_grouped(df, literal(group), batch_id)

    def append_grouped(
        self, df: DataFrame, group_expr: str, batch_id: int
    ) -> DataFrame:
        """Append a batch, routing rows to subdirectories by the SQL expression ``group_expr``.

        Groups committed by an earlier attempt are left unchanged. Returns the batch's committed
        rows for the groups present in ``df``.
        """
        staging_dir = self.root.new_child("_draft")
        batch_dirs = []
        grouped_df = df.to(self._fields).selectExpr("*", f"{group_expr} AS subfolder")
        try:
            grouped_df.write.partitionBy("subfolder").parquet(staging_dir.path)
            for name in staging_dir.names():
                batch_dirs.append(get_batch_dir(parse_partition_value(name), batch_id))
                if not (self.root / batch_dirs[-1]).exists():
                    (staging_dir / name).move_to(self.root / batch_dirs[-1])
        finally:
            staging_dir.remove()
        self.warehouse.spark.catalog.refreshTable(self.warehouse.qualified(self.name))
        return self.read(batch_dirs)

    def read(self, groups: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally only from the subdirectories in ``groups``."""
        folders = (
            [self.root] if groups is None else [self.root / group for group in groups]
        )
        if not folders:
            return small_frame(self.warehouse.spark, [], self.schema)
        reader = self.warehouse.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a stream, starting from the earliest data."""
        return read_parquet_stream(
            self.warehouse.spark, self.root.path, self.schema, files_per_batch
        )


def get_batch_dir(group: str, batch_id: int) -> str:
    """Return a batch's directory relative to the table root."""
    return f"{group}/{batch_id:012d}"
