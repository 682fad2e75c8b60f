"""Tables keyed by store and item, partitioned so a batch touches only its stores' partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import hash_bucket
from tallyhouse.sources.versioned import CombineFn, VersionedTable, get_partition_values
from tallyhouse.sources.warehouse import Warehouse

STORE_ITEM_KEY = ("store_id", "item_id")
STORE_GROUPS = 64


class StorePartitionedTable:
    """A table hash-partitioned by store into ``store_groups`` partitions, created if missing.

    The partition count is fixed at creation. Set it well above the typical stores per batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        store_groups: int = STORE_GROUPS,
    ) -> None:
        partition_column = f"group_of_{store_groups}"
        self.versions = VersionedTable(warehouse, name)
        self.versions.create_if_missing(
            f"{schema}, {partition_column} int",
            STORE_ITEM_KEY,
            partition_by=partition_column,
        )
        self._group = self.versions.version.partition_by
        self.store_groups = int(self._group.removeprefix("group_of_"))

    def read(self, stores_of: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions containing the stores in ``stores_of``."""
        partitions = (
            None
            if stores_of is None
            else get_partition_values(self._grouped(stores_of), self._group)
        )
        return self.versions.read(partitions).drop(self._group)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset the record of applied batches."""
        self.versions.create(self._grouped(df), STORE_ITEM_KEY, self._group)

    def upsert(
        self,
        df: DataFrame,
        combine: CombineFn | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Add the partition column to ``df`` and delegate to ``VersionedTable.upsert``."""

        def combine_partitioned(union_df: DataFrame) -> DataFrame:
            return self._grouped(combine(union_df.drop(self._group)))

        self.versions.upsert(
            self._grouped(df), combine and combine_partitioned, batch_id
        )

    def _grouped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{hash_bucket(self.store_groups, 'store_id')} AS {self._group}"
        )
