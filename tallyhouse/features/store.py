"""Named feature tables, each with a description and one row per primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, aliased_columns
from tallyhouse.session import cached
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.warehouse import Warehouse, schema_to_ddl
from tallyhouse.streaming.runs import start_foreach_batch


class BadKeysError(ValueError):
    """Raised when rows being written to a feature table have null or duplicate keys."""


class FeatureStore:
    """Manage a warehouse's feature tables. A rejected or failed write leaves a table unchanged."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._tables: dict[str, VersionedTable] = {}

    def create(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        description: str = "",
    ) -> None:
        """Create or replace a table. ``partition_by`` must be functionally dependent on the keys."""
        self._table(name).create(
            df,
            keys,
            partition_by,
            description,
            check=lambda staged_df: check_keys(staged_df, keys),
        )

    def declare(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
        description: str = "",
    ) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        self._table(name).create_if_missing(
            schema_to_ddl(schema), keys, partition_by, description
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace all rows. The schema may change; keys, partitioning and description are kept."""
        keys = self.keys(name)
        self._table(name).replace(
            df, check=lambda staged_df: check_keys(staged_df, keys)
        )

    def merge(self, name: str, df: DataFrame) -> None:
        """Upsert rows by key. Only the affected partitions are read."""
        with cached(df):
            check_keys(df, self.keys(name))
            self._table(name).upsert(df)

    def start_merging(
        self, name: str, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation's updated rows in each micro-batch.

        Writes are idempotent: a retried batch writes the same values, so nothing is double-counted.
        """
        return start_foreach_batch(
            df,
            lambda batch_df, _: self.merge(name, batch_df),
            self.warehouse.progress_path(name),
            trigger_interval,
            output_mode="update",
        )

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def keys(self, name: str) -> list[str]:
        return list(self._table(name).version.keys)

    def _table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.warehouse, name)
        return self._tables[name]


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``BadKeysError``, with an example, if any key contains a null or is duplicated."""
    key_cols = [identifier(key) for key in keys]
    is_invalid = " OR ".join(
        ["_rows > 1", *(f"{column} IS NULL" for column in key_cols)]
    )
    invalid_count, example = (
        df.groupBy(*key_cols)
        .agg(*aliased_columns(_rows="count(*)"))
        .where(is_invalid)
        .selectExpr("count(*)", f"any_value(struct({', '.join(key_cols)}))")
        .first()
    )
    if invalid_count:
        raise BadKeysError(
            f"{invalid_count} keys are null or repeated, such as {example.asDict()}"
        )
