"""Synchronize a table's Spark catalog entry with its data directories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, literal
from tallyhouse.sources.warehouse import Warehouse

# The sentinel partition value for unpartitioned tables, and Spark's directory name for nulls.
UNPARTITIONED = ""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table, excluding its location."""

    schema: str
    partition_by: str | None
    description: str


class CatalogEntry:
    """An external table whose table or partition locations change with each write."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name
        self._table = warehouse.qualified(name)
        self._root = warehouse.folder(name)
        self._shape: TableMetadata | None = None
        self._folders: Mapping[str, str | None] | None = None

    def point_at(
        self, metadata: TableMetadata, partition_dirs: Mapping[str, str]
    ) -> None:
        """Update catalog locations to match ``partition_dirs``, keyed by partition value.

        The table is re-registered only when its metadata changes.
        """
        location = self._root / partition_dirs.get(UNPARTITIONED, "empty")
        if metadata != self._shape and not self._is_registered(metadata):
            location.make_folder()
            self._warehouse.register_table(
                self._name,
                location,
                StructType.fromDDL(metadata.schema),
                [metadata.partition_by] if metadata.partition_by else [],
                metadata.description,
            )
            self._folders = {}
        elif not metadata.partition_by:
            self._alter(f"SET LOCATION {literal(location.path)}")
        if metadata.partition_by:
            self._point_partitions(metadata.partition_by, partition_dirs)
        self._shape, self._folders = metadata, partition_dirs

    def _is_registered(self, metadata: TableMetadata) -> bool:
        if not self._warehouse.has_table(self._name):
            return False
        catalog = self._warehouse.spark.catalog
        actual_cols = {
            (c.name, c.dataType, c.isPartition)
            for c in catalog.listColumns(self._table)
        }
        expected_cols = {
            (
                field.name,
                field.dataType.simpleString(),
                field.name == metadata.partition_by,
            )
            for field in StructType.fromDDL(metadata.schema)
        }
        description = catalog.getTable(self._table).description or ""
        return actual_cols == expected_cols and description == metadata.description

    def _point_partitions(
        self, partition_col: str, partition_dirs: Mapping[str, str]
    ) -> None:
        def partition_clause(value: str) -> str:
            sql_value = literal(None if value == NULL_PARTITION else value)
            return f"PARTITION ({identifier(partition_col)} = {sql_value})"

        def location_clause(value: str) -> str:
            return f"LOCATION {literal((self._root / partition_dirs[value]).path)}"

        registered_dirs = self._folders
        if registered_dirs is None:
            partition_rows = self._warehouse.spark.sql(
                f"SHOW PARTITIONS {self._table}"
            ).collect()
            registered_dirs = {
                parse_partition_value(name): None for (name,) in partition_rows
            }
        if added := partition_dirs.keys() - registered_dirs.keys():
            self._alter(
                "ADD "
                + " ".join(f"{partition_clause(v)} {location_clause(v)}" for v in added)
            )
        if dropped := registered_dirs.keys() - partition_dirs.keys():
            self._alter("DROP " + ", ".join(map(partition_clause, dropped)))
        for value in registered_dirs.keys() & partition_dirs.keys():
            if registered_dirs[value] != partition_dirs[value]:
                self._alter(f"{partition_clause(value)} SET {location_clause(value)}")

    def _alter(self, clause: str) -> None:
        self._warehouse.spark.sql(f"ALTER TABLE {self._table} {clause}")


def parse_partition_value(dir_name: str) -> str:
    """Extract the partition value from a directory name such as ``yyyy_mm=2016-01``."""
    return unquote(dir_name.partition("=")[2])
