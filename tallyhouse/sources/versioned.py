"""Versioned Parquet tables with atomic writes and snapshot reads.

Plain Parquet has no ``MERGE``, and a failed overwrite corrupts the table. Each write therefore
goes to a new directory and is committed by a version file listing the table's directories. Until
that file exists, readers see the previous version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier
from tallyhouse.session import cached
from tallyhouse.sources.catalog import (
    NULL_PARTITION,
    UNPARTITIONED,
    CatalogEntry,
    TableMetadata,
    parse_partition_value,
)
from tallyhouse.sources.storage import Location, OwnedDirectory
from tallyhouse.sources.tables import small_frame
from tallyhouse.sources.warehouse import Warehouse, schema_to_ddl

CheckFn = Callable[[DataFrame], object]
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. ``folders`` maps each partition value to its directory."""

    schema: str
    keys: Sequence[str]
    partition_by: str | None = None
    description: str = ""
    number: int = 0
    last_batch: int = -1
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def shape(self) -> TableMetadata:
        return TableMetadata(self.schema, self.partition_by, self.description)


class VersionedTable:
    """A keyed table with atomic ``replace`` and ``upsert``, also queryable by name in SQL.

    A writer deletes its own superseded directories once ``kept_versions`` newer versions exist,
    which gives in-flight reads time to finish.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, kept_versions: int = 10
    ) -> None:
        self.name = name
        self._spark = warehouse.spark
        self._root = warehouse.folder(name)
        self._entry = CatalogEntry(warehouse, name)
        self._version: TableVersion | None = None
        self._written: list[OwnedDirectory] = []
        self._recent: deque[TableVersion] = deque(maxlen=kept_versions)

    def exists(self) -> bool:
        return self._latest() is not None

    @property
    def version(self) -> TableVersion:
        """The latest committed version."""
        version = self._latest()
        if version is None:
            raise LookupError(f"Table {self.name} does not exist")
        return version

    def create_if_missing(
        self,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        description: str = "",
    ) -> VersionedTable:
        """Create an empty table, or load the existing one and sync its catalog entry."""
        if version := self._latest():
            self._entry.point_at(version.shape, version.folders)
        else:
            schema_ddl = schema_to_ddl(StructType.fromDDL(schema))
            self._publish(
                TableVersion(schema_ddl, list(keys), partition_by, description)
            )
        return self

    def create(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        description: str = "",
        check: CheckFn | None = None,
    ) -> None:
        """Create or redefine the table with the contents of ``df``.

        ``check`` validates the written rows before the commit and can raise to abort it.
        """
        version_number = self.version.number if self.exists() else -1
        base_version = TableVersion(
            schema_to_ddl(df.schema),
            list(keys),
            partition_by,
            description,
            version_number,
        )
        self._write(df, base_version, check)

    def replace(
        self, df: DataFrame, batch_id: int | None = None, check: CheckFn | None = None
    ) -> None:
        """Overwrite the table's data and schema.

        An already committed ``batch_id`` is skipped, so a stream can derive the new rows from the
        existing ones without double-counting a retried batch.
        """
        if version := self._next_after(batch_id):
            self._write(
                df, replace(version, schema=schema_to_ddl(df.schema), folders={}), check
            )

    def upsert(
        self,
        df: DataFrame,
        combine: CombineFn | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert new keys and update existing ones, rewriting only the partitions in ``df``.

        Without ``combine``, ``df`` must have one row per key, which replaces the existing row.
        Otherwise ``combine`` receives the incoming rows plus the existing rows with matching keys
        and must return one row per key. Unmatched rows are unchanged. A key must always map to the
        same partition. ``batch_id`` behaves as in ``replace``.
        """
        if not (version := self._next_after(batch_id)):
            return
        table_schema = StructType.fromDDL(version.schema)
        if sorted(df.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in table_schema
        ):
            raise ValueError(
                f"{self.name} has columns {version.schema}, not {schema_to_ddl(df.schema)}"
            )
        if not version.folders:
            self._write(combine(df) if combine else df, version)
            return
        with cached(df):
            partition_col = version.partition_by
            existing_df = self.read(
                get_partition_values(df, partition_col) if partition_col else None
            )
            self._write(
                _merge_by_key(existing_df, df, list(version.keys), combine), version
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only ``partitions``. Later writes don't affect it."""
        return self._read(self.version, partitions)

    def _next_after(self, batch_id: int | None) -> TableVersion | None:
        """Return the base version for a write, or ``None`` if the batch is already committed."""
        if batch_id is None:
            return self.version
        is_new = batch_id > self.version.last_batch
        return replace(self.version, last_batch=batch_id) if is_new else None

    def _read(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths_by_write_dir = defaultdict(list)
        for value, folder in version.folders.items():
            if partitions is None or value in partitions:
                paths_by_write_dir[folder.partition("/")[0]].append(
                    (self._root / folder).path
                )
        if not paths_by_write_dir:
            return small_frame(self._spark, [], version.schema)
        scans = (
            self._spark.read.schema(version.schema)
            .option("basePath", (self._root / write_dir).path)
            .parquet(*paths)
            for write_dir, paths in paths_by_write_dir.items()
        )
        column_names = StructType.fromDDL(version.schema).names
        return reduce(DataFrame.union, scans).selectExpr(*map(identifier, column_names))

    def _write(
        self, df: DataFrame, base: TableVersion, check: CheckFn | None = None
    ) -> None:
        """Commit a new version on top of ``base``, overwriting the partitions present in ``df``."""
        target_dir = self._root.new_child(f"v{base.number + 1}")
        try:
            partition_dirs = _write_partitions(df, base.partition_by, target_dir)
            if check:
                check(self._read(replace(base, folders=partition_dirs)))
        except Exception:
            target_dir.remove()
            raise
        self._written.append(target_dir)
        self._publish(
            replace(base, number=base.number + 1, folders=base.folders | partition_dirs)
        )
        self._remove_superseded()

    def _publish(self, version: TableVersion) -> None:
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self._version = version
        self._recent.append(version)
        self._entry.point_at(version.shape, version.folders)

    def _remove_superseded(self) -> None:
        in_use = {
            path.partition("/")[0]
            for version in self._recent
            for path in version.folders.values()
        }
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    def _latest(self) -> TableVersion | None:
        if (
            self._version is None
            or self._version_file(self._version.number + 1).exists()
        ):
            version_files = (self._root / "_versions").names()
            if version_files:
                version_json = (
                    self._root / "_versions" / version_files[-1]
                ).read_text()
                self._version = TableVersion(**json.loads(version_json))
        return self._version

    def _version_file(self, version_number: int) -> Location:
        return self._root / "_versions" / f"{version_number:012d}.json"


def _merge_by_key(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: list[str],
    combine: CombineFn | None,
) -> DataFrame:
    update_keys_df = updates_df.select(*keys).distinct()
    if combine:
        updates_df = combine(
            existing_df.join(update_keys_df, keys, "left_semi").unionByName(updates_df)
        )
    return existing_df.join(update_keys_df, keys, "left_anti").unionByName(updates_df)


def get_partition_values(df: DataFrame, partition_col: str) -> set[str]:
    """Return the distinct partition values in ``df``, in the format that ``read`` expects."""
    values_df = df.selectExpr(f"string({identifier(partition_col)})").distinct()
    return {value or NULL_PARTITION for (value,) in values_df.collect()}


def _write_partitions(
    df: DataFrame, partition_col: str | None, target_dir: OwnedDirectory
) -> dict[str, str]:
    if partition_col is None:
        df.write.parquet(target_dir.path)
        return {UNPARTITIONED: target_dir.name}
    # Rebalancing coalesces a small partition into one file while still splitting large ones.
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
        target_dir.path
    )
    return {
        parse_partition_value(name): f"{target_dir.name}/{name}"
        for name in target_dir.names()
    }
