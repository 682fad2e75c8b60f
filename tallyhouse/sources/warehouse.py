"""A database and the root directory for its tables, streaming checkpoints and models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, literal
from tallyhouse.session import apply_defaults, get_shared_dir
from tallyhouse.sources.storage import Location


class Warehouse:
    """Storage for job outputs. The database is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, root: str) -> None:
        self.spark = spark
        self.database = database
        self.root = Location(spark, root).absolute()
        apply_defaults(spark)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} "
            f"LOCATION {literal(self.root.path)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory, for runs without one."""
        root = (Location(spark, get_shared_dir(spark)) / "tallyhouse").new_child(prefix)
        return cls(spark, root.name.replace("-", "_"), root.path)

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL identifier of a table or view."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def folder(self, name: str) -> Location:
        """Return a table's directory."""
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return self.root / name

    def progress_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, kept with the tables as they store its batch IDs."""
        return (self.root / "_progress" / stream_name).path

    def table(self, name: str) -> DataFrame:
        """Read a table or view.

        Without a metastore the catalog is session-scoped, so a table that an earlier session saved
        with ``replace_table`` is read directly from its directory.
        """
        if not self.has_table(name) and (self.folder(name) / "_SUCCESS").exists():
            return self.spark.read.parquet(self.folder(name).path)
        return self.spark.table(self.qualified(name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and register it as an external table.

        ``options`` are passed to the Parquet writer. Returns the saved table.
        """
        table_dir = self.folder(name)
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **options
        )
        writer.partitionBy(*partition_by).parquet(table_dir.path)
        self.register_table(name, table_dir, df.schema, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(name))
        return self.table(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.folder(name).path)
        self.spark.catalog.recoverPartitions(self.qualified(name))
        return self.table(name)

    def replace_view(self, name: str, query: str) -> DataFrame:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.table(name)

    def register_table(
        self,
        name: str,
        folder: Location,
        schema: StructType,
        partition_by: Sequence[str] = (),
        description: str = "",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register Parquet files as an external table, replacing any existing catalog entry."""
        clauses = [f"LOCATION {literal(folder.path)}"]
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            )
        if description:
            clauses.append(f"COMMENT {literal(description)}")
        if options:
            pairs = (
                f"{literal(key)} = {literal(value)}" for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        table = self.qualified(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema_to_ddl(schema)}) USING parquet {' '.join(clauses)}"
        )

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string, omitting nullability since Parquet doesn't preserve it."""
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in schema.fields
    )
