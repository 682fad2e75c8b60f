"""Streaming and backfill jobs for a landing directory of taxi trip Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.features import FeatureStore
from tallyhouse.functions.time import TimeRange
from tallyhouse.plans.taxi.tables import DROPOFF_TABLE, PICKUP_TABLE, TripFeatureTable
from tallyhouse.plans.taxi.windows import TRIP_SCHEMA
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import await_streams
from tallyhouse.streaming.sources import FILES_PER_BATCH, read_parquet_stream


def keep_pickup_features(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream updates to the one-hour sliding-window trip count and mean fare per pickup zip."""
    return _stream_feature_table(
        PICKUP_TABLE, warehouse, folder, every, files_per_batch
    )


def keep_dropoff_features(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream updates to the 30-minute trip count and weekend flag per drop-off zip."""
    return _stream_feature_table(
        DROPOFF_TABLE, warehouse, folder, every, files_per_batch
    )


def backfill_features(
    warehouse: Warehouse, folder: str, time_range: TimeRange
) -> DataFrame:
    """Recompute a time range of both feature tables to include late-arriving trips.

    Returns the pickup table. Streaming jobs need no backfill: they process late trips on arrival.
    """
    store = FeatureStore(warehouse)
    trips = warehouse.spark.read.schema(TRIP_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    for table in (PICKUP_TABLE, DROPOFF_TABLE):
        table.merge(store, trips, time_range)
    return store.read(PICKUP_TABLE.name)


def _stream_feature_table(
    table: TripFeatureTable,
    warehouse: Warehouse,
    folder: str,
    every: str | None,
    files_per_batch: int,
) -> DataFrame:
    store = FeatureStore(warehouse)
    trips = read_parquet_stream(warehouse.spark, folder, TRIP_SCHEMA, files_per_batch)
    await_streams(table.start(store, trips, every))
    return store.read(table.name)
