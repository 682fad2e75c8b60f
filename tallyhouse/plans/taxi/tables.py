"""Pickup and drop-off feature tables: creation, batch upserts and streaming updates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.features import FeatureStore
from tallyhouse.functions.time import TimeRange
from tallyhouse.plans.taxi.windows import dropoff_features, pickup_features
from tallyhouse.session import session_settings
from tallyhouse.sources.warehouse import Warehouse

KEYS = ("zip", "ts")
MONTH_COLUMN = "yyyy_mm"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TripFeatureTable:
    """A feature table and the function that computes its rows from trips."""

    name: str
    description: str
    compute: Callable[[DataFrame, TimeRange], DataFrame]

    def create(
        self, store: FeatureStore, trips: DataFrame, time_range: TimeRange = TimeRange()
    ) -> None:
        """Create the table from the trips in ``time_range``."""
        store.create(
            self.name,
            self.compute(trips, time_range),
            KEYS,
            MONTH_COLUMN,
            self.description,
        )

    def merge(
        self, store: FeatureStore, trips: DataFrame, time_range: TimeRange = TimeRange()
    ) -> None:
        """Compute or recompute features for ``time_range`` and upsert them.

        Values are overwritten, not accumulated, so a window that only partly overlaps the range
        ends up reflecting only the trips inside the range.
        """
        store.merge(self.name, self.compute(trips, time_range))

    def start(
        self,
        store: FeatureStore,
        trips: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that upserts features computed from ``trips``.

        Late trips are never dropped, so Spark keeps one small state row per zip and window. State
        grows over time, so it is stored off-heap in RocksDB unless the session configures another
        state store provider.
        """
        features_df = self.compute(trips, TimeRange())
        store.declare(
            self.name, features_df.schema, KEYS, MONTH_COLUMN, self.description
        )
        spark = store.warehouse.spark
        with session_settings(
            spark,
            {
                STATE_STORE_PROVIDER_KEY: spark.conf.get(
                    STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER
                )
            },
        ):
            return store.start_merging(self.name, features_df, every)


PICKUP_TABLE = TripFeatureTable(
    "trip_pickup_features", "Hourly trips and mean fare per pickup zip", pickup_features
)
DROPOFF_TABLE = TripFeatureTable(
    "trip_dropoff_features",
    "Half-hourly trips and weekend flag per drop-off zip",
    dropoff_features,
)


def count_rides_by_day_type(warehouse: Warehouse) -> DataFrame:
    """Query the saved drop-off table with Spark SQL for weekend and weekday ride totals."""
    return warehouse.spark.sql(f"""
        SELECT dropoff_is_weekend, sum(count_trips_window_30m_dropoff_zip) AS num_rides
        FROM {warehouse.qualified(DROPOFF_TABLE.name)}
        GROUP BY ALL
        """)
