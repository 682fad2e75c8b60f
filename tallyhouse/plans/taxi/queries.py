"""Queries over the ``taxi_trips`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import FeatureStore
from tallyhouse.functions.time import TimeRange
from tallyhouse.plans.taxi import fares
from tallyhouse.plans.taxi.tables import (
    DROPOFF_TABLE,
    PICKUP_TABLE,
    TripFeatureTable,
    count_rides_by_day_type,
)
from tallyhouse.session import side_by_side
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse

LOAD_RANGES = (
    TimeRange(datetime(2016, 1, 1), datetime(2016, 1, 31)),
    TimeRange(datetime(2016, 2, 1), datetime(2016, 2, 29)),
)
JANUARY = TimeRange(datetime(2016, 1, 1), datetime(2016, 2, 1))
FEBRUARY = TimeRange(datetime(2016, 2, 1), datetime(2016, 3, 1))


def pickup_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loads: Sequence[TimeRange] = LOAD_RANGES,
) -> DataFrame:
    """Create the pickup feature table from the first range in ``loads`` and upsert the rest."""
    return _populate_feature_store(
        spark, data_dir, warehouse, [PICKUP_TABLE], loads
    ).read(PICKUP_TABLE.name)


def dropoff_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loads: Sequence[TimeRange] = LOAD_RANGES,
) -> DataFrame:
    """Create the drop-off feature table from the first range in ``loads`` and upsert the rest."""
    return _populate_feature_store(
        spark, data_dir, warehouse, [DROPOFF_TABLE], loads
    ).read(DROPOFF_TABLE.name)


def weekend_rides_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return weekend and weekday ride totals from the saved drop-off feature table."""
    return count_rides_by_day_type(
        _populate_feature_store(spark, data_dir, warehouse, [DROPOFF_TABLE]).warehouse
    )


def fare_training_set(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every trip joined with its features from the pickup and drop-off feature tables."""
    store = _populate_feature_store(spark, data_dir, warehouse)
    return fares.training_set(store, _load_trips(spark, data_dir))


def fare_model_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save the boosted fare model, and return predictions for all labeled trips."""
    store = _populate_feature_store(spark, data_dir, warehouse)
    return fares.train_boosted_model(store, _load_trips(spark, data_dir))


def fare_model_date_holdout(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    train_range: TimeRange = JANUARY,
    validation_range: TimeRange = FEBRUARY,
) -> DataFrame:
    """Train a random forest on one month of fares and evaluate its MSE on the next."""
    warehouse = warehouse or Warehouse.scratch(spark, "taxi")
    trips = _load_trips(spark, data_dir)
    return fares.validate_forest_by_date(
        warehouse, trips, train_range, validation_range
    )


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "taxi_trips")


def _populate_feature_store(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    tables: Sequence[TripFeatureTable] = (PICKUP_TABLE, DROPOFF_TABLE),
    loads: Sequence[TimeRange] = LOAD_RANGES,
) -> FeatureStore:
    store = FeatureStore(warehouse or Warehouse.scratch(spark, "taxi"))
    trips = _load_trips(spark, data_dir)

    def populate_table(table: TripFeatureTable) -> None:
        table.create(store, trips, loads[0])
        for time_range in loads[1:]:
            table.merge(store, trips, time_range)

    side_by_side(spark, [partial(populate_table, table) for table in tables])
    return store
