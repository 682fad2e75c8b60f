"""Tests for taxi trip feature tables, feature lookups, and fare models."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tallyhouse.features import FeatureStore
from tallyhouse.functions.time import TimeRange
from tallyhouse.plans.taxi import expected_sql, fares, feeds, queries, windows
from tallyhouse.plans.taxi.tables import DROPOFF_TABLE, PICKUP_TABLE
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    delete_last_commits,
    write_parquet_batch,
    fetch_sql_rows,
)

MIDNIGHT = datetime(2016, 2, 1)
RELATIVE_ERROR = "sqrt(avg(pow(prediction - fare_amount, 2))) / stddev(fare_amount)"


def make_trip(offset_minutes, fare=10.0, zip_code=1, start=MIDNIGHT):
    event_time = (
        None if offset_minutes is None else start + timedelta(minutes=offset_minutes)
    )
    return (0, event_time, event_time, 1.0, fare, zip_code, zip_code, start)


def to_epoch_seconds(offset_minutes):
    return int(MIDNIGHT.replace(tzinfo=timezone.utc).timestamp()) + offset_minutes * 60


@pytest.fixture(scope="module")
def odd_tables(frame, write_tables) -> str:
    """Write synthetic trips with distance-based fares and some null or invalid values.

    Timestamps span a month boundary and include values on and just after 15-minute boundaries.
    """
    rng = random.Random(13)
    trips = []
    for n in range(1500):
        start = MIDNIGHT + timedelta(
            minutes=5 * rng.randint(-900, 600), microseconds=n % 2
        )
        miles = rng.uniform(0, 12)
        zips = rng.choices([20001, 20002, 20003], k=2)
        fare = 3 + 2.5 * miles + 4 * (20002 in zips) + rng.gauss(0, 1)
        row = [
            n,
            start,
            start + timedelta(minutes=rng.choice([-5, 10, 30])),
            miles,
            fare,
            *zips,
        ]
        if rng.random() < 0.06:
            row[rng.randint(1, 6)] = None
        elif rng.random() < 0.02:
            row[rng.randint(3, 4)] = rng.choice([math.nan, math.inf, -1.0])
        trips.append([*row, start])
    return write_tables(taxi_trips=frame(trips, windows.TRIP_SCHEMA))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.pickup_feature_table, expected_sql.PICKUP_FEATURES),
        (queries.dropoff_feature_table, expected_sql.DROPOFF_FEATURES),
        (queries.weekend_rides_report, expected_sql.WEEKEND_RIDES),
        (queries.fare_training_set, expected_sql.FARE_TRAINING_SET),
    ],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_trip_falls_in_four_sliding_windows_keyed_by_end_time(frame):
    trips = [
        make_trip(-30),
        make_trip(-30, fare=-4.0),
        make_trip(-15, fare=None),
        make_trip(None),
        make_trip(0, 1.0, None),
    ]
    assert_rows(
        windows.pickup_features(frame(trips, windows.TRIP_SCHEMA)),
        [
            (1, to_epoch_seconds(-15), "2016-01", 3, 2),
            *((1, to_epoch_seconds(end), "2016-02", 3, 3) for end in (0, 15, 30)),
            (1, to_epoch_seconds(45), "2016-02", None, 1),
        ],
    )


def test_weekend_flag_uses_window_end_in_local_time(frame):
    friday_night = datetime(2016, 1, 9, 4, 45)
    sunday_night = datetime(2016, 1, 11, 4, 45)
    trips = frame(
        [make_trip(0, start=friday_night), make_trip(0, start=sunday_night)],
        windows.TRIP_SCHEMA,
    )
    assert column(
        windows.dropoff_features(trips), "dropoff_is_weekend", order="ts"
    ) == [1, 0]


def test_backfill_overwrites_windows_without_double_counting(
    warehouse, frame, tmp_path
):
    initial_trips = [make_trip(-30), make_trip(-30), make_trip(0)]
    late_trips = [make_trip(-30), make_trip(0), make_trip(0)]
    for table in (PICKUP_TABLE, DROPOFF_TABLE):
        table.create(FeatureStore(warehouse), frame(initial_trips, windows.TRIP_SCHEMA))
    write_parquet_batch(
        tmp_path, frame(initial_trips + late_trips, windows.TRIP_SCHEMA)
    )
    for _ in range(2):
        pickups = feeds.backfill_features(warehouse, str(tmp_path), TimeRange(MIDNIGHT))
    dropoffs = warehouse.table(DROPOFF_TABLE.name)
    assert column(pickups, "count_trips_window_1h_pickup_zip", order="ts") == [
        2,
        2,
        3,
        3,
        3,
        3,
    ]
    assert column(dropoffs, "count_trips_window_30m_dropoff_zip", order="ts") == [2, 3]


@pytest.mark.parametrize(
    ("feed", "windows_sql"),
    [
        (feeds.keep_pickup_features, expected_sql.pickup_windows),
        (feeds.keep_dropoff_features, expected_sql.dropoff_windows),
    ],
)
def test_streams_count_late_trips_once(
    spark, warehouse, tables, tmp_path, feed, windows_sql
):
    trips = load_table(spark, tables, "taxi_trips")
    write_parquet_batch(tmp_path, trips.where("hash(trip_id) < 0"))
    feed(warehouse, str(tmp_path))
    delete_last_commits(warehouse)
    write_parquet_batch(tmp_path, trips.where("hash(trip_id) >= 0"))
    assert_matches_sql(feed(warehouse, str(tmp_path)), tables, windows_sql("true"))
    assert list(
        Path(warehouse.progress_path("").removeprefix("file:")).glob("*/state/**/*.zip")
    )


@pytest.fixture(scope="module")
def trained(spark, odd_tables):
    warehouse = Warehouse.scratch(spark, "test")
    return warehouse, queries.fare_model_train(spark, odd_tables, warehouse)


@pytest.mark.models
class TestBoostedModel:
    def test_predicts_held_out_fares(self, trained, odd_tables):
        _, predictions_df = trained
        labeled_ids = fetch_sql_rows(
            odd_tables, "SELECT trip_id FROM taxi_trips WHERE isfinite(fare_amount)"
        )
        assert_rows(predictions_df.select("trip_id"), labeled_ids)
        test_df = predictions_df.where("split_name = 'test'")
        assert test_df.count() == pytest.approx(
            len(labeled_ids) / 4, abs=2 * len(labeled_ids) ** 0.5
        )
        assert test_df.selectExpr(RELATIVE_ERROR).first()[0] < 0.5

    def test_scores_unlabeled_trips_with_null_or_invalid_features(self, trained, frame):
        invalid_rows = [
            (1, *[None] * 7),
            (2, MIDNIGHT, MIDNIGHT, math.nan, None, -5, 99, None),
        ]
        trips = frame(invalid_rows, windows.TRIP_SCHEMA).drop("fare_amount")
        predictions = column(
            fares.score_trips(trained[0], trips), "predicted_fare_amount", "trip_id"
        )
        assert [math.isfinite(fare) for fare in predictions] == [True, True]
