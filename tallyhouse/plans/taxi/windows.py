"""Windowed trip features per zip, for both batch and streaming DataFrames.

Rows are keyed by ``zip`` and ``ts``, the window end in epoch seconds. The window is part of the
shuffle key and sums use map-side aggregation, so high-volume zips do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import flag, aliased_columns
from tallyhouse.functions.time import TimeRange, floor_epoch, is_weekend, month_text

TRIP_SCHEMA = """
    trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int,
    received_at timestamp_ntz"""

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_STEP_MINUTES = 15
DROPOFF_STEP_MINUTES = 30
CITY_TIMEZONE = "America/New_York"

WINDOW_COLUMNS = (
    "zip",
    f"{floor_epoch('window.end')} AS ts",
    f"{month_text('window.end')} AS yyyy_mm",
)


def pickup_features(trips: DataFrame, time_range: TimeRange = TimeRange()) -> DataFrame:
    """Compute trip count and mean fare per pickup zip over 1-hour windows with a 15-minute slide.

    Batch input is pre-aggregated into 15-minute buckets, so only partial sums, not individual
    trips, are expanded into their four overlapping windows. Streaming input skips this step
    because update mode allows only one aggregation.
    """
    slide_duration = f"{PICKUP_STEP_MINUTES} minutes"
    agg_cols = aliased_columns(
        trips="sum(trips)", fares="sum(fares)", fare_total="sum(fare_total)"
    )
    per_trip_cols = aliased_columns(
        trips="1", fares="int(fare_amount IS NOT NULL)", fare_total="fare_amount"
    )
    df = _select_trip_events(trips, "pickup_zip", PICKUP_TIME, time_range).select(
        "zip", "at", *per_trip_cols
    )
    if not trips.isStreaming:
        partial_sums_df = df.groupBy("zip", F.window("at", slide_duration)).agg(
            *agg_cols
        )
        df = partial_sums_df.selectExpr("* EXCEPT (window)", "window.start AS at")
    return (
        df.groupBy("zip", F.window("at", "1 hour", slide_duration))
        .agg(*agg_cols)
        .selectExpr(
            *WINDOW_COLUMNS,
            "float(try_divide(fare_total, fares)) AS mean_fare_window_1h_pickup_zip",
            "int(trips) AS count_trips_window_1h_pickup_zip",
        )
    )


def dropoff_features(
    trips: DataFrame, time_range: TimeRange = TimeRange()
) -> DataFrame:
    """Count trips per drop-off zip over 30-minute tumbling windows.

    Also flags windows that end on a weekend in ``CITY_TIMEZONE``.
    """
    return (
        _select_trip_events(trips, "dropoff_zip", DROPOFF_TIME, time_range)
        .groupBy("zip", F.window("at", f"{DROPOFF_STEP_MINUTES} minutes"))
        .count()
        .selectExpr(
            *WINDOW_COLUMNS,
            "int(count) AS count_trips_window_30m_dropoff_zip",
            f"{flag(is_weekend('window.end', CITY_TIMEZONE))} AS dropoff_is_weekend",
        )
    )


def _select_trip_events(
    trips: DataFrame, zip_col: str, time_col: str, time_range: TimeRange
) -> DataFrame:
    filtered_df = trips.where(f"{zip_col} IS NOT NULL AND {time_range.holds(time_col)}")
    return filtered_df.selectExpr(
        f"{zip_col} AS zip", f"{time_col} AS at", "fare_amount"
    )
