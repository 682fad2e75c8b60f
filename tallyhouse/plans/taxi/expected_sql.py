"""Reference DuckDB SQL for the taxi queries."""


def pickup_windows(condition: str) -> str:
    """Return SQL for the pickup features of trips matching ``condition``."""
    return f"""
    SELECT pickup_zip AS zip, ts, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
        avg(fare_amount)::FLOAT AS mean_fare_window_1h_pickup_zip,
        count(*)::INT AS count_trips_window_1h_pickup_zip
    FROM (SELECT *, (epoch_us(tpep_pickup_datetime) // 900000000 + unnest([1, 2, 3, 4])) * 900 AS ts
        FROM taxi_trips WHERE {condition})
    WHERE pickup_zip IS NOT NULL AND ts IS NOT NULL GROUP BY pickup_zip, ts
    """


def dropoff_windows(condition: str) -> str:
    """Return SQL for the drop-off features of trips matching ``condition``."""
    return f"""
    SELECT dropoff_zip AS zip, ts, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
        count(*)::INT AS count_trips_window_30m_dropoff_zip,
        (isodow(timezone('America/New_York', to_timestamp(ts))) > 5)::INT AS dropoff_is_weekend
    FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) // 1800000000 + 1) * 1800 AS ts
        FROM taxi_trips WHERE {condition})
    WHERE dropoff_zip IS NOT NULL AND ts IS NOT NULL GROUP BY dropoff_zip, ts
    """


_LOAD_RANGE_FILTER = """{0} >= TIMESTAMP '2016-01-01' AND {0} < TIMESTAMP '2016-01-31'
    OR {0} >= TIMESTAMP '2016-02-01' AND {0} < TIMESTAMP '2016-02-29'""".format

PICKUP_FEATURES = pickup_windows(_LOAD_RANGE_FILTER("tpep_pickup_datetime"))
DROPOFF_FEATURES = dropoff_windows(_LOAD_RANGE_FILTER("tpep_dropoff_datetime"))

WEEKEND_RIDES = f"""
SELECT dropoff_is_weekend, sum(count_trips_window_30m_dropoff_zip)::BIGINT AS num_rides
FROM ({DROPOFF_FEATURES}) GROUP BY 1
"""

FARE_TRAINING_SET = f"""
SELECT trip_id, trip_distance, fare_amount, pickup_zip, dropoff_zip,
    mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip,
    count_trips_window_30m_dropoff_zip, dropoff_is_weekend
FROM taxi_trips
LEFT JOIN ({PICKUP_FEATURES}) p ON p.zip = pickup_zip
    AND p.ts = (epoch_us(tpep_pickup_datetime) + 899999999) // 900000000 * 900
LEFT JOIN ({DROPOFF_FEATURES}) d ON d.zip = dropoff_zip
    AND d.ts = (epoch_us(tpep_dropoff_datetime) + 1799999999) // 1800000000 * 1800
"""
