"""Tests for out-of-stock alerts and sales forecasts in batch and streaming modes."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tallyhouse.plans.shelf import (
    availability,
    expected_sql,
    feeds,
    forecast,
    out_of_stock,
    queries,
)
from tallyhouse.plans.shelf.panel import DATE_COLUMN, PANEL_SCHEMA, prepare_panel
from tallyhouse.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    delete_last_commits,
    write_parquet_batch,
    fetch_sql_rows,
)

FIRST_DAY = date(2021, 1, 1)
LEAD_TIMES_SCHEMA = """
    store_id bigint, sku bigint,
    lead_time_in_dc int, lead_time_in_transit int, lead_time_on_order int"""


@pytest.fixture
def series(frame):
    """Return a factory that builds a store-SKU panel from daily values; other columns are null."""

    def build_panel(**values):
        column_names = StructType.fromDDL(PANEL_SCHEMA).names
        rows = [
            dict(zip(values, row, strict=True))
            for row in zip(*values.values(), strict=True)
        ]
        for day_offset, row in enumerate(rows):
            row.update(stock_date=FIRST_DAY + timedelta(day_offset), store_id=1, sku=1)
        return frame(
            [[row.get(name) for name in column_names] for row in rows], PANEL_SCHEMA
        )

    return build_panel


@pytest.fixture(scope="module")
def odd_tables(frame, write_tables) -> str:
    """Write time series of widely varying lengths with date gaps, nulls and invalid values."""
    rng = random.Random(5)

    def sample_or_null(*values):
        return rng.choice([None, *values])

    panel_rows = [
        (
            *(
                FIRST_DAY + timedelta(day_offset),
                sku % 2,
                sku,
                rng.choice([None, "Tea", "tea"]),
            ),
            *(
                sample_or_null(-3, 0, 5, 9, 60),
                sample_or_null(0, 0, 0, 1, 4, 9, -2) if sku else None,
            ),
            *(sample_or_null(0, 0, 12), sample_or_null(0, 0, 1, 1, 2, -1)),
            *(sample_or_null(0, 0, 9), sample_or_null(0, 0, 1), sample_or_null(0, 0)),
        )
        for sku, num_days in enumerate([12, 1, 2, 9, 11, 12, 13, 33, 91, 92, 150, 175])
        for day_offset in rng.sample(range(181), num_days)
    ]
    lead_times = [
        (sku % 2, sku, sample_or_null(0, 2), sample_or_null(1, 5), sample_or_null(3))
        for sku in range(3, 14)
    ]
    return write_tables(
        shelf_days=frame(panel_rows, PANEL_SCHEMA),
        lead_times=frame(lead_times * 2, LEAD_TIMES_SCHEMA),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.prepared_panel, expected_sql.PREPARED_PANEL),
        (queries.phantom_inventory, expected_sql.PHANTOM_INVENTORY),
        (queries.estimated_on_hand, expected_sql.ESTIMATED_ON_HAND),
        (queries.replenishment_metrics, expected_sql.REPLENISHMENT_METRICS),
        (queries.safety_stock_levels, expected_sql.SAFETY_STOCK_LEVELS),
        (queries.safety_stock_alerts, expected_sql.SAFETY_STOCK_ALERTS),
        (queries.lead_time_alerts, expected_sql.LEAD_TIME_ALERTS),
        (queries.zero_sales_alerts, expected_sql.ZERO_SALES_ALERTS),
        (queries.flag_table, expected_sql.INVENTORY_FLAGS),
        (queries.forecast_table, expected_sql.SALES_FORECAST),
        (queries.off_sales_alerts, expected_sql.OFF_SALES_ALERTS),
        (queries.availability_report, expected_sql.AVAILABILITY_REPORT),
        (queries.alert_summary, expected_sql.ALERT_SUMMARY),
        (queries.forecast_accuracy, expected_sql.FORECAST_ACCURACY),
        (queries.forecast_recent_window, expected_sql.RECENT_WINDOW),
    ],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_phantom_inventory_is_flagged_only_above_five_days_of_sales(series):
    panel_df = series(
        on_hand_inventory_units=[50, 38, 25],
        total_sales_units=[2, 2, 2],
        replenishment_units=[0, 0, 0],
    )
    phantom_df = out_of_stock.with_phantom_stock(panel_df)
    assert column(phantom_df, "phantom_inventory", DATE_COLUMN) == [0, 10, 11]
    assert column(phantom_df, "phantom_inventory_ind", DATE_COLUMN) == [0, 0, 1]


def test_stock_estimate_starts_at_zero_and_is_clamped_between_zero_and_book_stock(
    series,
):
    panel_df = series(
        on_hand_inventory_units=[20, 28, 3, -2, None],
        total_sales_units=[0, 2, None, 5, None],
        replenishment_units=[20, 10, 0, 0, 6],
        replenishment_flag=[1, 1, 0, 0, 1],
    )
    estimates_df = out_of_stock.with_stock_estimate(panel_df)
    assert column(estimates_df, "estimated_on_hand_inventory", DATE_COLUMN) == [
        0,
        8,
        3,
        0,
        6,
    ]


def test_null_sales_do_not_extend_or_reset_zero_sales_streak(series):
    alerts_df = out_of_stock.with_zero_sales_alerts(
        series(total_sales_units=[0, None, 0, 3, None, 0])
    )
    assert column(alerts_df, "total_days_wo_sales", DATE_COLUMN) == [1, 1, 2, 0, 0, 1]


def test_accelerating_sales_decline_triggers_alert(series):
    panel_df = series(total_sales_units=[100, 100, 90, 60, 10, 10])
    alerts_df = availability.with_off_sales_alerts(
        forecast.get_actual_and_predicted_sales(panel_df)
    )
    assert column(alerts_df, "predicted_sales_units", DATE_COLUMN) == [
        100,
        100,
        100,
        92,
        66,
        21,
    ]
    assert column(alerts_df, "off_sales_alert", DATE_COLUMN) == [0, 0, 0, 0, 1, 0]


def test_initial_level_is_regression_intercept_of_first_ten_observations(spark):
    sales = [3, 9, 4, 0, 12, 7, 7, 20, 1, 15, 999]
    (initial_level,) = (
        spark.range(1)
        .selectExpr(forecast.initial_level_sql(f"array{tuple(sales)}"))
        .first()
    )
    assert initial_level == pytest.approx(np.polyfit(range(1, 11), sales[:10], 1)[1])


def test_rejects_out_of_range_smoothing_factor(series):
    with pytest.raises(ValueError, match="smoothing factor"):
        forecast.with_sales_forecast(series(total_sales_units=[1]), alpha=1.2)


def test_fitted_smoothing_factors_match_grid_search(spark, odd_tables):
    def compute_mse(sales, alpha):
        level = (
            np.polyfit(range(1, 11), sales[:10], 1)[1] if len(sales) >= 10 else sales[0]
        )
        squared_error_sum = 0
        for observed in sales:
            squared_error_sum += (observed - level) ** 2
            level = alpha * observed + (1 - alpha) * level
        return squared_error_sum / len(sales)

    daily_sales_sql = "SELECT sku, list(total_sales_units ORDER BY stock_date) FROM shelf_days GROUP BY sku"
    fits_by_sku = {
        row.sku: row for row in queries.forecast_alpha_fit(spark, odd_tables).collect()
    }
    for sku, daily_sales in fetch_sql_rows(odd_tables, daily_sales_sql):
        fit, sales = fits_by_sku.pop(sku), [
            units for units in daily_sales if units is not None
        ]
        assert fit.observations == len(sales)
        if sales:
            assert fit.default_mse == pytest.approx(compute_mse(sales, 0.8))
            assert fit.fitted_mse == pytest.approx(compute_mse(sales, fit.alpha))
            assert fit.fitted_mse == pytest.approx(
                min(compute_mse(sales, n / 100) for n in range(101))
            )
        else:
            assert (fit.default_mse, fit.alpha, fit.fitted_mse) == (None, None, None)
    assert not fits_by_sku


def test_streaming_results_match_batch_after_crash_recovery(
    spark, warehouse, odd_tables, tmp_path
):
    panel_df = load_table(spark, odd_tables, "shelf_days")
    for months in ([1, 2], [3, 4, 5], [5, 6]):
        write_parquet_batch(
            tmp_path, panel_df.where(f"month(stock_date) IN {tuple(months)}")
        )
        alerts_df = feeds.stream_phantom_alerts(warehouse, str(tmp_path))
        levels_df = feeds.stream_sales_levels(warehouse, str(tmp_path))
        delete_last_commits(warehouse)

    expected_alerts_df = queries.phantom_inventory(spark, odd_tables).where(
        "phantom_inventory_ind = 1"
    )
    assert_rows(alerts_df, expected_alerts_df.select(*alerts_df.columns).collect())
    latest_levels_sql = f"""
        SELECT store_id, sku, last_date, n, round(level)
        FROM (SELECT store_id, sku, max(stock_date) AS last_date, count(total_sales_units) AS n
            FROM shelf_days GROUP BY ALL)
        LEFT JOIN ({expected_sql.SALES_LEVELS}) USING (store_id, sku, n)"""
    assert_rows(levels_df, fetch_sql_rows(odd_tables, latest_levels_sql))


def test_late_records_are_quarantined_exactly_once(frame, warehouse, tmp_path):
    def make_row(day_offset, sku, sales):
        return (
            FIRST_DAY + timedelta(day_offset),
            1,
            sku,
            "fruit",
            50,
            sales,
            0,
            0,
            0,
            0,
            0,
        )

    late_row = make_row(1, 7, 900)
    duplicate_row = make_row(2, 7, 4)
    new_series_row = make_row(0, 8, 6)
    for rows in (
        [make_row(0, 7, 4), make_row(2, 7, 4)],
        [late_row, duplicate_row, new_series_row],
        [make_row(3, 7, 4)],
    ):
        write_parquet_batch(tmp_path, frame(rows, PANEL_SCHEMA))
        feeds.stream_phantom_alerts(warehouse, str(tmp_path))
        levels_df = feeds.stream_sales_levels(warehouse, str(tmp_path))
        delete_last_commits(warehouse)

    assert_rows(
        levels_df.select("sku", "observations", "next_sales_units"),
        [(7, 3, 4), (8, 1, 6)],
    )
    streams = ("phantom_alerts", "sales_levels")
    assert_rows(
        feeds.read_late_records(warehouse),
        [
            (stream, duplicate_row[0], *row)
            for stream in streams
            for row in (late_row, duplicate_row)
        ],
    )


def test_prepared_panel_is_complete_and_valid_input_for_availability_job(
    spark, warehouse, odd_tables
):
    prepared_df = queries.prepared_panel(spark, odd_tables, warehouse)
    assert_rows(
        prepare_panel(prepared_df).drop("is_added"),
        prepared_df.drop("is_added").collect(),
    )
    lead_times_df = load_table(spark, odd_tables, "lead_times")
    assert (
        availability.run_availability_job(warehouse, prepared_df, lead_times_df).count()
        == prepared_df.count()
    )
