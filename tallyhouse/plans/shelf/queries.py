"""Shelf queries over the ``shelf_days`` and ``lead_times`` tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.shelf import availability, forecast, out_of_stock
from tallyhouse.plans.shelf.panel import DAY_KEY, PREPARED_TABLE, prepare_panel
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse

REPORT_DATE = date(2021, 6, 20)


def prepared_panel(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fill missing dates and stock movements, and save the panel as input for the alert jobs."""
    warehouse = warehouse or Warehouse.scratch(spark, "shelf")
    return warehouse.replace_table(
        PREPARED_TABLE, prepare_panel(_days(spark, data_dir))
    )


def phantom_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which book stock changed far more than sales and replenishment explain."""
    return out_of_stock.with_phantom_stock(_days(spark, data_dir)).selectExpr(
        *DAY_KEY,
        "mean_sales_to_date AS daily_sales_units",
        "start_on_hand_units",
        "replenishment_units",
        "total_sales_units",
        "end_on_hand_units",
        "phantom_inventory",
        "phantom_inventory_ind",
    )


def estimated_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily on-hand inventory estimate with its cleaned inputs."""
    return _load_stock_estimates(spark, data_dir).selectExpr(
        *DAY_KEY,
        "book_stock AS on_hand_inventory_units",
        "delivered_units AS replenishment_units",
        "coalesce(phantom_inventory, 0) AS phantom_inventory",
        "estimated_on_hand_inventory",
    )


def replenishment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical pre-replenishment stock and the rolling sales rate."""
    return out_of_stock.with_replenishment_metrics(
        _load_stock_estimates(spark, data_dir)
    ).selectExpr(
        *DAY_KEY,
        "prior_inventory",
        "rolling_min_expected_stock",
        "min_expected_stock",
        "daily_sales_units",
    )


def safety_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily safety stock from pre-replenishment stock, sales rate and lead time."""
    return _load_stock_alerts(spark, data_dir).selectExpr(
        *DAY_KEY,
        "min_lead_time",
        "min_expected_stock",
        "daily_sales_units",
        "ss_sales_velocity",
        "safety_stock",
    )


def safety_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days at or below safety stock, and whether inbound units are insufficient."""
    return _load_stock_alerts(spark, data_dir).selectExpr(
        *DAY_KEY,
        "estimated_on_hand_inventory",
        "safety_stock",
        "inbound_units",
        "on_hand_less_than_safety_stock",
        "insufficient_inbound_units",
    )


def lead_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the lead time for earlier inbound stock has elapsed."""
    return _load_stock_alerts(spark, data_dir).selectExpr(
        *DAY_KEY, "lead_time", "lead_date", "prev_lead_time", "insufficient_lead_time"
    )


def zero_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statistically unlikely streaks of zero-sales days."""
    return out_of_stock.with_zero_sales_alerts(_days(spark, data_dir)).selectExpr(
        *DAY_KEY,
        "total_days",
        "total_zero_sales_days",
        "zero_sales_day_probability",
        "total_days_wo_sales",
        "zero_sales_probability",
        "no_sales_flag",
    )


def flag_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the out-of-stock job and return the saved table ``inventory_flagged``."""
    warehouse = warehouse or Warehouse.scratch(spark, "shelf")
    return availability.save_flags(
        warehouse, _days(spark, data_dir), _load_lead_times(spark, data_dir)
    )


def forecast_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast daily sales and return the saved table ``inventory_forecast``."""
    warehouse = warehouse or Warehouse.scratch(spark, "shelf")
    return availability.save_forecast(warehouse, _days(spark, data_dir))


def availability_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full availability job and return the four alert types and the forecast for each day."""
    warehouse = warehouse or Warehouse.scratch(spark, "shelf")
    return availability.run_availability_job(
        warehouse, _days(spark, data_dir), _load_lead_times(spark, data_dir)
    )


def off_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which sales have fallen increasingly below the forecast."""
    forecast_df = forecast.get_actual_and_predicted_sales(_days(spark, data_dir))
    return availability.with_off_sales_alerts(forecast_df).drop("total_sales_units")


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by store, category and month to help staff prioritize checks."""
    flags_df = out_of_stock.flag_inventory(
        _days(spark, data_dir), _load_lead_times(spark, data_dir)
    )
    forecast_df = forecast.with_sales_forecast(
        flags_df.drop("daily_sales_units", "phantom_inventory")
    )
    return availability.summarize_alerts(
        availability.with_off_sales_alerts(forecast_df)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales forecast error metrics for each store and SKU."""
    return forecast.compute_forecast_errors(
        forecast.get_actual_and_predicted_sales(_days(spark, data_dir))
    )


def forecast_alpha_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothing factor that fits each store and sku best, and what it gains."""
    return forecast.fit_smoothing_factors(_days(spark, data_dir))


def forecast_recent_window(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return forecast and actual sales for the days around the report date."""
    return forecast.select_report_window(
        forecast.get_actual_and_predicted_sales(_days(spark, data_dir)), report_date
    )


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shelf_days")


def _load_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "lead_times")


def _load_stock_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = _days(spark, data_dir).selectExpr(*out_of_stock.STOCK_COLUMNS)
    return out_of_stock.with_stock_estimate(panel_df)


def _load_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_stock.compute_stock_alerts(
        _days(spark, data_dir), _load_lead_times(spark, data_dir)
    )
