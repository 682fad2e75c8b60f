"""On-shelf availability: detect sales falling below forecast and build the combined alert report."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    exprs,
    flag,
    literal,
    aliased_columns,
    ratio_or_zero,
)
from tallyhouse.functions.time import month_number
from tallyhouse.plans.shelf.forecast import ALPHA, get_actual_and_predicted_sales
from tallyhouse.plans.shelf.out_of_stock import flag_inventory
from tallyhouse.plans.shelf.panel import ORDERED_WINDOW, DAY_KEY, rolling_window_sql
from tallyhouse.sources.warehouse import Warehouse

FLAG_TABLE = "inventory_flagged"
FORECAST_TABLE = "inventory_forecast"

TREND_DAYS = 4
MAX_DEVIATION = 0.2

# Maps each alert flag to its count column in the summary.
ALERT_COUNTS = {
    "oos_alert": "oos_days",
    "zero_sales_flag": "zero_sales_days",
    "phantom_inventory_ind": "phantom_days",
    "off_sales_alert": "off_sales_days",
}


def with_off_sales_alerts(
    forecast: DataFrame, max_deviation: float = MAX_DEVIATION
) -> DataFrame:
    """Flag days that end a four-day window of increasing sales shortfall against the forecast.

    The relative shortfall over the window must also exceed ``max_deviation``. This pattern suggests
    inventory that is in the store but not on the shelf.
    """
    shortfall = "coalesce(double(predicted_sales_units) - total_sales_units, 0D)"
    lags = [
        f"lag(units_difference, {offset}) OVER {ORDERED_WINDOW}"
        for offset in range(1, TREND_DAYS)
    ]
    trend_conditions = (
        f"{current} > {previous}"
        for current, previous in pairwise(["units_difference", *lags])
    )
    exceeds_threshold = f"deviation > {literal(max_deviation)}"
    return forecast.withColumns(exprs(units_difference=shortfall)).withColumns(
        exprs(
            osa_alert_inc_deviation=flag(" AND ".join(trend_conditions)),
            sales_4day_avg=f"avg(total_sales_units) OVER {rolling_window_sql(TREND_DAYS)}",
            predictions_4day_avg=f"avg(predicted_sales_units) OVER {rolling_window_sql(TREND_DAYS)}",
            deviation=ratio_or_zero(
                "predictions_4day_avg - sales_4day_avg", "predictions_4day_avg + 1"
            ),
            off_sales_alert=flag(
                f"{exceeds_threshold} AND osa_alert_inc_deviation = 1"
            ),
        )
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Count alert days and alerted SKUs per store, category and month.

    Pre-aggregating by SKU reuses the series partitioning and avoids a distinct count, so even a
    very large store shuffles only a few partial sums to the final aggregation.
    """
    group_keys = ("store_id", "product_category", "month_id")
    counts = {
        "sku_days": "count(*)",
        **{name: f"count_if({alert} = 1)" for alert, name in ALERT_COUNTS.items()},
        "alert_days": f"count_if({' + '.join(ALERT_COUNTS)} > 0)",
    }
    totals = {name: f"sum({name})" for name in counts}
    return (
        alerts.withColumns(exprs(month_id=month_number("stock_date")))
        .groupBy(*group_keys, "sku")
        .agg(*aliased_columns(**counts))
        .groupBy(*group_keys)
        .agg(*aliased_columns(**totals, alerted_skus="count_if(alert_days > 0)"))
    )


def save_flags(
    warehouse: Warehouse, panel: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Run the out-of-stock job and overwrite the ``inventory_flagged`` table."""
    return warehouse.replace_table(FLAG_TABLE, flag_inventory(panel, lead_times))


def save_forecast(
    warehouse: Warehouse, panel: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Forecast sales for every day in the panel and overwrite the ``inventory_forecast`` table."""
    forecast = get_actual_and_predicted_sales(panel, alpha).drop("total_sales_units")
    return warehouse.replace_table(FORECAST_TABLE, forecast)


def build_availability_report(warehouse: Warehouse) -> DataFrame:
    """Return all four alerts and predicted sales per day from the saved flag and forecast tables.

    Both tables have exactly the same keys. A union followed by a window with the series'
    partitioning and sort order needs one shuffle, whereas a join followed by the windows needs two.
    """
    flags = warehouse.table(FLAG_TABLE).drop("product_category", "daily_sales_units")
    unioned = flags.unionByName(
        warehouse.table(FORECAST_TABLE), allowMissingColumns=True
    )
    same_day_window = (
        "(PARTITION BY store_id, sku ORDER BY stock_date RANGE CURRENT ROW)"
    )
    predicted = exprs(
        predicted_sales_units=f"max(predicted_sales_units) OVER {same_day_window}"
    )
    panel = unioned.withColumns(predicted).where("oos_alert IS NOT NULL")
    return with_off_sales_alerts(panel).select(
        *DAY_KEY,
        "predicted_sales_units",
        "off_sales_alert",
        "oos_alert",
        "zero_sales_flag",
        "phantom_inventory",
        "phantom_inventory_ind",
    )


def run_availability_job(
    warehouse: Warehouse, panel: DataFrame, lead_times: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Save the flagged inventory and its forecast, then build the report from both tables."""
    save_forecast(warehouse, save_flags(warehouse, panel, lead_times), alpha)
    return build_availability_report(warehouse)
