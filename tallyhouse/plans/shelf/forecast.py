"""Daily sales forecasts using simple exponential smoothing.

A series' observations are its non-null sales. The initial level is the intercept of a least-squares
fit to the first ten observations, or the first observation if there are fewer. Each day's forecast
is the level before that day, rounded to whole units; the level itself is never rounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, literal, aliased_columns, round_half_up
from tallyhouse.operators.metrics import mean_squared_error
from tallyhouse.operators.series import collect_daily_series, with_daily_state
from tallyhouse.plans.shelf.alpha_search import make_fit_udf
from tallyhouse.plans.shelf.panel import (
    ORDERED_WINDOW,
    DATE_COLUMN,
    DAY_KEY,
    SERIES_KEY,
    SERIES_WINDOW,
)

ALPHA = 0.8
INITIAL_OBSERVATION_COUNT = 10

OBSERVATIONS_SQL = "array_compact(series.total_sales_units)"


def initial_level_sql(observations: str) -> str:
    """Return SQL for the initial level of an array of observations, or null if it is empty."""
    initial_observations = f"slice({observations}, 1, {INITIAL_OBSERVATION_COUNT})"
    # The intercept is a weighted sum of the ten observations, with weights 6/15, 5/15, ..., -3/15.
    weighted = f"transform({initial_observations}, (y, i) -> y * (6L - i))"
    intercept = f"aggregate({weighted}, 0L, (total, y) -> total + y) / 15"
    return f"if(size({observations}) >= {INITIAL_OBSERVATION_COUNT}, {intercept}, get({observations}, 0))"


def next_level_sql(level: str, sales: str, alpha: float) -> str:
    """Return SQL for one smoothing step. Null sales leave the level unchanged."""
    if not 0 <= alpha <= 1:
        raise ValueError(f"The smoothing factor must lie from 0 to 1, not {alpha}")
    sales_weight = literal(float(alpha))
    level_weight = literal(round(1.0 - alpha, 15))
    return f"coalesce({sales_weight} * {sales} + {level_weight} * {level}, {level})"


def rounded_forecast_sql(level: str) -> str:
    """Return SQL that rounds a level to a forecast in whole units."""
    return f"float({round_half_up(level)})"


def with_sales_forecast(panel_df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``predicted_sales_units``, which is null for a series with no observations."""
    levels_df = with_daily_state(
        panel_df,
        SERIES_KEY,
        DATE_COLUMN,
        "_level",
        start=initial_level_sql(OBSERVATIONS_SQL),
        step=next_level_sql("{state}", "item.total_sales_units", alpha),
        taken="before",
    )
    forecast_columns = exprs(predicted_sales_units=rounded_forecast_sql("_level"))
    return levels_df.withColumns(forecast_columns).drop("_level")


def get_actual_and_predicted_sales(
    panel_df: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Return daily actual and predicted sales, without the other panel columns."""
    return with_sales_forecast(panel_df.select(*DAY_KEY, "total_sales_units"), alpha)


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Compute the MSE and mean error per series. A positive mean error indicates overforecasting."""
    predicted = "double(predicted_sales_units)"
    return forecast_df.groupBy(*SERIES_KEY).agg(
        *aliased_columns(
            scored_days="count(total_sales_units)",
            mse=mean_squared_error("total_sales_units", predicted),
            mean_error=f"avg({predicted} - total_sales_units)",
        )
    )


def fit_smoothing_factors(
    panel_df: DataFrame, default_alpha: float = ALPHA
) -> DataFrame:
    """Fit alpha per series by minimizing one-step-ahead error, and report the default's error too."""
    return (
        collect_daily_series(
            panel_df.select(*DAY_KEY, "total_sales_units"), SERIES_KEY, DATE_COLUMN
        )
        .withColumns(exprs(sales=OBSERVATIONS_SQL, start=initial_level_sql("sales")))
        .withColumn("fit", make_fit_udf(default_alpha)("sales", "start"))
        .select(
            *SERIES_KEY, *aliased_columns(observations="bigint(size(sales))"), "fit.*"
        )
    )


def select_report_window(
    forecast_df: DataFrame, report_date: date, radius_days: int = 5, min_rows: int = 10
) -> DataFrame:
    """Select rows within ``radius_days`` of the report date, with future actuals set to null.

    A series with fewer than ``min_rows`` rows in that range falls back to its last ``min_rows``
    rows, of which the last ``radius_days`` are treated as future dates.
    """
    report_date_sql = literal(report_date)
    in_window = f"abs(datediff(stock_date, {report_date_sql})) <= {radius_days}"
    return (
        forecast_df.withColumns(
            exprs(
                used_fallback=f"count_if({in_window}) OVER {SERIES_WINDOW} < {min_rows}",
                later_rows=f"count(*) OVER {SERIES_WINDOW} - row_number() OVER {ORDERED_WINDOW}",
                is_past=f"if(used_fallback, later_rows >= {radius_days}, stock_date <= {report_date_sql})",
                actual_sales_units="if(is_past, total_sales_units, NULL)",
            )
        )
        .where(f"if(used_fallback, later_rows < {min_rows}, {in_window})")
        .select(
            *DAY_KEY,
            "used_fallback",
            "is_past",
            "predicted_sales_units",
            "actual_sales_units",
        )
    )
