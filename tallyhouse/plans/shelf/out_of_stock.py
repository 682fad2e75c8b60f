"""Out-of-stock alerts. Each ``with_`` step adds columns to the panel and keeps all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    exprs,
    flag,
    literal,
    aliased_columns,
    ratio_or_zero,
)
from tallyhouse.operators.series import with_daily_state
from tallyhouse.plans.shelf.panel import (
    PRECEDING_WINDOW,
    ORDERED_WINDOW,
    DATE_COLUMN,
    DAY_KEY,
    SERIES_KEY,
    CUMULATIVE_WINDOW,
    SERIES_WINDOW,
)

PHANTOM_SALES_MULTIPLE = 5
ROLLING_WINDOW_ROWS = 91
ZERO_SALES_PROBABILITY_THRESHOLD = 0.05

# Panel columns required for the stock estimate.
STOCK_COLUMNS = (
    *DAY_KEY,
    "on_hand_inventory_units",
    "total_sales_units",
    "replenishment_units",
    "replenishment_flag",
)
LEAD_TIME_COLUMNS = ("lead_time_in_dc", "lead_time_in_transit", "lead_time_on_order")


def with_phantom_stock(
    panel_df: DataFrame,
    previous_stock: str = f"lag(on_hand_inventory_units) OVER {ORDERED_WINDOW}",
    mean_sales: str = f"avg(total_sales_units) OVER {CUMULATIVE_WINDOW}",
    sales_multiple: float = PHANTOM_SALES_MULTIPLE,
) -> DataFrame:
    """Add phantom inventory: changes in book stock not explained by sales or replenishment.

    ``phantom_inventory_ind`` flags discrepancies above ``sales_multiple`` times mean daily sales.
    Callers without the full history must supply SQL for ``previous_stock`` and ``mean_sales``.
    """
    implied_start = (
        "bigint(on_hand_inventory_units) + total_sales_units - replenishment_units"
    )
    expected_end = "start_on_hand_units + replenishment_units - total_sales_units"
    exceeds_threshold = (
        f"abs(phantom_inventory) > {literal(sales_multiple)} * mean_sales_to_date"
    )
    return panel_df.withColumns(
        exprs(
            mean_sales_to_date=mean_sales,
            start_on_hand_units=f"coalesce({previous_stock}, {implied_start})",
            end_on_hand_units="coalesce(on_hand_inventory_units, 0)",
            phantom_inventory=f"{expected_end} - end_on_hand_units",
            phantom_inventory_ind=flag(
                f"phantom_inventory != 0 AND {exceeds_threshold}"
            ),
        )
    )


def with_stock_estimate(panel_df: DataFrame) -> DataFrame:
    """Add phantom inventory and ``estimated_on_hand_inventory``, an estimate of physical stock.

    The estimate is 0 on a series' first day. It is then adjusted for replenishment, sales and phantom
    inventory, and clamped between 0 and ``book_stock``. Only flagged replenishments count.
    """
    net_units = "delivered_units - coalesce(phantom_inventory, 0) - coalesce(total_sales_units, 0)"
    movements_df = (
        with_phantom_stock(
            panel_df.withColumns(exprs(_nth_day=f"row_number() OVER {ORDERED_WINDOW}"))
        )
        .withColumns(
            exprs(
                book_stock="if(on_hand_inventory_units < 0, 0, on_hand_inventory_units)",
                delivered_units="if(replenishment_flag = 1, coalesce(replenishment_units, 0), 0)",
                net_units=f"if(_nth_day = 1, 0, {net_units})",
            )
        )
        .drop("_nth_day", "on_hand_inventory_units", "replenishment_units")
        .drop("mean_sales_to_date", "start_on_hand_units", "end_on_hand_units")
    )
    return with_daily_state(
        movements_df,
        SERIES_KEY,
        DATE_COLUMN,
        "estimated_on_hand_inventory",
        start="0L",
        step="least(greatest({state} + item.net_units, 0L), item.book_stock)",
        taken="after",
    )


def with_replenishment_metrics(
    estimates_df: DataFrame, window_size: int = ROLLING_WINDOW_ROWS
) -> DataFrame:
    """Add typical pre-replenishment stock and the sales rate over the last ``window_size`` rows.

    Both are forward-filled where there is no data. Rolling sums are computed as differences of
    cumulative sums, so the cost per row does not grow with ``window_size``.
    """

    def rolling_sum_sql(cumulative_column: str) -> str:
        return f"({cumulative_column} - lag({cumulative_column}, {window_size}, 0) OVER {ORDERED_WINDOW})"

    def forward_fill_sql(expression: str) -> str:
        return f"coalesce(last({expression}) IGNORE NULLS OVER {CUMULATIVE_WINDOW}, 0D)"

    previous_estimate = f"lag(estimated_on_hand_inventory, 1, 0) OVER {ORDERED_WINDOW}"
    running_totals = exprs(
        _stock=f"sum(prior_inventory) OVER {CUMULATIVE_WINDOW}",
        _deliveries=f"sum(coalesce(replenishment_flag, 0)) OVER {CUMULATIVE_WINDOW}",
        _sales=f"sum(coalesce(total_sales_units, 0)) OVER {CUMULATIVE_WINDOW}",
        _sales_days=f"count(total_sales_units) OVER {CUMULATIVE_WINDOW}",
    )
    stock_at_delivery = ratio_or_zero(
        rolling_sum_sql("_stock"), f"1 + {rolling_sum_sql('_deliveries')}"
    )
    return (
        estimates_df.withColumns(
            exprs(prior_inventory=f"if(replenishment_flag = 1, {previous_estimate}, 0)")
        )
        .withColumns(running_totals)
        .withColumns(
            exprs(
                rolling_min_expected_stock=f"if(replenishment_flag != 1, 0D, {stock_at_delivery})",
                _sales_rate=f"try_divide({rolling_sum_sql('_sales')}, {rolling_sum_sql('_sales_days')})",
            )
        )
        .withColumns(
            exprs(
                min_expected_stock=forward_fill_sql(
                    "nullif(rolling_min_expected_stock, 0)"
                ),
                daily_sales_units=forward_fill_sql("_sales_rate"),
            )
        )
        .drop(*running_totals, "_sales_rate")
    )


def get_lead_time_bounds(lead_times_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum known lead time per series. Duplicate rows have no effect."""
    columns_sql = ", ".join(LEAD_TIME_COLUMNS)
    coalesced_sql = ", ".join(f"coalesce({column}, 0)" for column in LEAD_TIME_COLUMNS)
    return lead_times_df.groupBy(*SERIES_KEY).agg(
        *aliased_columns(
            min_lead_time=f"min(least({columns_sql}))",
            max_lead_time=f"max(greatest({coalesced_sql}))",
        )
    )


def with_safety_stock(metrics_df: DataFrame, lead_times_df: DataFrame) -> DataFrame:
    """Add ``safety_stock``: the typical stock level before replenishment.

    On replenishment days it is capped at the expected demand over the minimum lead time, unless
    that demand is 0 or null.
    """
    return metrics_df.join(
        get_lead_time_bounds(lead_times_df), list(SERIES_KEY), "left"
    ).withColumns(
        exprs(
            ss_sales_velocity="daily_sales_units * min_lead_time",
            safety_stock="""CASE
                WHEN coalesce(replenishment_flag, 1) = 1 AND ss_sales_velocity != 0
                THEN least(min_expected_stock, ss_sales_velocity)
                ELSE min_expected_stock
            END""",
        )
    )


def with_safety_stock_alerts(safety_stock_df: DataFrame) -> DataFrame:
    """Flag inventory at or below safety stock, and ``inbound_units`` too low to cover the shortfall."""
    is_low_stock = "estimated_on_hand_inventory <= safety_stock"
    awaiting_inbound = f"{is_low_stock} AND inbound_units != 0"
    shortfall = "safety_stock - estimated_on_hand_inventory"
    return safety_stock_df.withColumns(
        exprs(
            on_hand_less_than_safety_stock=flag(is_low_stock),
            insufficient_inbound_units=flag(
                f"{awaiting_inbound} AND inbound_units < {shortfall}"
            ),
            inbound_closes_gap=f"{awaiting_inbound} AND inbound_units >= {shortfall}",
        )
    )


def with_lead_time_alerts(alerts_df: DataFrame) -> DataFrame:
    """Flag days on which inbound stock that would have covered the shortfall is overdue.

    ``lead_time`` is set on days with sufficient inbound stock. That stock is overdue once the
    maximum lead time assigned so far has elapsed since the most recent such day.
    """
    allowed_lead_time = "if(inbound_closes_gap, coalesce(max_lead_time, 0) + 1, NULL)"
    is_overdue = (
        "lead_time IS NULL AND datediff(stock_date, lead_date) >= prev_lead_time"
    )
    return alerts_df.withColumns(exprs(lead_time=allowed_lead_time)).withColumns(
        exprs(
            lead_date=f"max(if(inbound_closes_gap, stock_date, NULL)) OVER {PRECEDING_WINDOW}",
            prev_lead_time=f"max(lead_time) OVER {PRECEDING_WINDOW}",
            insufficient_lead_time=flag(is_overdue),
        )
    )


def with_zero_sales_alerts(
    panel_df: DataFrame, threshold: float = ZERO_SALES_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Flag streaks of zero-sales days whose probability for the series is below ``threshold``.

    Days with null sales neither extend nor reset a streak.
    """
    zeros_at_last_sale = (
        f"max(if(total_sales_units != 0, _zeros, 0)) OVER {CUMULATIVE_WINDOW}"
    )
    return (
        panel_df.withColumns(
            exprs(_zeros=f"count_if(total_sales_units = 0) OVER {CUMULATIVE_WINDOW}")
        )
        .withColumns(
            exprs(
                total_days_wo_sales=f"_zeros - {zeros_at_last_sale}",
                total_days=f"count(*) OVER {SERIES_WINDOW}",
                total_zero_sales_days=f"max(_zeros) OVER {SERIES_WINDOW}",
                zero_sales_day_probability="total_zero_sales_days / total_days",
                zero_sales_probability="pow(zero_sales_day_probability, total_days_wo_sales)",
                no_sales_flag=flag(f"zero_sales_probability < {literal(threshold)}"),
            )
        )
        .drop("_zeros")
    )


def compute_stock_alerts(
    panel_df: DataFrame, lead_times_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Run the steps from the stock estimate to the lead time alerts, keeping their columns.

    ``extra_columns`` lists additional panel columns to pass through.
    """
    inbound_columns = aliased_columns(
        inbound_units="bigint(units_on_order) + units_in_transit + units_in_dc"
    )
    estimates_df = with_stock_estimate(
        panel_df.select(*STOCK_COLUMNS, *inbound_columns, *extra_columns)
    )
    safety_stock_df = with_safety_stock(
        with_replenishment_metrics(estimates_df), lead_times_df
    )
    return with_lead_time_alerts(with_safety_stock_alerts(safety_stock_df))


def flag_inventory(panel_df: DataFrame, lead_times_df: DataFrame) -> DataFrame:
    """Compute the daily out-of-stock, zero-sales and phantom inventory flags."""
    inbound_short_or_late = (
        "insufficient_inbound_units = 1 OR insufficient_lead_time = 1"
    )
    out_of_stock = flag(
        f"on_hand_less_than_safety_stock = 1 AND ({inbound_short_or_late})"
    )
    return with_zero_sales_alerts(
        compute_stock_alerts(panel_df, lead_times_df, "product_category")
    ).selectExpr(
        *DAY_KEY,
        "product_category",
        "total_sales_units",
        f"{out_of_stock} AS oos_alert",
        "daily_sales_units",
        "no_sales_flag AS zero_sales_flag",
        "phantom_inventory",
        "phantom_inventory_ind",
    )
