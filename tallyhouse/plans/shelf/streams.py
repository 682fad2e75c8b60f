"""Streaming shelf jobs that process the panel incrementally as it arrives in date order.

Per-series state is one row in a keyed table rather than a state-store entry managed in Python:
each day updates nearly every series, so a join in the JVM is cheaper. The state row tracks the last
processed date. Records for that date or earlier would revise published results, so they are
written to ``shelf_late_days`` instead of being applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import exprs, literal, aliased_columns
from tallyhouse.operators.series import collect_daily_series
from tallyhouse.plans.shelf.forecast import (
    ALPHA,
    INITIAL_OBSERVATION_COUNT,
    next_level_sql,
    initial_level_sql,
    rounded_forecast_sql,
)
from tallyhouse.plans.shelf.out_of_stock import STOCK_COLUMNS, with_phantom_stock
from tallyhouse.plans.shelf.panel import (
    ORDERED_WINDOW,
    DATE_COLUMN,
    DAY_KEY,
    PANEL_SCHEMA,
    SERIES_KEY,
    CUMULATIVE_WINDOW,
)
from tallyhouse.session import cached
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.append import AppendTable
from tallyhouse.streaming.runs import start_foreach_batch


class LateRecordsTable:
    """The ``shelf_late_days`` table of out-of-order or duplicate panel records.

    Each row includes the ``stream`` that skipped it and the ``last_date`` processed for its series.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = AppendTable(
            warehouse,
            "shelf_late_days",
            f"stream string, last_date date, {PANEL_SCHEMA}",
        )

    def set_aside(
        self, stream_name: str, batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> None:
        """Append batch records dated on or before their series' ``last_date`` in ``state_df``."""
        last_dates_df = state_df.selectExpr(
            *SERIES_KEY, "last_date", f"{literal(stream_name)} AS stream"
        )
        late_df = batch_df.join(last_dates_df, list(SERIES_KEY)).where(
            "stock_date <= last_date"
        )
        self.table.append(late_df, stream_name, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class PhantomAlertsTable:
    """The append-only ``phantom_alerts`` table. Each alert is written once and never updated."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.alerts = AppendTable(
            warehouse,
            "phantom_alerts",
            """stock_date date, store_id bigint, sku bigint,
            daily_sales_units double, phantom_inventory bigint""",
        )
        self.memory = VersionedTable(warehouse, "phantom_memory").create_if_missing(
            """store_id bigint, sku bigint,
            last_date date, last_stock int, sales_total bigint, sales_days bigint""",
            SERIES_KEY,
        )
        self.late = LateRecordsTable(warehouse)

    def start(
        self, panel_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            panel_stream,
            self.add,
            self.warehouse.progress_path("phantom_alerts"),
            every,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append alerts for new records, then update the per-series state."""
        if batch_id <= self.memory.version.last_batch:
            return
        state_df = self.memory.read()
        self.late.set_aside(self.alerts.name, batch_df, state_df, batch_id)
        with cached(batch_df.select(*STOCK_COLUMNS)) as stock_df:
            new_records_df = stock_df.join(state_df, list(SERIES_KEY), "left").where(
                "last_date IS NULL OR stock_date > last_date"
            )
            self.alerts.append(self._alerts(new_records_df), "days", batch_id)
            self.memory.replace(self._remembered(state_df, new_records_df), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _alerts(new_records_df: DataFrame) -> DataFrame:
        flagged_df = with_phantom_stock(
            new_records_df,
            previous_stock=f"lag(on_hand_inventory_units, 1, last_stock) OVER {ORDERED_WINDOW}",
            mean_sales=f"""try_divide(
                coalesce(sales_total, 0) + coalesce(sum(total_sales_units) OVER {CUMULATIVE_WINDOW}, 0),
                coalesce(sales_days, 0) + count(total_sales_units) OVER {CUMULATIVE_WINDOW})""",
        )
        return flagged_df.where("phantom_inventory_ind = 1").selectExpr(
            *DAY_KEY, "mean_sales_to_date AS daily_sales_units", "phantom_inventory"
        )

    @staticmethod
    def _remembered(state_df: DataFrame, new_records_df: DataFrame) -> DataFrame:
        state_updates_df = new_records_df.selectExpr(
            *SERIES_KEY,
            "stock_date AS last_date",
            "on_hand_inventory_units AS last_stock",
            "bigint(coalesce(total_sales_units, 0)) AS sales_total",
            "bigint(total_sales_units IS NOT NULL) AS sales_days",
        )
        return (
            state_df.unionByName(state_updates_df)
            .groupBy(*SERIES_KEY)
            .agg(
                *aliased_columns(
                    last_date="max(last_date)",
                    last_stock="max_by(last_stock, last_date)",
                    sales_total="sum(sales_total)",
                    sales_days="sum(sales_days)",
                )
            )
        )


class SalesLevelsTable:
    """The ``sales_levels`` table: the smoothed sales level of every series seen so far.

    The initial level changes when a series' tenth observation arrives. Until then, observations are
    buffered in ``early_sales`` and the level is recomputed from the start of the series.
    """

    def __init__(self, warehouse: Warehouse, alpha: float = ALPHA) -> None:
        self.warehouse = warehouse
        self.alpha = alpha
        self.table = VersionedTable(warehouse, "sales_levels").create_if_missing(
            """store_id bigint, sku bigint, last_date date, observations bigint,
            early_sales array<int>, level double, next_sales_units float""",
            SERIES_KEY,
        )
        self.late = LateRecordsTable(warehouse)

    def start(
        self, panel_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            panel_stream, self.add, self.warehouse.progress_path("sales_levels"), every
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the level of each series in the batch, leaving other series unchanged."""
        if batch_id <= self.table.version.last_batch:
            return
        state_df = self.table.read()
        self.late.set_aside(self.table.name, batch_df, state_df, batch_id)
        series_df = collect_daily_series(
            batch_df.select(*DAY_KEY, "total_sales_units"), SERIES_KEY, DATE_COLUMN
        )
        is_new_record = "day -> last_date IS NULL OR day.stock_date > last_date"
        start_level = f"if(observations >= {INITIAL_OBSERVATION_COUNT}, level, {initial_level_sql('sales')})"
        smoothing_step = f"(state, y) -> {next_level_sql('state', 'y', self.alpha)}"
        updated_state_df = (
            state_df.join(series_df, list(SERIES_KEY), "full")
            .withColumns(
                exprs(
                    fresh=f"filter(coalesce(series, array()), {is_new_record})",
                    new_sales="array_compact(fresh.total_sales_units)",
                    sales="concat(coalesce(early_sales, array()), new_sales)",
                    seen="coalesce(observations, 0L) + size(new_sales)",
                    smoothed=f"aggregate(sales, {start_level}, {smoothing_step})",
                )
            )
            .select(
                *SERIES_KEY,
                *aliased_columns(
                    last_date="greatest(last_date, array_max(fresh.stock_date))",
                    observations="seen",
                    early_sales=f"if(seen < {INITIAL_OBSERVATION_COUNT}, sales, NULL)",
                    level="smoothed",
                    next_sales_units=rounded_forecast_sql("smoothed"),
                ),
            )
        )
        self.table.replace(updated_state_df, batch_id)

    def read(self) -> DataFrame:
        """Return the next-day sales forecast for each series."""
        return self.table.read().drop("early_sales", "level")
