"""Reconcile each stock count against the previous count and the changes in between."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.plans.pos.by_store import STORE_ITEM_KEY
from tallyhouse.plans.pos.counts import REQUIRED_FIELDS_FILTER

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_INTRADAY_WINDOW = (
    f"(PARTITION BY store_id, item_id, day ORDER BY date_time {_PRECEDING_ROWS_FRAME})"
)
_PRIOR_DAYS_WINDOW = (
    f"(PARTITION BY store_id, item_id ORDER BY day {_PRECEDING_ROWS_FRAME})"
)


def reconcile_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each count after an item's first with the stock expected from physical ``changes``.

    Each count covers the changes in the half-open interval [previous count, current count). Counts
    with the same timestamp are deduplicated, keeping the latest arrival.

    To avoid a range join, the net change is the difference between the item's running totals at
    consecutive counts. Totals are accumulated within each day and then across days, which spreads
    a high-volume item's history over multiple tasks.
    """
    timeline = (
        counts.where(REQUIRED_FIELDS_FILTER)
        .selectExpr(
            *STORE_ITEM_KEY,
            "date_time",
            "struct(arrived_at, row_no, quantity) AS count",
        )
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(*STORE_ITEM_KEY, "date_time")
        .agg(*aliased_columns(count="max(count)", moved="sum(change_quantity)"))
        .withColumns(exprs(day="date(date_time)"))
        .withColumns(exprs(total=f"coalesce(sum(moved) OVER {_INTRADAY_WINDOW}, 0)"))
    )
    snapshot = "if(count IS NULL, NULL, struct(date_time, count.quantity, total))"
    add_prior_days_total = (
        "r -> struct(r.date_time, r.quantity, r.total + carried AS total)"
    )
    with_previous = "(r, at) -> struct(r, coalesce(get(readings, at - 1), earlier))"
    count_pairs = (
        timeline.groupBy(*STORE_ITEM_KEY, "day")
        .agg(
            *aliased_columns(
                moved="sum(moved)", readings=f"sort_array(collect_list({snapshot}))"
            )
        )
        .withColumns(
            exprs(carried=f"coalesce(sum(moved) OVER {_PRIOR_DAYS_WINDOW}, 0)")
        )
        .withColumns(exprs(readings=f"transform(readings, {add_prior_days_total})"))
        .withColumns(
            exprs(
                earlier=f"last(try_element_at(readings, -1), true) OVER {_PRIOR_DAYS_WINDOW}"
            )
        )
        .selectExpr(
            *STORE_ITEM_KEY,
            f"inline(transform(readings, {with_previous})) AS (this, previous)",
        )
    )
    return count_pairs.where("previous IS NOT NULL").select(
        *STORE_ITEM_KEY,
        *aliased_columns(
            date_time="this.date_time",
            counted_quantity="this.quantity",
            previous_date_time="previous.date_time",
            previous_quantity="previous.quantity",
            change_quantity="this.total - previous.total",
            expected_quantity="previous_quantity + change_quantity",
            unexplained_quantity="expected_quantity - counted_quantity",
        ),
    )
