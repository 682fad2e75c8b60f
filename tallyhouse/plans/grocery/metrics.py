"""Global, per-product and per-user metrics over the recent order history.

The history consists of the ``prior`` orders. A horizon is a lookback window of N days from each
user's last order. Horizons are nested, so a value falls within one if and only if its most recent
order line does. Each distinct count therefore pre-aggregates to one row per value with its recency,
and extra horizons add no rows. The value is part of the shuffle key, which also mitigates skew from
hot products or users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hash_bucket
from tallyhouse.functions.sql import aliased_columns

HORIZONS = (30, 180, 360)
HISTORY_FILTER = "eval_set = 'prior'"

GLOBAL_DISTINCT_COLUMNS = (
    "order_id",
    "user_id",
    "product_id",
    "department_id",
    "aisle_id",
)
PRODUCT_DISTINCT_COLUMNS = ("order_id", "user_id")
CATALOG_DISTINCT_COLUMNS = ("product_id", "department_id", "aisle_id")
USER_DISTINCT_COLUMNS = ("order_id", *CATALOG_DISTINCT_COLUMNS)
# Orders per user are unbounded, so each user's orders are salted across this many buckets.
ORDER_BUCKETS = 8

# 2**13 HyperLogLog registers give a standard error of about 1%.
REACH_SKETCH_BITS = 13


def compute_global_metrics(
    details: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count distinct orders, users, products, departments and aisles per horizon, in one row."""
    count_exprs = _distinct_count_exprs("global", GLOBAL_DISTINCT_COLUMNS, horizons)
    return _aggregate_recency(details, [[]], GLOBAL_DISTINCT_COLUMNS).select(
        *aliased_columns(**count_exprs)
    )


def compute_product_metrics(
    details: DataFrame, horizons: Sequence[int] = HORIZONS, with_total: bool = False
) -> DataFrame:
    """Count each product's distinct orders, distinct users, reorders and order lines per horizon.

    ``with_total`` adds a grand total row with a null ``product_id``.
    """
    key_sets = [["product_id"], []] if with_total else [["product_id"]]
    catalog_exprs = {"aisle_id": "max(aisle_id)", "department_id": "max(department_id)"}
    count_exprs = _distinct_count_exprs("product", PRODUCT_DISTINCT_COLUMNS, horizons)
    recency_df = _aggregate_recency(details, key_sets, ["user_id"], **catalog_exprs)
    # An order's lines are already co-located. Grouping sets would reshuffle all of them.
    for keys in key_sets:
        order_recency_df = _aggregate_recency(
            details, [keys], ["order_id"], **catalog_exprs
        )
        recency_df = recency_df.unionByName(order_recency_df, allowMissingColumns=True)
    return recency_df.groupBy("product_id").agg(
        *aliased_columns(
            **count_exprs, **_sum_exprs("product", horizons), **catalog_exprs
        )
    )


def compute_user_metrics(
    details: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each user's distinct counts, reorders and lines per horizon, plus all-time medians.

    The medians are exact, using the lower middle value for even counts. Spark keeps a count per
    distinct value to compute them, and order sizes and gaps between orders have low cardinality.

    Aisles and departments are counted from the user's distinct products, so each line is shuffled
    once instead of three times. The catalog size bounds those products and the collected sets.
    """

    def build_order_median_expr(column: str) -> str:
        return f"percentile_disc(0.5) WITHIN GROUP (ORDER BY nvl2(order_id, {column}, NULL))"

    catalog_count_exprs = {
        f"user_cnt_distinct_{column}_last_{days}_days": (
            f"bigint(size(collect_set(if(recency <= {days}, {column}, NULL))))"
        )
        for column in CATALOG_DISTINCT_COLUMNS
        for days in horizons
    }
    grouping_sets = [["user_id", "order_id"], ["user_id", *CATALOG_DISTINCT_COLUMNS]]
    recency_df = _aggregate_recency_by_grouping_sets(
        details, grouping_sets, gap="max(days_since_prior_order)"
    )
    # Without repartitioning, every task would emit a wide partial aggregate for nearly every user.
    repartitioned_df = recency_df.repartition(
        "user_id", F.expr(hash_bucket(ORDER_BUCKETS, "order_id"))
    )
    return repartitioned_df.groupBy("user_id").agg(
        *aliased_columns(
            **_distinct_count_exprs("user", ["order_id"], horizons),
            **catalog_count_exprs,
            **_sum_exprs("user", horizons),
            user_med_lines_per_order=f"bigint({build_order_median_expr('line_count')})",
            user_med_days_since_prior_order=f"float({build_order_median_expr('gap')})",
        )
    )


def estimate_product_reach(
    details: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Estimate each product's distinct users and orders per horizon with HyperLogLog sketches.

    Only sketches are shuffled, never ids. Each line is added to the sketch of its narrowest
    horizon, and wider horizons are computed by merging those sketches.
    """

    def build_estimate_expr(sketch_column: str, days: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(if(horizon <= {days}, {sketch_column}, NULL), true))"

    horizon_cases = " ".join(
        f"WHEN days_prior_to_last_order <= {n} THEN {n}" for n in sorted(horizons)
    )
    sketch_exprs = {
        "users": f"hll_sketch_agg(user_id, {REACH_SKETCH_BITS})",
        "orders": f"hll_sketch_agg(order_id, {REACH_SKETCH_BITS})",
    }
    estimate_exprs = {
        f"{name}_last_{n}_days": build_estimate_expr(name, n)
        for name in sketch_exprs
        for n in horizons
    }
    return (
        details.where(HISTORY_FILTER)
        .groupBy("product_id", *aliased_columns(horizon=f"CASE {horizon_cases} END"))
        .agg(*aliased_columns(**sketch_exprs))
        .groupBy("product_id")
        .agg(*aliased_columns(**estimate_exprs))
    )


def _aggregate_recency(
    details: DataFrame,
    key_sets: Sequence[Sequence[str]],
    distinct_columns: Sequence[str],
    **carried: str,
) -> DataFrame:
    """Aggregate to one row per key and value of each of ``distinct_columns``; the others are null."""
    grouping_sets = [
        [*keys, column] for keys in key_sets for column in distinct_columns
    ]
    return _aggregate_recency_by_grouping_sets(details, grouping_sets, **carried)


def _aggregate_recency_by_grouping_sets(
    details: DataFrame, grouping_sets: Sequence[Sequence[str]], **carried: str
) -> DataFrame:
    columns = dict.fromkeys(
        column for grouping_set in grouping_sets for column in grouping_set
    )
    measures = aliased_columns(
        recency="min(days_prior_to_last_order)",
        line_count="count(*)",
        reorders="sum(reordered)",
        **carried,
    )
    history = details.where(HISTORY_FILTER)
    grouped = (
        history.groupingSets(grouping_sets, *columns)
        if len(grouping_sets) > 1
        else history.groupBy(*columns)
    )
    return grouped.agg(*measures)


def _distinct_count_exprs(
    prefix: str, distinct_columns: Sequence[str], horizons: Sequence[int]
) -> dict[str, str]:
    return {
        f"{prefix}_cnt_distinct_{column}_last_{days}_days": (
            f"count({column}) FILTER (WHERE recency <= {days})"
        )
        for column in distinct_columns
        for days in horizons
    }


def _sum_exprs(prefix: str, horizons: Sequence[int]) -> dict[str, str]:
    """Build reorder and line sums from the per-order rows, as an order's lines share one recency."""
    return {
        f"{prefix}_sum_{name}_last_{days}_days": (
            f"sum({column}) FILTER (WHERE order_id IS NOT NULL AND recency <= {days})"
        )
        for name, column in {"reordered": "reorders", "1": "line_count"}.items()
        for days in horizons
    }
