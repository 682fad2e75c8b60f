"""Customer feature definitions over the denormalized sales table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.features import (
    Feature,
    FeatureGroups,
    FeatureSet,
    FeatureStore,
    compute_features,
)
from tallyhouse.features.declare import COUNT_DISTINCT

FEATURE_TABLE = "customer_features"
CUSTOMER_KEY = "customer_id"

TRANSACTION_KEY = "ticket_number, sale_date"
VALID_SALE = "net_paid > 0"
PROMO = "category = 'PROMO'"

FEATURE_CATALOG = FeatureSet(
    [
        Feature("total_sales", "net_paid", [VALID_SALE], fallback=0, aggregate="sum"),
        Feature("total_trans", TRANSACTION_KEY, aggregate=COUNT_DISTINCT),
        Feature("promo_trans", TRANSACTION_KEY, [PROMO], aggregate=COUNT_DISTINCT),
        Feature("avg_promo_sale", "net_paid", [VALID_SALE, PROMO], aggregate="avg"),
        Feature("sales_per_trans", "try_divide(total_sales, total_trans)"),
        Feature("is_promo_buyer", "1", ["promo_trans > 0"], fallback=0),
    ]
)


def compute_customer_features(sales: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute features for each customer in ``sales``, excluding null customer IDs."""
    return compute_features(
        sales.where(f"{CUSTOMER_KEY} IS NOT NULL"), [CUSTOMER_KEY], features
    )


def save_sales_grid(
    store: FeatureStore,
    sales: DataFrame,
    categories: Sequence[str],
    months: Sequence[int],
) -> DataFrame:
    """Save each customer's revenue, pivoted by category and month, to ``customer_features``."""
    features = (
        FEATURE_CATALOG["total_sales"]
        .multiply("category", categories)
        .multiply("month_id", months)
    )
    description = "Sales of each customer by category and month"
    store.create(
        FEATURE_TABLE,
        compute_customer_features(sales, features),
        [CUSTOMER_KEY],
        description=description,
    )
    return store.read(FEATURE_TABLE)


def compute_monthly_stats(sales: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute monthly revenue statistics per customer. A month without sales counts as 0."""
    monthly_revenue = FEATURE_CATALOG["total_sales"].multiply("month_id", months)
    stats = monthly_revenue.stats("total_sales")
    return compute_customer_features(sales, monthly_revenue + stats).select(
        CUSTOMER_KEY, *stats.names
    )


def compute_category_stats(
    sales: DataFrame, categories: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Compute monthly revenue statistics per customer and category, ignoring months without sales."""
    revenue = replace(FEATURE_CATALOG["total_sales"], fallback=None)
    groups = FeatureGroups(
        {
            feature.name.removeprefix(f"{revenue.name}_"): feature.multiply(
                "month_id", months
            )
            for feature in revenue.multiply("category", categories)
        }
    )
    stats = groups.stats().flatten()
    return compute_customer_features(sales, groups.flatten() + stats).select(
        CUSTOMER_KEY, *stats.names
    )


def median_gap_days(day: Column) -> Column:
    """Aggregate the median gap in days between distinct dates, or null with fewer than two dates.

    The set size is bounded by the date range, and partial aggregation deduplicates dates before
    the shuffle.
    """

    def compute_sorted_gaps(dates: Column) -> Column:
        gaps = F.transform(dates, lambda date, i: F.datediff(date, F.get(dates, i - 1)))
        return F.sort_array(F.array_compact(gaps))

    def compute_median(gaps: Column) -> Column:
        lower, upper = (F.shiftright(F.size(gaps) - n, 1) for n in (1, 0))
        return (F.get(gaps, lower) + F.get(gaps, upper)) / 2

    # Bind each array to a lambda variable so it is evaluated once, however often it is referenced.
    dates = F.array(F.sort_array(F.collect_set(day)))
    return F.transform(F.transform(dates, compute_sorted_gaps), compute_median)[0]


def compute_purchase_frequency(
    sales: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Count each customer's purchase dates and compute the median gap, overall and per category."""
    purchase_date = Feature("shopping_day", F.col("sale_date"), F.col("net_paid") > 0)
    day_count = Feature("shopping_days", purchase_date, aggregate=F.count_distinct)
    median_gap = Feature("median_gap_days", purchase_date, aggregate=median_gap_days)
    features = FeatureSet([day_count, median_gap]) + median_gap.multiply(
        "category", categories
    )
    return compute_features(
        sales.where(F.col(CUSTOMER_KEY).isNotNull()), [F.col(CUSTOMER_KEY)], features
    )
