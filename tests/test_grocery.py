"""Tests for order history, product and user features, labels, and the buy-again baseline."""

from statistics import mean

import pytest

from tallyhouse.plans.grocery import expected_sql, feeds, orders, queries
from tallyhouse.session import session_settings
from tallyhouse.sources.files import write_csv
from tests.support import assert_matches_sql, assert_rows, fetch_sql_rows

# Edge cases: user 1 has orders on and beyond a lookback window boundary, user 2 has no prior orders,
# user 3 has a single order with a null order interval, and user 4's last order has no lines.
SOURCES = {
    "orders": [
        (19, 1, "prior", 1, 0, 8, None),
        (12, 1, "prior", 2, None, None, 1.0),
        (15, 1, "prior", 5, 1, 9, None),
        (11, 1, "train", 2**31 - 1, 2, 9, 30.0),
        (21, 2, "train", 1, 3, 7, None),
        (31, 3, "prior", 1, 3, 7, None),
        (41, 4, "prior", 1, 3, 7, None),
        (42, 4, "Prior", 2, 3, 7, 3.0),
        (43, 4, "test", 3, 3, 7, 4.0),
    ],
    "order_products": [
        *[
            (19, 1, 1, 0),
            (19, 2, 2, 0),
            (12, 1, 1, 1),
            (12, 1, 1, 1),
            (12, 3, None, None),
        ],
        *[
            (15, 3, 1, 1),
            (15, None, 2, 0),
            (15, 99, 3, 0),
            (11, 1, 1, 1),
            (11, 4, 2, 0),
        ],
        *[(21, 1, 1, 0), (31, 5, 1, 0), (41, 2, 1, None), (42, 4, 1, 0), (99, 1, 1, 0)],
        (11, 5, 3, 0),
    ],
    "products": [
        (1, "Tea, green", 7, 1),
        (2, 'Two\n"lines"', 8, 1),
        (3, None, None, None),
        (4, "New", 7, 2),
        (5, "Rare", 7, None),
    ],
    "aisles": [(7, "tea"), (8, None)],
    "departments": [(1, "drinks"), (2, "other")],
}
SOURCE_TO_TABLE = {
    "orders": "grocery_orders",
    "order_products": "grocery_lines",
    "products": "products",
}


@pytest.fixture(scope="module")
def odd_tables(frame, tmp_path_factory) -> str:
    """Write ``SOURCES`` as Parquet tables, and as CSV exports in the ``csv`` subdirectory."""
    base_dir = tmp_path_factory.mktemp("odd")
    for source, rows in SOURCES.items():
        source_df = frame(rows, orders.SOURCE_SCHEMAS[source])
        write_csv(source_df, f"{base_dir}/csv/{source}")
        if source in SOURCE_TO_TABLE:
            source_df.write.parquet(f"{base_dir}/{SOURCE_TO_TABLE[source]}.parquet")
    return str(base_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.order_details, expected_sql.ORDER_DETAILS),
        (queries.global_metrics, expected_sql.GLOBAL_METRICS),
        (queries.product_metrics, expected_sql.PRODUCT_METRICS),
        (queries.user_metrics, expected_sql.USER_METRICS),
    ],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_days_prior_to_last_order_sums_subsequent_intervals(warehouse, odd_tables):
    orders_df = feeds.load_orders(warehouse, f"{odd_tables}/csv/orders")
    days_by_order = dict(
        orders_df.select("order_id", "days_prior_to_last_order").collect()
    )
    assert days_by_order == {
        19: 31,
        12: 30,
        15: 30,
        11: 0,
        21: None,
        31: None,
        41: 7,
        42: 4,
        43: 0,
    }
    assert_matches_sql(orders_df, odd_tables, expected_sql.ORDERS_WITH_DAYS)


def test_load_history_is_idempotent(warehouse, odd_tables):
    for _ in range(2):
        details_df = feeds.load_history(warehouse, f"{odd_tables}/csv")
        assert_matches_sql(details_df, odd_tables, expected_sql.ORDER_DETAILS)
    for table in ("products", "aisles", "departments"):
        assert_rows(warehouse.table(table), SOURCES[table])


def test_product_reach_approximates_exact_distinct_counts(spark, data_dir):
    exact_by_product = {
        row.product_id: row
        for row in queries.product_metrics(spark, data_dir).collect()
    }
    estimates = queries.product_reach(spark, data_dir).collect()
    assert {row.product_id for row in estimates} == exact_by_product.keys()
    for metric, id_col in {"users": "user_id", "orders": "order_id"}.items():
        for window in ("last_30_days", "last_180_days", "last_360_days"):
            for row in estimates:
                exact = exact_by_product[row.product_id][
                    f"product_cnt_distinct_{id_col}_{window}"
                ]
                assert abs(row[f"{metric}_{window}"] - exact) <= 0.04 * exact


def test_aisle_similarity_approximates_jaccard_index(spark, data_dir):
    actual = sorted(queries.aisle_buyer_similarity(spark, data_dir).collect())
    expected = sorted(fetch_sql_rows(data_dir, expected_sql.EXACT_AISLE_SIMILARITY))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    pairs = [(a[2], b[2]) for a, b in zip(actual, expected, strict=True)]
    assert all(estimate == exact for estimate, exact in pairs if exact in (0, 1))
    assert mean(abs(estimate - exact) for estimate, exact in pairs) < 0.06
