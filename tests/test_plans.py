"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from tallyhouse.plans.grocery import metrics, orders
from tallyhouse.plans.grocery import queries as grocery
from tallyhouse.plans.pos import counts, inventory, lists, messages
from tallyhouse.plans.sales import base
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.shelf import queries as shelf
from tallyhouse.plans.taxi import queries as taxi
from tallyhouse.plans.taxi import windows
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import load_table
from tests.support import get_final_plan

# Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}
SKEWED_KEY_SQL = "if(id % 3 = 0, 1, id % 5000)"


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        yield


def test_out_of_stock_pipeline_shuffles_each_table_once_without_python_udfs(
    spark, tables
):
    plan = get_final_plan(shelf.lead_time_alerts(spark, tables))
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_forecast_prunes_unused_columns(spark, tables):
    plan = get_final_plan(shelf.forecast_accuracy(spark, tables))
    assert (
        "struct<stock_date:date,store_id:bigint,sku:bigint,total_sales_units:int>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_messages_are_parsed_once_and_deduplicated_before_shuffle(spark, tables):
    plan = get_final_plan(
        messages.extract_change_lines(load_table(spark, tables, "pos_messages"))
    )
    assert plan.count('{"_seal":') == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_older_stock_counts_are_dropped_before_shuffle(spark, tables):
    plan = get_final_plan(
        counts.get_latest_counts(load_table(spark, tables, "stock_counts"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_current_stock_uses_skew_join_for_hot_key(spark):
    key_exprs = (f"{SKEWED_KEY_SQL} AS store_id", f"{SKEWED_KEY_SQL} AS item_id")
    value_exprs = ("hash(id) AS quantity", "timestamp_seconds(id) AS date_time")
    changes_df = spark.range(0, 150_000, 1, 8).selectExpr(
        *key_exprs, *value_exprs, "int(id % 2) change_type_id"
    )
    counts_df = spark.range(5000).selectExpr(
        "id AS store_id", "id AS item_id", *value_exprs
    )
    stores_df = spark.range(5000).selectExpr(
        "id AS store_id", "string(id) AS store_name"
    )
    plan = get_final_plan(
        inventory.compute_current_stock(
            counts_df, changes_df, stores_df, lists.build_change_types(spark)
        )
    )
    assert re.search(r"Join\(skew=true\) \[store_id#\w+, item_id", plan)


def test_product_metrics_use_skew_join_for_hot_key(spark):
    lines_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "id DIV 5 AS order_id", f"{SKEWED_KEY_SQL} AS product_id", "1 AS reordered"
    )
    orders_df = spark.range(30_000).selectExpr(
        "id AS order_id",
        "hash(id) AS user_id",
        "'prior' AS eval_set",
        "9 days_prior_to_last_order",
    )
    products_df = spark.range(5000).selectExpr(
        "id AS product_id", "1 AS aisle_id", "1 department_id"
    )
    plan = get_final_plan(
        metrics.compute_product_metrics(
            orders.build_purchases(orders_df, lines_df, products_df)
        )
    )
    assert re.search(r"Join\(skew=true\) \[product_id", plan)


def test_purchase_partitions_scale_with_row_count_regardless_of_compression(spark):
    lines_df = spark.range(8000).selectExpr(
        "id DIV 20 AS order_id", "id % 2 AS product_id"
    )
    orders_df = spark.range(400).selectExpr("id AS order_id")
    products_df = spark.range(2).selectExpr(
        "id AS product_id", "1 AS aisle_id", "1 department_id"
    )
    purchases_df = orders.build_purchases(
        orders_df, lines_df, products_df.hint("broadcast"), lines_per_task=1000
    )
    partition_sizes = (
        purchases_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 8000
    assert max(size for _, size in partition_sizes) < 1500


def test_user_metrics_expand_each_line_into_two_projections(spark, tables):
    plan = get_final_plan(grocery.user_metrics(spark, tables))
    (projections,) = re.findall(r"Expand \[(\[.*?\])\]", plan)
    assert projections.count("[") == 2


def test_product_metrics_count_distinct_orders_without_extra_shuffle(spark):
    lines_df = spark.range(8000).selectExpr(
        "id DIV 20 order_id", "id % 2 product_id", "1 reordered"
    )
    orders_df = spark.range(400).selectExpr(
        "id AS order_id",
        "id % 7 AS user_id",
        "'prior' AS eval_set",
        "9 days_prior_to_last_order",
    )
    products_df = spark.range(2).selectExpr(
        "id AS product_id", "1 AS aisle_id", "1 department_id"
    )
    purchases_df = orders.build_purchases(
        orders_df, lines_df, products_df.hint("broadcast"), lines_per_task=1000
    )
    metrics_df = metrics.compute_product_metrics(purchases_df, [30], with_total=True)
    assert not re.search(
        r"Exchange .*order_id.*ENSURE_REQUIREMENTS", get_final_plan(metrics_df)
    )
    assert {row[:3] for row in metrics_df.collect()} == {
        (key, 400, 7) for key in (0, 1, None)
    }


def test_feature_grid_uses_single_aggregation(spark, tables):
    plan = get_final_plan(sales.customer_category_stats(spark, tables))
    assert plan.count("HashAggregate") == 2
    assert "Expand" not in plan


def test_month_filter_prunes_partitions(spark, warehouse, tables):
    lines_df = sales.sales_lines(spark, tables).where("month_id IN (200011, 200012)")
    plan = get_final_plan(
        base.save_sales(warehouse, lines_df).where("month_id = 200012")
    )
    assert re.search(r"PartitionFilters: \[.*month_id#\d+ = 200012", plan)


def test_time_range_filter_is_pushed_down_to_scan(spark, tables):
    trips_df = load_table(spark, tables, "taxi_trips")
    plan = get_final_plan(windows.pickup_features(trips_df, taxi.JANUARY))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(tpep_pickup", plan)
