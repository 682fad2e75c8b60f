"""Tests for the sales table, customer features and transaction sketches."""

from datetime import date, datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.sales import base, expected_sql, feeds, queries, sketches
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_parquet_batch,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def odd_tables(frame, write_tables) -> str:
    """Write tables with returns, duplicates, nulls and lines missing an order, date or product."""
    november = datetime(2000, 11, 30, 23, 59)
    december = datetime(2000, 12, 2)
    orders = [(1, 10, december), (2, 10, november), (3, None, december), (4, 11, None)]
    orders += [(5, 12, datetime(1995, 1, 1)), (6, 13, december)]
    lines = [(1, 1, 100.0, 0.1, "N")] * 2 + [
        (1, 2, 50.0, 0.0, None),
        (2, 1, 30.0, 0.0, "r"),
    ]
    lines += [(2, 1, 40.0, 0.0, "R"), (3, 1, 9.0, 0.0, "N"), (4, 1, 9.0, 0.0, "N")]
    lines += [(5, 3, 9.0, 0.0, "N"), (6, 1, 9.0, None, "N"), (7, 1, 9.0, 0.0, "N")]
    lines += [(1, None, 9.0, 0.0, "N")]
    line_schema = """l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double,
        l_returnflag string, l_suppkey bigint, l_quantity double"""
    return write_tables(
        orders=frame(
            orders, "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
        ),
        part=frame(
            [(1, "PROMO"), (2, "promo "), (3, None)], "p_partkey bigint, p_type string"
        ),
        lineitem=frame([(*line, None, 1.0) for line in lines], line_schema),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.base_table, expected_sql.SALES_LINES),
        (queries.customer_feature_table, expected_sql.CUSTOMER_SALES_GRID),
        (queries.customer_totals, expected_sql.CUSTOMER_TOTALS),
        (queries.customer_monthly_stats, expected_sql.CUSTOMER_MONTHLY_STATS),
        (queries.customer_category_stats, expected_sql.CUSTOMER_CATEGORY_STATS),
        (queries.customer_transaction_counts, expected_sql.EXACT_CUSTOMER_TRANSACTIONS),
        (queries.customer_shopping_rhythm, expected_sql.PURCHASE_FREQUENCY),
        (queries.customer_overlap, expected_sql.EXACT_CUSTOMER_OVERLAP),
    ],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_exported_table_matches_sql(spark, tables):
    summary_df = queries.external_table(spark, tables)
    assert_matches_sql(summary_df, tables, expected_sql.MONTHLY_SHIPMENTS)


def test_export_respects_rows_per_file_and_codec(warehouse, frame):
    input_df = frame([(date(2000, 1, 5),)] * 5 + [(None,)], "day date")
    exported_df = base.export_by_month(
        warehouse, "facts", input_df, "day", rows_per_file=2, codec="zstd"
    )
    assert_rows(exported_df, [(date(2000, 1, 5), 200001)] * 5)
    assert len(exported_df.inputFiles()) == 3
    assert all(
        "month_id=200001" in path and ".zstd." in path
        for path in exported_df.inputFiles()
    )


def test_saved_sales_are_ordered_by_date_and_category(spark, warehouse, tables):
    december_df = queries.sales_lines(spark, tables).where("month_id = 200012")
    paths = sorted(base.save_sales(warehouse, december_df).inputFiles())
    rows_by_file = [
        pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        for path in paths
    ]
    sort_keys = [
        (row["sale_date"], row["category"])
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert len(sort_keys) > 100
    assert all(first <= second for first, second in pairwise(sort_keys))


def test_reload_overwrites_only_month_partitions_in_extract(
    spark, warehouse, odd_tables, tmp_path
):
    def list_other_partition_files(sales_df):
        return {path for path in sales_df.inputFiles() if "month_id=200011" not in path}

    files_before = list_other_partition_files(
        queries.base_table(spark, odd_tables, warehouse)
    )
    extract_df = queries.sales_lines(spark, odd_tables).where(
        "month_id = 200011 AND net_paid > 0"
    )
    write_parquet_batch(tmp_path, extract_df)
    for _ in range(2):
        summary_df = feeds.reload_months(warehouse, str(tmp_path))
    assert list_other_partition_files(warehouse.table("sales")) == files_before
    assert_rows(
        summary_df, [(199501, 1, 0, 9), (200011, 1, 0, 30), (200012, 5, 0, 239)]
    )


def test_merged_sketches_approximate_exact_counts(spark, data_dir):
    actual = sorted(queries.transaction_rollup(spark, data_dir).collect())
    expected = sorted(fetch_sql_rows(data_dir, expected_sql.EXACT_TRANSACTION_ROLLUP))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_high_cardinality_customer_sketches_have_bounded_size_and_error(spark):
    sales_df = spark.range(300_000).selectExpr(
        "1 AS customer_id", "id AS ticket_number", "DATE '2000-01-01' AS sale_date"
    )
    conditions = {"early": "ticket_number < 200000", "late": "ticket_number >= 100000"}
    sketches_df = sketches.build_customer_sketches(sales_df, conditions)
    assert len(sketches_df.first().early) < 70_000
    assert sketches.estimate_cardinalities(sketches_df).first().late == pytest.approx(
        200_000, rel=0.05
    )
    overlap = (
        sketches.estimate_overlap(sketches_df, "early", "late", "both").first().both
    )
    assert overlap == pytest.approx(100_000, rel=0.08)


def test_rollup_returns_grand_total_row_for_empty_input(spark, warehouse, odd_tables):
    empty_df = queries.sales_lines(spark, odd_tables).limit(0)
    assert_rows(
        sketches.roll_up_sketches(sketches.save_month_sketches(warehouse, empty_df)),
        [("all", "all", 0, 0)],
    )
