"""Tests for labeled interactions, dataset splits, and profile-based affinity scores."""

from collections import Counter

import pytest

from tallyhouse.plans.interactions import affinity, datasets, expected_sql, queries
from tests.support import assert_matches_sql, assert_rows

INTERACTION_SCHEMA = "user_id bigint, product_id bigint, label int"


def test_label_summary_matches_sql(spark, tables):
    assert_matches_sql(
        queries.label_summary(spark, tables), tables, expected_sql.LABEL_SUMMARY
    )


def test_label_summary_returns_both_grains_for_empty_input(frame):
    summary_df = datasets.describe_labels(frame([], INTERACTION_SCHEMA))
    assert_rows(summary_df, [(grain, 0, *[None] * 7) for grain in ("user", "pair")])


def test_splits_cover_all_interactions_in_expected_fractions(spark, tables, warehouse):
    interactions_df = queries.random_split(spark, tables, warehouse)
    assert_matches_sql(
        interactions_df.drop("split_name"), tables, expected_sql.INTERACTIONS
    )
    total = interactions_df.count()
    for split, fraction in datasets.SPLIT_FRACTIONS.items():
        split_df = warehouse.table(f"user_item_interaction_{split}")
        assert split_df.count() == pytest.approx(fraction * total, abs=2 * total**0.5)


def test_duplicates_are_distributed_across_splits_regardless_of_row_order(frame):
    rows = [(1, 1, 1)] * 1000 + [(1, 1, 0)] * 1000
    forward_counts, reversed_counts = (
        Counter(
            datasets.split_interactions(
                frame(ordered_rows, INTERACTION_SCHEMA)
            ).collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_counts == reversed_counts
    assert len(forward_counts) == 6
    for (*_, split), count in forward_counts.items():
        assert count == pytest.approx(1000 * datasets.SPLIT_FRACTIONS[split], abs=60)


def test_save_splits_allows_empty_splits(warehouse, frame):
    assert (
        datasets.save_splits(warehouse, frame([(1, 1, 1)], INTERACTION_SCHEMA)).count()
        == 1
    )


def test_affinity_depends_on_age_bands_and_topic_groups(warehouse, frame):
    users_df = frame([(1, 18, 1)], "user_id bigint, user_age int, user_topic int")
    items = [(1, 34, 4), (2, 35, 2), (3, 18, 3), (4, 17, 0)]
    profiles = affinity.save_profiles(
        warehouse,
        users_df,
        frame(items, "product_id bigint, item_age int, item_topic int"),
    )
    pairs_df = frame(
        [(1, item[0]) for item in items], "user_id bigint, product_id bigint"
    )
    scored_df = affinity.with_affinity(pairs_df, *profiles).select(
        "product_id", "affinity"
    )
    assert_rows(scored_df, [(1, 0.51), (2, 0.37), (3, 0.335), (4, 0.145)])


def test_sampled_label_rate_matches_affinity(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "id AS user_id", "7 AS product_id", "if(id < 10000, 0.145D, 0.51D) AS affinity"
    )
    rates = (
        affinity.with_sampled_label(pairs_df).groupBy("affinity").avg("label").collect()
    )
    assert all(
        rate == pytest.approx(probability, abs=0.02) for probability, rate in rates
    )
