"""Tests for feature definitions, feature tables, and feature lookups."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.features import (
    BadKeysError,
    Feature,
    FeatureGroups,
    FeatureLookup,
    FeatureSet,
    FeatureStore,
    TrainingSet,
    compute_features,
)
from tests.support import assert_rows

SALES = Feature("sales", "paid", filters=["paid > 0"], fallback=0, aggregate="sum")


@pytest.fixture
def lines(frame):
    rows = [(1, "Home", 10.0, 1), (1, "Home", -4.0, 2), (1, "Kid's toys", 6.0, 2)]
    rows += [(2, "home", 3.0, 3), (2, None, 2.0, 3), (3, "Home", None, 4)]
    return frame(rows, "customer int, category string, paid double, ticket int")


@pytest.fixture
def store(warehouse, frame):
    store = FeatureStore(warehouse)
    df = frame(
        [(1, 10, 0.5, 7), (2, 10, None, 8)], "zip int, ts int, fare double, trips int"
    )
    store.create("zips", df, ["zip", "ts"], description="Fares by zip")
    return store


def test_multiply_builds_feature_grid_in_input_order():
    grid = SALES.multiply("category", ["Home", "Direct debit"]).multiply(
        "month", [12, 11]
    )
    home_names = ["sales_home_12", "sales_home_11"]
    debit_name = "sales_direct_debit_{}".format
    assert grid.names == [*home_names, debit_name(12), debit_name(11)]
    assert (grid.pick(debit_name(11)) + [SALES]).names == [debit_name(11), "sales"]


def test_rejects_case_insensitive_duplicate_names():
    with pytest.raises(ValueError, match="sales_home"):
        SALES.multiply("category", ["Home", "home"])


def test_multiply_uses_exact_null_safe_matching(lines):
    grid = SALES.multiply("category", ["Home", "Kid's toys", None])
    result_df = compute_features(lines, ["customer"], grid)
    assert_rows(result_df, [(1, 10, 6, 0), (2, 0, 0, 2), (3, 0, 0, 0)])


def test_computes_aggregated_and_derived_features_together(lines):
    features = [
        SALES,
        Feature("tickets", "ticket", aggregate="count_distinct"),
        Feature("returns", "ticket", "paid < 0", aggregate="count_distinct"),
        Feature("middle", "paid", aggregate="percentile({}, 0.5)"),
        Feature("per_ticket", "sales / tickets"),
        Feature("is_large", "1", ["per_ticket > 6"], fallback=0),
    ]
    result_df = compute_features(
        lines, [Feature("id", "customer * 10")], FeatureSet(features)
    )
    assert result_df.columns == ["id", *(feature.name for feature in features)]
    assert_rows(
        result_df,
        [(10, 16, 2, 1, 6, 8, 1), (20, 5, 1, 0, 2.5, 5, 0), (30, 0, 1, 0, None, 0, 0)],
    )


def test_non_aggregated_features_preserve_all_rows(lines):
    flags = Feature("is", "1", fallback=0).multiply("category", ["Home"])
    result_df = compute_features(lines, [], flags)
    assert_rows(
        result_df, [(*row, int(row.category == "Home")) for row in lines.collect()]
    )


def test_group_statistics_ignore_nulls(lines):
    revenue = Feature("paid", "paid", ["paid > 0"], aggregate="sum")
    groups = FeatureGroups({"ticket": revenue.multiply("ticket", [1, 2, 3])})
    stats = groups.stats().flatten()
    result_df = compute_features(lines, ["customer"], groups.flatten() + stats).select(
        *stats.names
    )
    assert stats.names == ["ticket_min", "ticket_max", "ticket_avg", "ticket_stdev"]
    assert_rows(result_df, [(6, 10, 8, 8**0.5), (5, 5, 5, None), (None,) * 4])


@pytest.mark.parametrize("keys", [[(3, 10), (3, 10)], [(3, None)]])
def test_rejects_null_and_duplicate_keys(store, frame, keys):
    original_rows = store.read("zips").collect()
    invalid_df = frame(
        [(*key, 1.0, 1) for key in keys], "zip int, ts int, fare double, trips int"
    )
    for write in (
        store.merge,
        store.overwrite,
        lambda *args: store.create(*args, ["zip", "ts"]),
    ):
        with pytest.raises(BadKeysError):
            write("zips", invalid_df)
    assert_rows(store.warehouse.table("zips"), original_rows)


def test_overwrite_adds_columns_and_preserves_metadata(store, warehouse):
    store.overwrite("zips", store.read("zips").selectExpr("*", "'north' AS area"))
    assert warehouse.table("zips").columns == ["zip", "ts", "fare", "trips", "area"]
    assert FeatureStore(warehouse).keys("zips") == ["zip", "ts"]
    table_metadata = warehouse.spark.catalog.getTable(warehouse.qualified("zips"))
    assert table_metadata.description == "Fares by zip"


def test_lookups_preserve_all_rows_after_json_round_trip(store, frame):
    lookups = [
        FeatureLookup("zips", ["fare"], ["origin", "at"]),
        FeatureLookup("zips", ["trips"], ["target", "at"]),
    ]
    serialized = json.dumps(
        TrainingSet(lookups, label="paid", exclude=["at"]).to_dict()
    )
    rows = [(1, 2, 10, 5), (1, 2, 10, 5), (None, 1, 10, 6), (1, 2, 99, 7)]
    trips_df = frame(rows, "origin int, target int, at int, paid int")
    assert_rows(
        TrainingSet.from_dict(json.loads(serialized)).load(store, trips_df),
        [
            (1, 2, 5, 0.5, 8),
            (1, 2, 5, 0.5, 8),
            (None, 1, 6, None, 7),
            (1, 2, 7, None, None),
        ],
    )


def test_training_set_rejects_missing_label_and_column_collisions(store, frame):
    training_set = TrainingSet(
        [FeatureLookup("zips", ["fare"], ["zip", "ts"])], label="fare"
    )
    with pytest.raises(ValueError, match="label"):
        training_set.load(store, frame([], "zip int, ts int"))
    with pytest.raises(ValueError, match="taken"):
        training_set.load(store, frame([], "zip int, ts int, fare double"))


def test_features_from_columns_with_built_in_and_python_aggregates(lines):
    @F.pandas_udf("double")
    def pandas_max(values: pd.Series) -> float:
        return values.max()

    doubled = Feature("doubled", F.col("paid") * 2, F.col("paid") > 0)
    features = FeatureSet(
        [
            Feature("largest", doubled, aggregate=pandas_max),
            Feature("total", doubled, "ticket < 3", fallback=0, aggregate="sum"),
            Feature(
                "span", F.col("paid"), aggregate=lambda paid: F.max(paid) - F.min(paid)
            ),
            Feature("both", F.col("largest") + F.col("total")),
        ]
    )
    result_df = compute_features(lines, [F.lower("category").alias("kind")], features)
    assert result_df.columns == ["kind", *features.names]
    assert_rows(
        result_df,
        [("home", 20, 20, 14, 40), ("kid's toys", 12, 12, 0, 24), (None, 4, 0, 0, 4)],
    )
    assert_rows(compute_features(lines, [], features), [(20, 32, 14, 52)])
