"""Tests for churn labels, model search, and voting ensembles."""

import json
import math
import random
import re

import pytest
from tallyhouse.operators.metrics import classification_report
from tallyhouse.plans.churn import expected_sql, inputs, queries, search
from tallyhouse.sources.tables import load_table
from tests.support import assert_matches_sql, column

FEATURE_SCHEMA = ", ".join(
    [f"{name} double" for name in inputs.NUMERIC_COLUMNS]
    + [f"{name} string" for name in inputs.CATEGORICAL_COLUMNS]
)


@pytest.fixture(scope="module")
def odd_tables(frame, write_tables) -> str:
    """Write subscribers with some invalid values. Most new subscribers on monthly contracts churn."""
    rng = random.Random(7)
    choices = {
        **dict.fromkeys(inputs.CATEGORICAL_COLUMNS, ["Yes", "No"]),
        "contract_type": ["Monthly", "Monthly", "Annual"],
        "payment_method": [*queries.PAYMENT_METHODS, "card", "Card "],
    }
    rows = []
    for n in range(2000):
        row = {name: float(rng.randrange(60)) for name in inputs.NUMERIC_COLUMNS}
        row |= {name: rng.choice(values) for name, values in choices.items()}
        at_risk = row["tenure"] < 30 and row["contract_type"] == "Monthly"
        label = (
            "Yes"
            if rng.random() < (0.9 if at_risk else 0.05)
            else rng.choice(["No", None])
        )
        if rng.random() < 0.1:
            row[rng.choice(inputs.NUMERIC_COLUMNS)] = rng.choice(
                [None, math.nan, math.inf]
            )
            row[rng.choice(inputs.CATEGORICAL_COLUMNS)] = rng.choice(
                [None] * 8 + ["", f"only {n}"]
            )
        rows.append((f"c{n}", *row.values(), label))
    schema = f"customer_id string, {FEATURE_SCHEMA}, churn_string string"
    return write_tables(subscribers=frame(rows, schema))


def test_one_hot_matches_sql(spark, data_dir):
    one_hot_df = queries.payment_one_hot(spark, data_dir)
    assert_matches_sql(one_hot_df, data_dir, expected_sql.PAYMENT_ONE_HOT)


def test_churn_label_requires_exact_yes(frame):
    df = frame(
        enumerate(["Yes", "yes", "Yes ", "No", None]), "id int, churn_string string"
    )
    assert column(inputs.with_label(df), "churn", order="id") == [1, 0, 0, 0, 0]


def test_train_test_split_holds_out_ten_percent(spark, odd_tables):
    split_df = queries.train_test_split(spark, odd_tables)
    split_counts = dict(split_df.groupBy("split_name").count().collect())
    total = load_table(spark, odd_tables, "subscribers").count()
    assert sum(split_counts.values()) == total
    assert split_counts["test"] == pytest.approx(total / 10, abs=total**0.5)


def test_missing_and_unseen_values_are_encoded(frame):
    def make_subscribers(*rows):
        return frame(
            [[number] * 4 + [category] * 9 for number, category in rows], FEATURE_SCHEMA
        )

    train_df = make_subscribers((1.0, "Yes"), (3.0, "Yes"), (math.inf, "No"))
    encoder = inputs.FeatureEncoder.fit(
        train_df.selectExpr("* EXCEPT (partner)", "string(NULL) AS partner")
    )
    test_df = make_subscribers((None, None), (math.nan, "Maybe"))
    for row in encoder.transform(test_df).collect():
        assert list(row.features.toArray()) == [2] * 4 + [0] * 16


def test_rare_category_is_encoded_differently_from_null(frame):
    rows = [
        [1.0] * 4 + ["Yes"] * 8 + [method]
        for method in [None, "Voucher", *["Card"] * 4998]
    ]
    encoded_df = inputs.FeatureEncoder.fit(frame(rows, FEATURE_SCHEMA)).transform(
        frame(rows[:3], FEATURE_SCHEMA)
    )
    assert [list(row.features[-2:]) for row in encoded_df.collect()] == [
        [0, 0],
        [0, 1],
        [1, 0],
    ]


@pytest.mark.parametrize("room, at_once", [(1_000_000, 10), (6_500, 4), (100, 2)])
def test_trial_parallelism_is_limited_by_cache_capacity(
    spark, odd_tables, monkeypatch, room, at_once
):
    def raise_with_parallelism(spark, jobs, parallelism):
        raise InterruptedError(parallelism)

    monkeypatch.setattr(search, "side_by_side", raise_with_parallelism)
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(search, "CACHED_ROWS_PER_CORE", room // cores)
    with pytest.raises(InterruptedError, match=f"^{at_once}$"):
        queries.model_search(spark, odd_tables)


@pytest.mark.parametrize("trials", [1, 201])
def test_model_search_rejects_out_of_range_trial_count(spark, odd_tables, trials):
    with pytest.raises(ValueError, match="2 to 200"):
        queries.model_search(spark, odd_tables, trials=trials)
