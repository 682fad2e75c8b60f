"""Tests for categorical encoding, tree models, hyperparameter sampling, and model persistence."""

import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor

from tallyhouse.models.categories import fit_category_encodings
from tallyhouse.models.fitting import dense_vector, prepare_training_data
from tallyhouse.models.trees import TreeInputs, TreeModel
from tallyhouse.models.trials import ParamRange, sample_trials
from tallyhouse.sources.scratch import ScratchSpace


def test_out_of_vocabulary_values_share_indices_without_colliding_with_null(spark):
    df = spark.range(300).selectExpr("if(id < 100, id % 2, nullif(id, 299)) AS code")
    encoding = fit_category_encodings(df, ["code"], own_numbers=2)["code"]
    indices = dict(df.selectExpr("code", encoding.number("code")).collect())
    assert [indices.pop(code) for code in (None, 0, 1)] == [0, 1, 2]
    assert len(set(indices.values())) > 50 and set(indices.values()) <= set(
        range(3, encoding.size)
    )


@pytest.mark.models
def test_tree_model_distinguishes_rare_adjacent_zip_codes(spark):
    df = spark.range(4000).selectExpr(
        "20000 + if(id < 900, id % 90, id % 3) AS zip",
        "if(id % 7 = 0, double('NaN'), 1D) AS miles",
        "CASE zip WHEN 20050 THEN 50D WHEN 20051 THEN 5D ELSE 10D END AS label",
    )
    inputs = TreeInputs.learn(df, ["miles"], ["zip"])
    model = TreeModel.fit(
        GBTRegressor(maxIter=1, maxDepth=2), inputs, inputs.with_features(df)
    )
    fares = dict(model.predict(df).select("zip", "prediction").collect())
    assert [fares[zip_code] for zip_code in range(20049, 20053)] == pytest.approx(
        [10, 50, 5, 10]
    )


def test_training_partition_count_depends_on_rows_not_cores(spark):
    train_df = prepare_training_data(
        spark.range(70), ["id"], lambda df: df, fewest_per_task=10
    )
    assert train_df.rdd.getNumPartitions() == 7 > spark.sparkContext.defaultParallelism


def test_training_partition_size_is_bounded_for_large_input(spark):
    train_df = prepare_training_data(spark.range(3_000_000), ["id"], lambda df: df)
    partition_sizes = (
        train_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 3_000_000
    assert max(size for _, size in partition_sizes) < 260_000


def test_rejects_empty_training_data(frame):
    with pytest.raises(ValueError, match="no rows"):
        prepare_training_data(frame([], "a int"), ["a"], lambda df: df)


def test_sample_trials_stratifies_each_range_independently():
    ranges = {
        "depth": ParamRange(1, 4),
        "share": ParamRange(0.0, 1.0),
        "rate": ParamRange(1e-8, 1.0, log=True),
    }
    depths, fractions, rates = zip(
        *map(dict.values, sample_trials(ranges, 8, seed=1)), strict=True
    )
    assert sorted(depths) == [1, 1, 2, 2, 3, 3, 4, 4]
    strata = [int(8 * fraction) for fraction in fractions], [
        int(8 + math.log10(rate)) for rate in rates
    ]
    assert (
        sorted(strata[0]) == sorted(strata[1]) == list(range(8))
        and strata[0] != strata[1]
    )


@pytest.mark.models
def test_classifier_works_after_save_counted_in_same_session(spark):
    with ScratchSpace(spark, "test") as scratch:
        ids_df, _ = scratch.save_counted(spark.range(10))
        train_df = ids_df.select(
            dense_vector(["id"], "features"), (ids_df.id % 2).alias("label")
        )
        assert (
            len(
                LogisticRegression(maxIter=1)
                .fit(train_df)
                .transform(train_df)
                .collect()
            )
            == 10
        )
