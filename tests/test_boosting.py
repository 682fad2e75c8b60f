"""Tests for blockwise gradient-boosted tree training and prediction against Spark ML."""

import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from tallyhouse.models.trees import TreeInputs, TreeModel

pytestmark = pytest.mark.models


def make_rides(spark, n_rows, n_partitions):
    """Generate synthetic rides with nullable, constant and categorical features."""
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id",
        "1D AS seats",
        "if(id % 17 = 0, NULL, pmod(hash(id), 2000) / 100D) AS miles",
        "nullif(pmod(hash(id, 1), 40), 0) AS zip",
        "2.5 * nvl(miles, 3) + nvl(zip % 7, 9) + pmod(hash(id, 2), 1000) / 300D AS label",
    )


def assert_matches_spark_ml(estimator, train_df, test_df):
    inputs = TreeInputs.learn(train_df, ["seats", "miles"], ["zip"])
    features_df = inputs.with_features(train_df)
    reference_model = estimator.fit(features_df, {estimator.maxBins: inputs.bins})
    expected_df = reference_model.transform(inputs.with_features(test_df)).select(
        "id", "prediction"
    )
    model = TreeModel.fit(estimator, inputs, features_df)
    actual_df = model.predict(test_df).select("id", "prediction")
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-9
    )
    assert model.trees.treeWeights == reference_model.treeWeights
    assert model.trees.totalNumNodes == reference_model.totalNumNodes


@pytest.mark.parametrize(
    ("count", "partitions", "settings"),
    [
        (20_000, 7, {"maxIter": 3, "maxDepth": 5, "minInstancesPerNode": 20}),
        (280_000, 1, {"maxIter": 2, "maxDepth": 2}),
        (60, 1, {"maxIter": 22, "maxDepth": 1, "stepSize": 0.3}),
        (30, 33, {"maxIter": 2, "minInstancesPerNode": 20}),
        (
            500,
            2,
            {
                "maxIter": 2,
                "maxDepth": 2,
                "lossType": "absolute",
                "subsamplingRate": 0.5,
            },
        ),
    ],
)
def test_model_matches_spark_ml(spark, count, partitions, settings):
    train_df = make_rides(spark, count, partitions)
    test_df = make_rides(spark, 3000, 2)
    assert_matches_spark_ml(GBTRegressor(seed=7, **settings), train_df, test_df)


def test_fit_and_predict_run_blockwise_without_leaking_cached_rdds(spark, monkeypatch):
    def fail_if_called(*_):
        pytest.fail("The rows were taken one by one")

    monkeypatch.setattr(GBTRegressor, "fit", fail_if_called)
    monkeypatch.setattr(GBTRegressionModel, "transform", fail_if_called)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    rides_df = make_rides(spark, 1000, 2)
    inputs = TreeInputs.learn(rides_df, ["miles"], ["zip"])
    estimator = GBTRegressor(
        maxIter=3, maxDepth=2, minInstancesPerNode=20, lossType="squared"
    )
    model = TreeModel.fit(estimator, inputs, inputs.with_features(rides_df))
    assert model.predict(rides_df).where("prediction > 0").count() == 1000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
