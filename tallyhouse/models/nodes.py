"""Trees over features binned by Spark ML, with conversion to and from Spark ML models."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import small_frame

TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >"""


@dataclass(frozen=True)
class Feature:
    """A feature with ``size`` bins. Only continuous features have ``thresholds``."""

    size: int
    thresholds: Sequence[float] | None = None

    def bins(self, values: np.ndarray) -> np.ndarray:
        return (
            values
            if self.thresholds is None
            else np.searchsorted(self.thresholds, values)
        )


@dataclass
class Node:
    """A tree node with target statistics (count, sum, sum of squares) and an optional split.

    A tree is a list of nodes in breadth-first order. Children are at ``left`` and ``left + 1``.
    """

    sums: tuple[float, float, float] | None = None
    depth: int = 0
    feature: int = 0
    goes_right: np.ndarray | None = None
    gain: float = 0.0
    left: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.goes_right is None

    @property
    def mean(self) -> float:
        return self.sums[1] / self.sums[0]


def binned(features: Sequence[Feature], vectors: pa.ListArray) -> np.ndarray:
    """Return bin indices as a compact integer array of shape (features, rows)."""
    columns = vectors.flatten().to_numpy().reshape(-1, len(features)).T
    bins = [
        feature.bins(values) for feature, values in zip(features, columns, strict=True)
    ]
    return np.array(
        bins, np.min_scalar_type(max(feature.size for feature in features) - 1)
    )


def variance(stats: Sequence[float] | np.ndarray) -> float | np.ndarray:
    count, total, sum_squares = stats
    return (sum_squares - total * total / count) / count


def find_feature_bins(estimator: GBTRegressor, encoded_df: DataFrame) -> list[Feature]:
    """Return the bins that ``estimator`` would use. Spark ML exposes them only in the JVM."""
    jvm = encoded_df.sparkSession._jvm
    java_estimator = estimator._to_java()
    jdf = encoded_df._jdf

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    category_sizes = get_scala_object("ml.util.MetadataUtils").getCategoricalFeatures(
        jdf.schema().apply("features")
    )
    regression = get_scala_object("mllib.tree.configuration.Algo").Regression()
    strategy = java_estimator.getOldBoostingStrategy(
        category_sizes, regression
    ).treeStrategy()
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, jdf, jvm.scala.Option.empty()
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    feature_splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        (
            Feature(len(splits) + 1, [split.threshold() for split in splits])
            if metadata.isContinuous(feature_idx)
            else Feature(category_sizes.apply(feature_idx))
        )
        for feature_idx, splits in enumerate(feature_splits)
    ]


def as_spark_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    features: Sequence[Feature],
    trees: Sequence[Sequence[Node]],
    weights: Sequence[float],
) -> GBTRegressionModel:
    """Convert weighted trees to a Spark ML model.

    The model has no public constructor, so it is written to temporary files and loaded back.
    """
    tree_metadata = _model_metadata(
        spark, estimator, DecisionTreeRegressor(), "DecisionTreeRegressionModel"
    )
    sizes = {"numFeatures": len(features), "numTrees": len(trees)}
    metadata = _model_metadata(
        spark, estimator, estimator, "GBTRegressionModel", **sizes
    )
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, _node_record(node_id, node, features[node.feature]))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    with ScratchSpace(spark, "trees") as scratch:
        folder = scratch.folder
        (folder / "metadata" / "part-00000").create_text(metadata)
        small_frame(spark, tree_rows, TREE_SCHEMA).write.parquet(
            (folder / "treesMetadata").path
        )
        small_frame(spark, node_rows, NODE_SCHEMA).write.parquet((folder / "data").path)
        return GBTRegressionModel.load(folder.path)


def from_spark_model(
    spark: SparkSession, model: GBTRegressionModel
) -> tuple[list[Feature], list[list[Node]]]:
    """Extract features and trees, binning continuous features only at the thresholds in use."""
    with ScratchSpace(spark, "trees") as scratch:
        model.save(scratch.folder.path)
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(
            (scratch.folder / "data").path
        )
        rows = nodes_df.select("treeID", "nodeData.*", "nodeData.split.*").collect()
    features = [
        _feature_from_splits([row for row in rows if row.featureIndex == feature_idx])
        for feature_idx in range(model.numFeatures)
    ]
    records = defaultdict(dict)
    for row in rows:
        records[row.treeID][row.id] = row
    return features, [
        _tree_from_records(records[tree_id], features) for tree_id in sorted(records)
    ]


def _feature_from_splits(splits: Sequence[Row]) -> Feature:
    if splits and splits[0].numCategories > 0:
        return Feature(splits[0].numCategories)
    thresholds = sorted({split.leftCategoriesOrThreshold[0] for split in splits})
    return Feature(len(thresholds) + 1, thresholds)


def _tree_from_records(
    records: Mapping[int, Row], features: Sequence[Feature]
) -> list[Node]:
    all_bins = np.arange(max(feature.size for feature in features))
    tree, queue = [], [(records[0], 0)]
    for record, depth in queue:
        tree.append(node := Node(tuple(record.impurityStats), depth))
        if record.leftChild < 0:
            continue
        node.feature, node.gain, node.left = (
            record.featureIndex,
            record.gain,
            len(queue),
        )
        thresholds = features[node.feature].thresholds
        split_values = record.leftCategoriesOrThreshold
        if thresholds is None:
            node.goes_right = ~np.isin(all_bins, split_values)
        else:
            node.goes_right = all_bins > thresholds.index(split_values[0])
        queue.extend(
            (records[child], depth + 1)
            for child in (record.leftChild, record.rightChild)
        )
    return tree


def _model_metadata(
    spark: SparkSession,
    estimator: GBTRegressor,
    owner: GBTRegressor | DecisionTreeRegressor,
    kind: str,
    **sizes: int,
) -> str:
    """Build a saved model's metadata JSON, with the estimator params that ``owner`` supports."""
    params = estimator.extractParamMap().items()
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": owner.uid,
            "paramMap": {
                key.name: value for key, value in params if owner.hasParam(key.name)
            },
            "defaultParamMap": {},
            **sizes,
        }
    )


def _node_record(node_id: int, node: Node, feature: Feature) -> tuple:
    base_fields = (
        node_id,
        node.mean,
        variance(node.sums),
        list(node.sums),
        int(node.sums[0]),
    )
    if node.is_leaf:
        return (*base_fields, -1.0, -1, -1, (-1, [], -1))
    left_bins = np.flatnonzero(~node.goes_right)
    if feature.thresholds is None:
        split = (node.feature, left_bins.astype(float).tolist(), feature.size)
    else:
        split = (node.feature, [feature.thresholds[left_bins[-1]]], -1)
    return (*base_fields, node.gain, node.left, node.left + 1, split)
