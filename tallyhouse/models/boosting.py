"""Gradient-boosted regression trees with squared error loss, trained on per-block histograms.

Each level of each tree requires a full pass over the data, for which Spark ML keeps several
objects per row. This implementation caches bin indices, labels and running predictions as compact
arrays on the executors. Each pass aggregates them by node, feature and bin, and only the resulting
histograms are sent to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.nodes import (
    Feature,
    Node,
    as_spark_model,
    binned,
    find_feature_bins,
    from_spark_model,
    variance,
)
from tallyhouse.session import distribute_package

SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "stepSize",
    "seed",
}
# Histogram size doubles with each additional tree level.
MAX_TREE_DEPTH = 8
BLOCK_ROWS = 250_000
MAX_PARTITIONS_PER_TASK = 16
MAX_HISTOGRAMS_TO_DRIVER = 64
ROUNDS_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class Block:
    """A block of training rows stored as arrays. ``bins`` has shape (features, rows)."""

    bins: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray | None = None

    @property
    def targets(self) -> np.ndarray:
        """Targets for the next tree: labels initially, then the negative gradient of the loss."""
        return (
            self.labels
            if self.predictions is None
            else 2 * (self.labels - self.predictions)
        )


class TreeLookup:
    """A tree stored as lookup tables for vectorized traversal."""

    def __init__(self, tree: Sequence[Node]) -> None:
        self.nodes = len(tree)
        self._depth = tree[-1].depth
        self._means = np.array([node.mean if node.sums else 0.0 for node in tree])
        self._features = np.array([node.feature for node in tree])
        width = 1 if tree[0].is_leaf else len(tree[0].goes_right)
        self._following = np.empty((len(tree), width), np.min_scalar_type(len(tree)))
        for node_id, node in enumerate(tree):
            self._following[node_id] = (
                node_id if node.is_leaf else node.left + node.goes_right
            )

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf node that each row reaches."""
        num_rows = bins.shape[1]
        transitions = self._following.astype(np.intp)
        if not self._depth:
            return np.zeros(num_rows, np.intp)
        feature_offsets = self._features * num_rows
        row_indices = np.arange(num_rows)
        node_ids = transitions[0].take(bins[self._features[0]])
        for _ in range(1, self._depth):
            flat_indices = feature_offsets.take(node_ids)
            flat_indices += row_indices
            node_ids *= transitions.shape[1]
            node_ids += bins.take(flat_indices)
            node_ids = transitions.take(node_ids)
        return node_ids

    def predict(self, bins: np.ndarray, weight: float) -> np.ndarray:
        return (self._means * weight).take(self.reached(bins))


def fit_boosted(estimator: GBTRegressor, encoded_df: DataFrame) -> GBTRegressionModel:
    """Fit a model equivalent to ``estimator.fit(encoded_df)``, up to floating-point rounding.

    Falls back to Spark ML for very deep trees or non-default params outside ``SUPPORTED_PARAMS``.
    """
    if not _supports_block_training(estimator):
        return estimator.fit(encoded_df)
    features = find_feature_bins(estimator, encoded_df)
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    prev_blocks = blocks = _build_blocks(encoded_df, features).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trees = [_grow_tree(blocks, features, estimator)]
        for weight in weights[:-1]:
            prev_blocks, blocks = blocks, blocks.map(
                partial(_update_predictions, TreeLookup(trees[-1]), weight)
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if len(trees) % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees.append(_grow_tree(blocks, features, estimator))
            prev_blocks.unpersist()
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    return as_spark_model(encoded_df.sparkSession, estimator, features, trees, weights)


def predict_boosted(model: GBTRegressionModel, encoded_df: DataFrame) -> DataFrame:
    """Add ``prediction`` like ``model.transform``, but evaluate each tree on whole batches."""
    distribute_package(encoded_df.sparkSession)
    features, trees = from_spark_model(encoded_df.sparkSession, model)
    weighted_trees = list(zip(map(TreeLookup, trees), model.treeWeights, strict=True))

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        bins = binned(features, vectors)
        return pa.array(
            sum(tree.predict(bins, weight) for tree, weight in weighted_trees)
        )

    return encoded_df.withColumn("prediction", predict(vector_to_array("features")))


def _supports_block_training(estimator: GBTRegressor) -> bool:
    defaults = {
        param.name: value for param, value in GBTRegressor().extractParamMap().items()
    }
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    overridden = {name for name, value in params.items() if value != defaults.get(name)}
    return (
        overridden <= SUPPORTED_PARAMS
        and 0 < params["maxDepth"] <= MAX_TREE_DEPTH
        and params["maxIter"] > 0
    )


def _build_blocks(encoded_df: DataFrame, features: Sequence[Feature]) -> RDD[Block]:
    """Pack rows into blocks, coalesced to a few full task waves to limit per-pass overhead."""
    distribute_package(encoded_df.sparkSession)
    training_df = encoded_df.select(
        vector_to_array("features"), encoded_df["label"].cast("double")
    )
    serialized_rdd = training_df.mapInArrow(
        partial(_serialize_blocks, features), "block binary"
    ).rdd
    num_cores = serialized_rdd.context.defaultParallelism
    num_waves = math.ceil(
        serialized_rdd.getNumPartitions() / (num_cores * MAX_PARTITIONS_PER_TASK)
    )
    return serialized_rdd.coalesce(num_waves * num_cores).map(
        lambda row: pickle.loads(row.block)
    )


def _serialize_blocks(
    features: Sequence[Feature], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        vectors, labels = (column.combine_chunks() for column in table.columns)
        block = Block(binned(features, vectors), labels.to_numpy().copy())
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows > BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _grow_tree(
    blocks: RDD[Block], features: Sequence[Feature], estimator: GBTRegressor
) -> list[Node]:
    """Grow one tree and return its nodes in breadth-first order."""
    tree, level = [Node()], [0]
    width = max(feature.size for feature in features)
    reduce_depth = 1 if blocks.getNumPartitions() <= MAX_HISTOGRAMS_TO_DRIVER else 2
    for _ in range(estimator.getMaxDepth()):
        histograms = blocks.map(
            partial(_compute_histograms, TreeLookup(tree), level, width)
        ).treeReduce(np.add, reduce_depth)
        first_child = len(tree)
        for node_id, node_histograms in zip(level, histograms, strict=True):
            _split_node(
                tree,
                tree[node_id],
                node_histograms,
                features,
                estimator.getMinInstancesPerNode(),
            )
        child_ids = range(first_child, len(tree))
        level = [
            i for i in child_ids if abs(variance(tree[i].sums)) >= np.finfo(float).eps
        ]
        if not level:
            break
    return tree


def _compute_histograms(
    routes: TreeLookup, level: list[int], width: int, block: Block
) -> np.ndarray:
    """Compute the target count, sum and sum of squares per node in ``level``, feature and bin."""
    node_offsets = routes.reached(block.bins) * width
    targets = block.targets
    stat_weights = (None, targets, targets * targets)
    histograms = np.empty((len(level), len(block.bins), len(stat_weights), width))
    flat_indices = np.empty_like(node_offsets)
    for feature_idx, bins in enumerate(block.bins):
        np.add(node_offsets, bins, out=flat_indices)
        for stat_idx, weights in enumerate(stat_weights):
            by_node = np.bincount(flat_indices, weights, routes.nodes * width).reshape(
                -1, width
            )
            histograms[:, feature_idx, stat_idx] = by_node[level]
    return histograms


def _split_node(
    tree: list[Node],
    node: Node,
    histograms: np.ndarray,
    features: Sequence[Feature],
    min_rows: int,
) -> None:
    """Split ``node`` to maximize variance reduction. Ties go to the first candidate."""
    child_stats = []
    for feature_idx, (feature, hist) in enumerate(
        zip(features, histograms, strict=True)
    ):
        with np.errstate(divide="ignore", invalid="ignore"):
            # Order categories by mean target to find splits. Empty categories sort last.
            sort_keys = (
                hist[1] / hist[0]
                if feature.thresholds is None
                else np.arange(hist.shape[1])
            )
            order = np.argsort(sort_keys, kind="stable")
            left = hist[:, order].cumsum(axis=1)
            right = left[:, -1:] - left
            if node.sums is None:
                node.sums = tuple((left[:, 0] + right[:, 0]).tolist())
            gains = variance(node.sums)
            for side in (left, right):
                gains = gains - side[0] / node.sums[0] * variance(side)
        gains[np.minimum(left[0], right[0]) < min_rows] = -np.inf
        best_split = gains.argmax()
        if gains[best_split] > node.gain:
            node.feature, node.gain, node.left = (
                feature_idx,
                float(gains[best_split]),
                len(tree),
            )
            node.goes_right = np.argsort(order) > best_split
            child_stats = [
                tuple(side[:, best_split].tolist()) for side in (left, right)
            ]
    tree.extend(Node(stats, node.depth + 1) for stats in child_stats)


def _update_predictions(routes: TreeLookup, weight: float, block: Block) -> Block:
    predictions = routes.predict(block.bins, weight)
    if block.predictions is not None:
        predictions += block.predictions
    return replace(block, predictions=predictions)
