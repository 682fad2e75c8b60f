"""Fit LDA topic models with online variational Bayes (Hoffman, Blei and Bach, 2010).

Each iteration is one Spark job that infers topic distributions for batches of posts across all
models and aggregates them by term. Spark ML processes one post and one model at a time. Its random
sampling and update rules are preserved, so both produce the same topics and topic distributions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.posts.dirichlet import (
    dirichlet_expectation,
    newton_step,
    unnormalized_exp_expectation,
)
from tallyhouse.session import distribute_package

# A post has converged when the mean absolute change in its posterior parameters is at most this.
CONVERGENCE_TOLERANCE = 1e-3
INIT_GAMMA_SHAPE = 100.0
# ``monotonically_increasing_id`` has the row number in its low bits and the partition ID above them.
ROW_BITS = 33
MAX_CONCURRENT_BATCHES = 8
TERMS_PER_GROUP = 24_000

_new_java_obj = JavaWrapper._new_java_obj


@dataclass(frozen=True)
class _PostBatch:
    """Posts of similar length, one per row, with zero-padded term counts and their sample counts."""

    terms: np.ndarray
    counts: np.ndarray
    draws: np.ndarray
    places: np.ndarray

    @property
    def partitions(self) -> np.ndarray:
        return self.places >> ROW_BITS


def as_corpus(posts: DataFrame) -> DataFrame:
    """Select the training columns and add a row ID. ``posts`` must already be partitioned."""
    return posts.selectExpr(
        "monotonically_increasing_id() AS place", "term_indexes", "term_counts"
    )


def fit_lda_models(
    corpus: DataFrame, vocab_size: int, topic_counts: Sequence[int], estimator: LDA
) -> list[LocalLDAModel]:
    """Fit one model per topic count ``k``, using ``estimator``'s params and a term prior of 1 / k."""
    spark = corpus.sparkSession
    distribute_package(spark)
    estimators = [
        estimator.copy().setK(k).setTopicConcentration(1 / k) for k in topic_counts
    ]
    topic_matrices = [_init_topics(spark, lda, vocab_size) for lda in estimators]
    priors = [np.full(k, 1 / k) for k in topic_counts]
    rng = _new_java_obj("java.util.Random", estimator.getSeed())
    num_partitions = corpus.rdd.getNumPartitions()
    # Skip the first seed, which was used to initialize the topics.
    rng.nextLong()
    fraction = estimator.getSubsamplingRate()
    for iteration in range(1, estimator.getMaxIter() + 1):
        sample = corpus.sample(True, fraction, rng.nextLong())
        init_gamma = _init_topic_posteriors(
            spark, rng.nextLong(), num_partitions, max(topic_counts)
        )
        exp_elog_betas = [
            np.exp(dirichlet_expectation(topics)).T.copy() for topics in topic_matrices
        ]
        num_posts, model_stats = _aggregate_sufficient_stats(
            sample, exp_elog_betas, priors, init_gamma
        )
        if not num_posts:
            continue
        learning_rate = (
            estimator.getLearningOffset() + iteration
        ) ** -estimator.getLearningDecay()
        for topics, prior, weights, stats in zip(
            topic_matrices, priors, exp_elog_betas, model_stats, strict=True
        ):
            topics += learning_rate * (
                stats[:, 1:] * weights.T / fraction + 1 / len(topics) - topics
            )
            updated_prior = prior + learning_rate * newton_step(
                prior, stats[:, 0] / num_posts
            )
            if (updated_prior > 0).all():
                prior[:] = updated_prior
    return [
        _build_lda_model(spark, *args)
        for args in zip(estimators, topic_matrices, priors, strict=True)
    ]


def infer_topic_distribution(spark: SparkSession, model: LocalLDAModel) -> Column:
    """Infer the same distribution as ``model.transform`` from ``term_indexes`` and ``term_counts``."""
    distribute_package(spark)
    exp_elog_beta = np.exp(
        dirichlet_expectation(model.topicsMatrix().toArray().T)
    ).T.copy()
    prior = model.estimatedDocConcentration().toArray()
    init_gamma = _init_topic_posteriors(
        spark, model._java_obj.oldLocalModel().seed(), 1, len(prior)
    )

    def infer_batch(terms: pa.Array, counts: pa.Array) -> pa.Array:
        batch = {
            "place": np.arange(len(terms)),
            "term_indexes": terms,
            "term_counts": counts,
        }
        distributions = np.zeros((len(terms), len(prior)))
        for posts in _batch_by_length(pa.table(batch)):
            term_weights = exp_elog_beta.take(posts.terms, axis=0)
            gamma = _infer_topic_posteriors(
                term_weights, posts.counts, prior, init_gamma[posts.partitions]
            )
            distributions[posts.places] = gamma / gamma.sum(axis=1, keepdims=True)
        offsets = np.arange(0, distributions.size + 1, len(prior), np.int32)
        return pa.ListArray.from_arrays(offsets, distributions.ravel())

    return F.arrow_udf(infer_batch, "array<double>")("term_indexes", "term_counts")


def _aggregate_sufficient_stats(
    sample: DataFrame,
    exp_elog_betas: Sequence[np.ndarray],
    priors: Sequence[np.ndarray],
    init_gamma: np.ndarray,
) -> tuple[int, list[np.ndarray]]:
    """Return the number of non-empty sampled posts and each model's summed sufficient statistics."""
    sc = sample.sparkSession.sparkContext
    end_offsets = np.cumsum([len(prior) for prior in priors])
    shape = (end_offsets[-1], 1 + len(exp_elog_betas[0]))
    broadcast_params = sc.broadcast(
        (list(zip(exp_elog_betas, priors, strict=True)), init_gamma)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (models, init_gamma), num_posts, stats = (
            broadcast_params.value,
            0,
            np.zeros(shape),
        )
        while chunk := list(islice(batches, MAX_CONCURRENT_BATCHES)):
            for posts in _batch_by_length(pa.Table.from_batches(chunk)):
                num_posts += int(posts.draws.sum())
                stats += np.vstack(
                    [
                        _compute_sufficient_stats(posts, *model, init_gamma)
                        for model in models
                    ]
                )
        yield pa.record_batch({"posts": [num_posts], "sums": [stats.tobytes()]})

    coalesced = sample.coalesce(2 * sc.defaultParallelism)
    try:
        partials = coalesced.mapInArrow(
            aggregate_partition, "posts bigint, sums binary"
        ).collect()
    finally:
        broadcast_params.destroy()
    total = sum(np.frombuffer(row.sums) for row in partials).reshape(shape)
    return sum(row.posts for row in partials), np.split(total, end_offsets[:-1])


def _batch_by_length(posts: pa.Table) -> Iterator[_PostBatch]:
    """Yield deduplicated, non-empty posts in length-sorted batches sized by ``TERMS_PER_GROUP``."""
    row_ids, rows, sample_counts = np.unique(
        posts["place"].to_numpy(), True, return_counts=True
    )
    terms, counts = (
        posts[name].combine_chunks() for name in ("term_indexes", "term_counts")
    )
    lengths = terms.value_lengths().to_numpy()
    offsets = (np.cumsum(lengths) - lengths)[rows]
    lengths = lengths[rows]
    terms = terms.flatten().to_numpy().astype(np.intp)
    counts = counts.flatten().to_numpy()
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        columns = np.arange(lengths[pending[0]])
        batch, pending = np.split(pending, [max(1, TERMS_PER_GROUP // len(columns))])
        mask = columns < lengths[batch, None]
        indices = offsets[batch, None] + columns * mask
        yield _PostBatch(
            terms[indices], counts[indices] * mask, sample_counts[batch], row_ids[batch]
        )


def _compute_sufficient_stats(
    posts: _PostBatch,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    init_gamma: np.ndarray,
) -> np.ndarray:
    """Compute a batch's sufficient statistics, one row per topic.

    The first column is the sum of expected log topic proportions. The rest are the expected token
    counts per term, divided by ``exp_elog_beta``.
    """
    term_weights = exp_elog_beta.take(posts.terms, axis=0)
    gamma = _infer_topic_posteriors(
        term_weights, posts.counts, prior, init_gamma[posts.partitions, : len(prior)]
    )
    exp_elog_theta = unnormalized_exp_expectation(gamma)
    scaled_counts = (
        posts.draws[:, None]
        * posts.counts
        / (term_weights @ exp_elog_theta[:, :, None])[:, :, 0]
    )
    term_stats = [
        np.bincount(
            posts.terms.ravel(),
            (scaled_counts * topic_weights[:, None]).ravel(),
            len(exp_elog_beta),
        )
        for topic_weights in exp_elog_theta.T
    ]
    return np.column_stack(
        [np.einsum("i,ij->j", posts.draws, dirichlet_expectation(gamma)), term_stats]
    )


def _infer_topic_posteriors(
    term_weights: np.ndarray, counts: np.ndarray, prior: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Return each post's Dirichlet parameters (gamma) from the iteration where it first converged."""
    result = np.empty_like(gamma)
    rows, active = np.arange(len(counts)), np.ones(len(counts), bool)
    while len(rows):
        prev_gamma = gamma
        exp_elog_theta = unnormalized_exp_expectation(gamma)
        scaled_counts = counts / (term_weights @ exp_elog_theta[:, :, None])[:, :, 0]
        gamma = exp_elog_theta * (scaled_counts[:, None] @ term_weights)[:, 0] + prior
        above_tolerance = np.einsum(
            "ij->i", np.abs(gamma - prev_gamma)
        ) > CONVERGENCE_TOLERANCE * len(prior)
        converged = np.flatnonzero(active & ~above_tolerance)
        result[rows[converged]] = gamma[converged]
        active &= above_tolerance
        # Dropping posts copies the remaining rows, so defer it until over a quarter have converged.
        if np.count_nonzero(active) < 0.75 * len(rows):
            active_indices = np.flatnonzero(active)
            rows, active, term_weights, counts, gamma = (
                array.take(active_indices, axis=0)
                for array in (rows, active, term_weights, counts, gamma)
            )
    return result


def _init_topics(spark: SparkSession, estimator: LDA, vocab_size: int) -> np.ndarray:
    """Return the estimator's initial topic matrix, which depends only on its seed and dimensions."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), vocab_size)).alias(
        estimator.getFeaturesCol()
    )
    initial_model = estimator.fit(
        spark.range(0, 1, 1, 1).select(zero_vector), {estimator.maxIter: 0}
    )
    return initial_model.topicsMatrix().toArray().T.copy()


def _init_topic_posteriors(
    spark: SparkSession, seed: int, num_partitions: int, num_topics: int
) -> np.ndarray:
    """Sample the initial posterior parameters shared by the posts in each partition."""
    distributions = spark._jvm.breeze.stats.distributions
    gamma_cls = distributions.Gamma
    basis_cls = distributions.RandBasis
    twister_cls = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    rngs = (
        basis_cls(twister_cls(_to_java_seed(spark, seed + i)))
        for i in range(num_partitions)
    )
    samples = (
        gamma_cls(INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, rng).sample(num_topics)
        for rng in rngs
    )
    return np.array([sample.mkString(" ").split() for sample in samples], float)


def _to_java_seed(spark: SparkSession, seed: int) -> int | Sequence[int]:
    """Split a small seed into its high and low 32-bit words. Larger seeds are returned unchanged.

    Py4J would pass a small seed as an int rather than a long, giving a different random sequence.
    """
    if not -(2**31) <= seed < 2**31:
        return seed
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_words[0], seed_words[1] = struct.unpack(">2i", struct.pack(">q", seed))
    return seed_words


def _build_lda_model(
    spark: SparkSession, estimator: LDA, topics: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Wrap the fitted topics in a standard Spark ML model that supports save, load and transform."""
    matrix = DenseMatrix(*topics.T.shape, topics.ravel())
    mllib_model = _new_java_obj(
        "org.apache.spark.mllib.clustering.LocalLDAModel",
        _new_java_obj("org.apache.spark.mllib.linalg.Matrices.fromML", matrix),
        _new_java_obj(
            "org.apache.spark.mllib.linalg.Vectors.fromML", Vectors.dense(prior)
        ),
        estimator.getTopicConcentration(),
        INIT_GAMMA_SHAPE,
    )
    args = estimator.uid, matrix.numRows, mllib_model, spark._jsparkSession
    model = LocalLDAModel(
        _new_java_obj("org.apache.spark.ml.clustering.LocalLDAModel", *args)
    )
    estimator._copyValues(model)._transfer_params_to_java()
    return model
