"""Topic modeling of the saved posts, using latent Dirichlet allocation (LDA) on raw term counts.

If the vocabulary is empty, the model is ``None`` and is treated as having no topics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.models.fitting import prepare_training_data
from tallyhouse.models.store import ModelStore
from tallyhouse.plans.posts.features import PostFeatures
from tallyhouse.plans.posts.likelihood import compute_likelihood_bound
from tallyhouse.plans.posts.terms import with_count_arrays
from tallyhouse.plans.posts.variational import (
    as_corpus,
    fit_lda_models,
    infer_topic_distribution,
)
from tallyhouse.session import side_by_side
from tallyhouse.sources.tables import small_frame

MODEL_NAME = "topics"
REPORT_TABLE = "topic_models"
REPORT_SCHEMA = """
    topic_count int, vocabulary_size int, token_count bigint,
    log_likelihood double, log_perplexity double, is_best boolean"""
TERMS_SCHEMA = "topic int, term_rank int, term string, term_weight double"

TOPIC_COUNT = 10
ITERATIONS = 20
SEED = 42
# Spark's default learning rates suit thousands of iterations. Fewer iterations need larger steps.
LEARNING_RATES = {"learningOffset": 1.0, "learningDecay": 0.51}
# Inference iterates per post, so even small partitions justify the task overhead.
MIN_POSTS_PER_TASK = 250
MAX_POSTS_PER_TASK = 25_000


def fit_topic_models(
    features: PostFeatures,
    topic_counts: Sequence[int],
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> list[LocalLDAModel | None]:
    """Fit one model per topic count concurrently. Each iteration uses the full corpus."""
    vocabulary_size = features.vocabulary().count()
    if not vocabulary_size or not topic_counts:
        return [None for _ in topic_counts]
    params = {
        "maxIter": iterations,
        "seed": seed,
        "subsamplingRate": 1.0,
        **LEARNING_RATES,
    }
    lda = LDA(featuresCol="counts", **params)
    return fit_lda_models(
        build_training_corpus(features.read()), vocabulary_size, topic_counts, lda
    )


def build_training_corpus(posts: DataFrame) -> DataFrame:
    """Return the term counts of all posts, in partitions small enough to use the whole cluster."""
    partition_size_bounds = MIN_POSTS_PER_TASK, MAX_POSTS_PER_TASK
    return prepare_training_data(
        posts, ["post_id"], _extract_term_counts, *partition_size_bounds
    )


def fit_and_save_topic_model(
    features: PostFeatures, topic_count: int = TOPIC_COUNT
) -> LocalLDAModel | None:
    """Fit a model and save it as a new version, along with its vocabulary."""
    (model,) = fit_topic_models(features, [topic_count])
    if model is not None:
        ModelStore(features.warehouse).save(
            MODEL_NAME, {"lda": model}, {"terms": features.terms()}
        )
    return model


def load_topic_model(features: PostFeatures) -> LocalLDAModel | None:
    """Load the latest model, or return ``None`` if none exists or its vocabulary differs."""
    model_store = ModelStore(features.warehouse)
    if not model_store.versions(MODEL_NAME):
        return None
    saved_model = model_store.load(MODEL_NAME)
    return (
        saved_model.parts["lda"]
        if saved_model.details["terms"] == features.terms()
        else None
    )


def compare_models(
    features: PostFeatures, models: Sequence[LocalLDAModel | None]
) -> DataFrame:
    """Overwrite ``topic_models`` with each model's likelihood and perplexity on all posts.

    The model with the lowest perplexity is flagged ``is_best``; ties favor fewer topics.
    """
    spark = features.warehouse.spark
    vocabulary_size, token_count = (
        features.vocabulary().selectExpr("count(*)", "sum(total_count)").first()
    )
    jobs = {
        model.getK(): partial(log_likelihood, features, model)
        for model in models
        if model
    }
    bounds = dict(zip(jobs, side_by_side(spark, jobs.values()), strict=True))
    best_k = max(sorted(bounds), key=bounds.get, default=None)
    rows = [
        (k, vocabulary_size, token_count, bound, -bound / token_count, k == best_k)
        for k, bound in bounds.items()
    ]
    report = small_frame(spark, rows, REPORT_SCHEMA).coalesce(1)
    return features.warehouse.replace_table(REPORT_TABLE, report)


def log_likelihood(features: PostFeatures, model: LocalLDAModel) -> float:
    """Compute the model's lower bound on the natural log likelihood of all posts."""
    return compute_likelihood_bound(
        _with_topic_distribution(features, model),
        topics=model.topicsMatrix().toArray().T,
        share_prior=model.estimatedDocConcentration().toArray(),
        term_prior=model.getTopicConcentration(),
    )


def describe_topics(
    features: PostFeatures, model: LocalLDAModel | None, max_terms: int = 10
) -> DataFrame:
    """Return each topic's ``max_terms`` top-weighted terms and their probabilities in the topic."""
    if model is None:
        return small_frame(features.warehouse.spark, [], TERMS_SCHEMA)
    top_terms = model.describeTopics(max_terms).selectExpr(
        "topic", "termWeights", "posexplode(termIndices) AS (place, term_index)"
    )
    return top_terms.join(features.vocabulary(), "term_index").selectExpr(
        "topic", "place + 1 AS term_rank", "term", "termWeights[place] AS term_weight"
    )


def infer_topic_mixtures(
    features: PostFeatures, model: LocalLDAModel | None
) -> DataFrame:
    """Infer each post's topic mixture and dominant topic; null if it has no vocabulary terms."""
    return _with_topic_distribution(features, model).select(
        "post_id",
        *aliased_columns(
            token_count="int(aggregate(term_counts, 0D, (total, times) -> total + times))",
            topic_distribution="if(token_count > 0, shares, NULL)",
            top_topic="int(array_position(topic_distribution, array_max(topic_distribution)) - 1)",
        ),
    )


def _extract_term_counts(posts: DataFrame) -> DataFrame:
    return as_corpus(with_count_arrays(posts))


def _with_topic_distribution(
    features: PostFeatures, model: LocalLDAModel | None
) -> DataFrame:
    posts = with_count_arrays(features.read())
    if model is None:
        return posts.withColumn("shares", F.lit(None).cast("array<double>"))
    return posts.withColumn(
        "shares", infer_topic_distribution(posts.sparkSession, model)
    )
