"""Text queries over the ``post_lines`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.posts import terms, topics
from tallyhouse.plans.posts.extract import extract_posts
from tallyhouse.plans.posts.features import PostFeatures
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, author and text of each post, deduplicated by ID."""
    lines = load_table(spark, data_dir, "post_lines")
    return extract_posts(lines, "json_line", "line_id")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 5,000 frequent terms with their counts and inverse document frequency."""
    return terms.build_vocabulary(terms.with_tokens(extract(spark, data_dir)))


def term_weights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each post's term counts and TF-IDF weights from the saved features."""
    features = _build_post_features(spark, data_dir, warehouse)
    return terms.compute_tf_idf(features.read(), features.vocabulary())


def topic_terms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a ten-topic model on the saved features and return each topic's top-weighted terms.

    The model is saved, and its likelihood and perplexity are written to ``topic_models``.
    """
    features = _build_post_features(spark, data_dir, warehouse)
    model = topics.fit_and_save_topic_model(features)
    topics.compare_models(features, [model])
    return topics.describe_topics(features, model)


def topic_mixtures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer each post's topic mixture and dominant topic using the saved model.

    If the warehouse has no model for this vocabulary, one is fitted and saved first.
    """
    features = _build_post_features(spark, data_dir, warehouse)
    model = topics.load_topic_model(features) or topics.fit_and_save_topic_model(
        features
    )
    return topics.infer_topic_mixtures(features, model)


def topic_count_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topic_counts: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Fit one model per topic count on the same features and compare likelihood and perplexity."""
    features = _build_post_features(spark, data_dir, warehouse)
    return topics.compare_models(
        features, topics.fit_topic_models(features, topic_counts)
    )


def _build_post_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> PostFeatures:
    warehouse = warehouse or Warehouse.scratch(spark, "posts")
    return PostFeatures(warehouse).build(extract(spark, data_dir))
