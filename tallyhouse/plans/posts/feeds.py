"""Text processing jobs over JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.posts import topics
from tallyhouse.plans.posts.extract import read_posts
from tallyhouse.plans.posts.features import PostFeatures
from tallyhouse.sources.warehouse import Warehouse


def build_features(warehouse: Warehouse, pattern: str) -> DataFrame:
    """Save the vocabulary and text features, including authors, for files matching ``pattern``."""
    posts = read_posts(warehouse.spark, pattern)
    return PostFeatures(warehouse).build(posts, with_authors=True).read()


def learn_topics(
    warehouse: Warehouse, topic_count: int = topics.TOPIC_COUNT
) -> DataFrame:
    """Fit a topic model on the features, save it and its outputs, and report its likelihood.

    The tables ``topic_terms`` and ``post_topics`` are replaced together, so their topics match.
    """
    features = PostFeatures(warehouse)
    model = topics.fit_and_save_topic_model(features, topic_count)
    warehouse.replace_table("topic_terms", topics.describe_topics(features, model))
    warehouse.replace_table("post_topics", topics.infer_topic_mixtures(features, model))
    return topics.compare_models(features, [model])
