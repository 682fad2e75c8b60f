"""Persisted text features, shared across topic modeling experiments."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.features import FeatureStore
from tallyhouse.plans.posts.terms import build_vocabulary, with_term_counts, with_tokens
from tallyhouse.session import cached
from tallyhouse.sources.warehouse import Warehouse

FEATURE_TABLE = "post_features"
VOCABULARY_TABLE = "post_vocabulary"


class PostFeatures:
    """Manages the ``post_features`` feature table and its vocabulary table, ``post_vocabulary``."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.store = FeatureStore(warehouse)

    def build(self, posts: DataFrame, with_authors: bool = False) -> PostFeatures:
        """Build the vocabulary from ``posts`` and save it with each post's tokens and term counts.

        The table is published with text columns only, which is all the topic jobs need.
        ``with_authors`` then overwrites it with a wider schema that includes ``screen_name``.
        """
        with self._computed(posts) as features:
            description = "Tokens and vocabulary term counts of each post"
            text_features = features.drop("screen_name")
            self.store.create(
                FEATURE_TABLE, text_features, ["post_id"], description=description
            )
            if with_authors:
                self.store.overwrite(FEATURE_TABLE, features)
        return self

    def read(self) -> DataFrame:
        return self.store.read(FEATURE_TABLE)

    def vocabulary(self) -> DataFrame:
        return self.warehouse.table(VOCABULARY_TABLE)

    def terms(self) -> list[str]:
        """Return the terms in index order. The vocabulary size is capped, so collecting is safe."""
        rows = self.vocabulary().selectExpr("term_index", "term").collect()
        return [term for _, term in sorted(rows)]

    @contextmanager
    def _computed(self, posts: DataFrame) -> Iterator[DataFrame]:
        with cached(with_tokens(posts)) as tokenized:
            self.warehouse.replace_table(VOCABULARY_TABLE, build_vocabulary(tokenized))
            yield with_term_counts(tokenized, self.terms()).selectExpr(
                "post_id",
                "screen_name",
                "post_text",
                "array_join(tokens, ',') AS coltext",
                "string_features",
            )
