"""Tokenization, vocabulary building, and term counts serialized for the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import exprs, literal, aliased_columns
from tallyhouse.operators.ranking import top_k_overall

VOCABULARY_SIZE = 5000
MIN_DOC_FREQUENCY = 10

# Tokens are never empty, so the empty string is a safe sentinel for counting all posts.
ALL_POSTS_SENTINEL = "''"
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"

# Captures the size, term indexes and counts of a sparse vector string like (5000,[3,17],[1.0,2.0]).
SPARSE_VECTOR_PATTERN = r"^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$"


def with_tokens(posts: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Add ``tokens``: the lowercased text split on ASCII whitespace, with stop words removed.

    Punctuation is not stripped. ``stop_words`` defaults to Spark's English list.
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    excluded = ", ".join(map(literal, ["", *stop_words]))
    words = f"split(lower(coalesce(post_text, '')), {literal(ASCII_WHITESPACE)})"
    return posts.selectExpr(
        "*", f"filter({words}, word -> word NOT IN ({excluded})) AS tokens"
    )


def build_vocabulary(
    tokenized: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_posts: int = MIN_DOC_FREQUENCY,
) -> DataFrame:
    """Return the ``size`` most frequent terms found in at least ``min_posts`` posts, with IDF.

    Ties are broken by code point order, so indexes are deterministic. A single aggregation computes
    term frequency, document frequency and the total post count. Sorting each post's tokens
    identifies the first occurrence of each term, which avoids a distinct count.
    """
    order_by = [f"term = {ALL_POSTS_SENTINEL} DESC", "total_count DESC", "term"]
    flagged_terms = (
        "transform(terms, (term, i) -> struct(term, NOT term <=> get(terms, i - 1)))"
    )
    counts = (
        tokenized.selectExpr(
            f"sort_array(array_append(tokens, {ALL_POSTS_SENTINEL})) AS terms"
        )
        .selectExpr(f"inline({flagged_terms}) AS (term, is_first)")
        .groupBy("term")
        .agg(*aliased_columns(total_count="count(*)", doc_count="count_if(is_first)"))
        .where(f"doc_count >= {min_posts}")
    )
    # The sentinel row ranks first, supplies the total post count for the IDF, and is then dropped.
    ranked_terms = top_k_overall(counts, order_by, size + 1, "place").selectExpr(
        "term",
        "place - 2 AS term_index",
        "total_count",
        "doc_count",
        "ln((max(doc_count) OVER () + 1) / (doc_count + 1)) AS idf",
    )
    return ranked_terms.where("term_index >= 0")


def with_term_counts(tokenized: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``string_features``: each post's counts of ``terms``, like ``(5000,[3,17],[1.0,2.0])``.

    The vocabulary is bounded in size and broadcast, so the posts are not shuffled.
    """
    if not terms:
        return tokenized.selectExpr("*", "'(0,[],[])' AS string_features")
    vectorizer = CountVectorizerModel.from_vocabulary(list(terms), "tokens", "_counts")
    vectorized = vectorizer.transform(tokenized).withMetadata("_counts", {})
    return vectorized.selectExpr(
        "* EXCEPT (_counts)", "string(_counts) AS string_features"
    )


def with_count_arrays(features: DataFrame) -> DataFrame:
    """Parse ``string_features`` into the array columns ``term_indexes`` and ``term_counts``."""

    def extract_array(group: int, element_type: str) -> str:
        text = f"regexp_extract(string_features, {literal(SPARSE_VECTOR_PATTERN)}, {group})"
        return f"cast(array_remove(split({text}, ','), '') AS array<{element_type}>)"

    return features.withColumns(
        exprs(
            term_indexes=extract_array(2, "int"), term_counts=extract_array(3, "double")
        )
    )


def with_count_vectors(features: DataFrame) -> DataFrame:
    """Parse ``string_features`` into index and count arrays plus the sparse vector ``counts``."""
    template = literal('{"counts":{"type":0,"size":$1,"indices":[$2],"values":[$3]}}')
    as_json = F.expr(
        f"regexp_replace(string_features, {literal(SPARSE_VECTOR_PATTERN)}, {template})"
    )
    vector = F.from_json(as_json, StructType().add("counts", VectorUDT()))["counts"]
    return with_count_arrays(features).withColumn("counts", vector)


def compute_tf_idf(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per post and vocabulary term it contains, with the term count and TF-IDF."""
    pairs = "inline(arrays_zip(term_indexes, term_counts)) AS (term_index, times)"
    weights = aliased_columns(term_count="int(times)", tf_idf="times * idf")
    return (
        with_count_arrays(features)
        .selectExpr("post_id", pairs)
        .join(vocabulary, "term_index")
        .select("post_id", "term", "term_index", *weights)
    )
