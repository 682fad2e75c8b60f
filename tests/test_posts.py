"""Tests for JSON Lines post extraction, term features and topic models. All text is synthetic."""

import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F

from tallyhouse.models.fitting import prepare_training_data
from tallyhouse.plans.posts import expected_sql, feeds, queries, terms, topics
from tallyhouse.plans.posts.features import FEATURE_TABLE, PostFeatures
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    count_spark_jobs,
    write_text_batch,
    fetch_sql_rows,
)

POST_SCHEMA = "post_id bigint, screen_name string, post_text string"


@pytest.fixture
def posts(frame):
    return lambda *texts: frame(
        [(post_id, "a", text) for post_id, text in enumerate(texts)], POST_SCHEMA
    )


@pytest.fixture(scope="module")
def odd_tables(frame, write_tables) -> str:
    """Write 5,000 posts on ten topics, plus a blank line, a truncated line and an edited post."""
    rng = random.Random(17)
    lines = []
    for post_id in range(5000):
        topic = rng.choice("ABCDEFGHIÜ")
        words = [f"{topic}{rng.randrange(12)}" for _ in range(rng.randrange(7))]
        text = (
            rng.choice([" ", "\t", " The  "]).join(words)
            if rng.random() < 0.98
            else None
        )
        lines.append(json.dumps({"id": post_id, "full_text": text}))
    lines += ["", lines[0][:-3], json.dumps({"id": 1, "full_text": "edited"})]
    return write_tables(
        post_lines=frame(enumerate(lines), "line_id bigint, json_line string")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.extract, expected_sql.POSTS),
        (queries.vocabulary, expected_sql.VOCABULARY),
        (queries.term_weights, expected_sql.TERM_WEIGHTS),
    ],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_tokenizer_splits_only_on_ascii_whitespace(posts):
    long_text = "word " * 5000 + "last"
    texts = [
        "The  ÄPFEL,\tdon't\r\nfall\xa0far the.",
        None,
        "",
        "it's\x0bthe",
        long_text,
    ]
    tokens = column(terms.with_tokens(posts(*texts)), "tokens", order="post_id")
    assert tokens == [["äpfel,", "fall\xa0far", "the."], [], [], [], long_text.split()]


def test_vocabulary_ranks_by_count_then_code_point(posts):
    tokenized_df = terms.with_tokens(
        posts("é z b b", "z é b", "lone lone lone lone", None)
    )
    assert_rows(
        terms.build_vocabulary(tokenized_df, size=2, min_posts=2),
        [("b", 0, 3, 2, math.log(5 / 3)), ("z", 1, 2, 2, math.log(5 / 3))],
    )


def test_count_vectors_round_trip_through_strings(posts):
    tokenized_df = terms.with_tokens(posts("tea milk tea other", "other", None))
    counts_df = terms.with_term_counts(tokenized_df, ["milk", "sugar", "tea"])
    expected = ["(3,[0,2],[1.0,2.0])", "(3,[],[])", "(3,[],[])"]
    assert column(counts_df, "string_features", order="post_id") == expected
    vectors_df = terms.with_count_vectors(counts_df)
    assert [
        str(vector) for vector in column(vectors_df, "counts", order="post_id")
    ] == expected
    assert column(vectors_df, "term_indexes", order="post_id") == [[0, 2], [], []]


def test_deduplicates_posts_across_files_keeping_first(warehouse, tmp_path):
    large_id = 700000000000001234
    repost = {"id": 2, "retweeted_status": {"id": 3, "full_text": "inner", "user": {}}}
    original_post = {
        "id": large_id,
        "full_text": "Café and\nTea",
        "user": {"screen_name": "ann"},
    }
    write_text_batch(
        tmp_path,
        ["", '{"id": 9, "full_te', '{"limit": 1}', json.dumps(original_post)],
        "txt",
    )
    duplicate_line = json.dumps({"id": large_id, "full_text": "edited"})
    write_text_batch(
        tmp_path,
        [duplicate_line, json.dumps(repost), '{"id": "4"}', '{"id": 5.5}'],
        "txt",
    )
    write_text_batch(
        tmp_path, ['{"user": [{"screen_name": "x"}], "id": 6, "full_text": ""}'], "txt"
    )
    feeds.build_features(warehouse, f"{tmp_path}/*.txt")
    assert_rows(
        warehouse.table("post_features"),
        [
            (large_id, "ann", "Café and\nTea", "café,tea", "(0,[],[])"),
            (2, None, None, "", "(0,[],[])"),
            (6, None, "", "", "(0,[],[])"),
        ],
    )


def test_empty_vocabulary_produces_no_topics(warehouse, posts):
    PostFeatures(warehouse).build(posts("too few posts"))
    assert_rows(feeds.learn_topics(warehouse), [])
    assert_rows(warehouse.table("topic_terms"), [])
    assert_rows(warehouse.table("post_topics"), [(0, 0, None, None)])


@pytest.mark.models
def test_recovers_two_disjoint_topics(warehouse, posts):
    PostFeatures(warehouse).build(
        posts(*["tea milk tea", "ball goal goal"] * 20, "the")
    )
    assert feeds.learn_topics(warehouse, topic_count=2).first()[:3] == (2, 4, 120)
    top_terms = dict(
        warehouse.table("topic_terms").where("term_rank = 1")["topic", "term"].collect()
    )
    top_topics = column(warehouse.table("post_topics"), "top_topic", order="post_id")
    assert [top_terms.get(topic) for topic in top_topics] == ["tea", "goal"] * 20 + [
        None
    ]


def test_training_partitions_scale_with_corpus_size(spark):
    features_df = spark.range(300_000).selectExpr(
        "id AS post_id", "'(2,[1],[1.0])' AS string_features"
    )
    corpus_df = topics.build_training_corpus(features_df)
    assert (corpus_df.count(), corpus_df.rdd.getNumPartitions()) == (300_000, 12)


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def fitted(request, spark):
    """Return the saved features, a ten-topic model fitted on them, and post IDs by term."""
    posts_df = queries.extract(spark, request.getfixturevalue(request.param))
    features = PostFeatures(Warehouse.scratch(spark, "test")).build(posts_df)
    post_ids_by_term = defaultdict(set)
    tf_idf_df = terms.compute_tf_idf(features.read(), features.vocabulary())
    for post_id, term in tf_idf_df.select("post_id", "term").collect():
        post_ids_by_term[term].add(post_id)
    return features, topics.fit_topic_models(features, [10])[0], post_ids_by_term


@pytest.mark.models
class TestTopics:
    def test_subsampling_is_disabled(self, fitted):
        assert fitted[1].getSubsamplingRate() == 1

    def test_jointly_fitted_models_match_individual_spark_lda_fits(self, fitted):
        features, _, _ = fitted
        vectors_df = terms.with_count_vectors(features.read()).select(
            "post_id", "counts"
        )
        corpus_df = prepare_training_data(
            vectors_df, ["post_id"], lambda df: df, topics.MIN_POSTS_PER_TASK
        )
        lda_params = {
            "seed": topics.SEED,
            "subsamplingRate": 1.0,
            **topics.LEARNING_RATES,
        }
        for model in topics.fit_topic_models(features, [3, 7], iterations=4):
            expected_model = LDA(
                featuresCol="counts", k=model.getK(), maxIter=4, **lda_params
            ).fit(corpus_df)
            for method_name in ("topicsMatrix", "estimatedDocConcentration"):
                arrays = (
                    getattr(lda_model, method_name)().toArray()
                    for lda_model in (model, expected_model)
                )
                np.testing.assert_allclose(*arrays, rtol=1e-6)

    def test_each_iteration_runs_one_spark_job_for_all_models(self, spark, fitted):
        def count_fit_jobs(iterations):
            return count_spark_jobs(
                spark, lambda: topics.fit_topic_models(fitted[0], [2, 3], iterations)
            )

        assert count_fit_jobs(3) - count_fit_jobs(1) == 2

    def test_topic_terms_co_occur_more_than_chance(self, fitted):
        features, model, post_ids_by_term = fitted
        rows = sorted(topics.describe_topics(features, model).collect())
        assert [row[:2] for row in rows] == [
            (t, rank + 1) for t in range(10) for rank in range(10)
        ]
        assert len({row.term for row in rows}) >= 30
        pairs = [(a, b) for a, b in combinations(rows, 2) if a.topic == b.topic]
        assert all(1 > a.term_weight >= b.term_weight > 0 for a, b in pairs)
        co_occurrences = sum(
            len(post_ids_by_term[a.term] & post_ids_by_term[b.term]) for a, b in pairs
        )
        doc_freq_product_sum = sum(
            len(post_ids_by_term[a.term]) * len(post_ids_by_term[b.term])
            for a, b in pairs
        )
        assert co_occurrences >= 1.3 * doc_freq_product_sum / features.read().count()

    def test_single_post_log_likelihood_matches_spark(self, fitted, warehouse):
        features, model, _ = fitted
        single_post_features = PostFeatures(warehouse)
        longest_post_df = features.read().orderBy(F.length("coltext").desc()).limit(1)
        single_post_features.store.create(FEATURE_TABLE, longest_post_df, ["post_id"])
        expected = model.logLikelihood(
            terms.with_count_vectors(single_post_features.read())
        )
        assert topics.log_likelihood(single_post_features, model) == pytest.approx(
            expected, rel=1e-7
        )

    def test_corpus_log_likelihood_matches_spark(self, fitted):
        features, model, _ = fitted
        expected = model.logLikelihood(terms.with_count_vectors(features.read()))
        # Spark seeds each post by position, so its bound varies with row order by about this tolerance.
        assert topics.log_likelihood(features, model) == pytest.approx(
            expected, rel=2e-4
        )

    def test_topic_mixtures_match_spark_without_per_post_transform(
        self, fitted, monkeypatch
    ):
        features, model, _ = fitted
        transformed_df = model.transform(terms.with_count_vectors(features.read()))
        expected = [
            mixture.toArray()
            for mixture in column(transformed_df, "topicDistribution", "post_id")
        ]
        monkeypatch.setattr(type(model), "transform", None)
        actual = column(
            topics.infer_topic_mixtures(features, model),
            "topic_distribution",
            "post_id",
        )
        np.testing.assert_allclose(
            [mixture or [0] * 10 for mixture in actual], expected, atol=1e-7
        )

    def test_posts_with_same_top_topic_share_more_terms(self, fitted):
        features, model, post_ids_by_term = fitted
        top_topic_by_post = {}
        for post_id, token_count, mixture, top_topic in topics.infer_topic_mixtures(
            features, model
        ).collect():
            if token_count == 0:
                assert (mixture, top_topic) == (None, None)
            else:
                assert math.isclose(sum(mixture), 1) and top_topic == mixture.index(
                    max(mixture)
                )
                top_topic_by_post[post_id] = top_topic

        def count_pairs(post_ids, same_topic):
            group_sizes = Counter(
                top_topic_by_post[post] if same_topic else None for post in post_ids
            )
            return sum(math.comb(size, 2) for size in group_sizes.values())

        within_topic_overlap, overall_overlap = (
            sum(count_pairs(ids, same_topic) for ids in post_ids_by_term.values())
            / count_pairs(top_topic_by_post, same_topic)
            for same_topic in (True, False)
        )
        assert within_topic_overlap >= 1.5 * overall_overlap


@pytest.mark.models
def test_topic_count_search_marks_lowest_perplexity_as_best(spark, tables):
    rows = sorted(queries.topic_count_search(spark, tables).collect())
    vocab_stats_sql = (
        f"SELECT count(*), sum(total_count) FROM ({expected_sql.VOCABULARY})"
    )
    assert [row[:3] for row in rows] == [
        (k, *fetch_sql_rows(tables, vocab_stats_sql)[0]) for k in (5, 10, 20)
    ]
    assert all(
        row.log_perplexity == -row.log_likelihood / row.token_count > 0 for row in rows
    )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda r: r.log_perplexity)
    ]
