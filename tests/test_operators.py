"""Tests for the shared DataFrame operators, checked against plain Python reference results."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from tallyhouse.operators import metrics, ranking
from tallyhouse.operators.documents import with_json_object
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.series import with_daily_state, with_following_sum
from tallyhouse.operators.splits import explode_copies, with_split
from tallyhouse.session import session_settings
from tests.support import assert_rows, column


def test_top_k_per_key_keeps_null_keys_and_ranks_null_values_last(frame):
    df = frame(
        [("a", 1), ("a", None), ("a", 3), ("a", 2), (None, None)],
        "key string, value int",
    )
    top_df = ranking.top_k_per_key(df, ["key"], ["value DESC"], 2, "place")
    assert_rows(top_df, [("a", 3, 1), ("a", 2, 2), (None, None, 1)])


def test_top_k_overall(spark):
    top_df = ranking.top_k_overall(spark.range(100), ["id % 10 DESC", "id"], 3, "place")
    assert_rows(top_df, [(1, 9), (2, 19), (3, 29)])


def test_group_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 10, 'few', 'many') AS kind", "-id * 7 AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = ranking.with_group_index(df, "kind", "value", "position")
    expected = [
        ("few", -n * 7, 9 - n) if n < 10 else ("many", -n * 7, 2999 - n)
        for n in range(3000)
    ]
    assert_rows(indexed_df, expected)


@pytest.mark.parametrize(
    ("taken", "states"), [("before", [0, 1, 12]), ("after", [1, 12, 123])]
)
def test_daily_state_is_computed_in_date_order(frame, taken, states):
    daily_df = frame([(1, 9, 3), (1, 2, 1), (1, 5, 2)], "key int, day int, units int")
    update_expr = "{state} * 10 + item.units"
    state_df = with_daily_state(
        daily_df, ["key"], "day", "state", "0", update_expr, taken
    )
    assert column(state_df, "state", order="day") == states


@pytest.mark.parametrize("block", [3, 4096])
def test_following_sum_is_independent_of_block_size(frame, block):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, None, 0, 4, 30]))
        for key in range(6)
        for position in rng.sample(range(-10, 40), rng.randint(1, 20))
    ]

    def sum_following(key, position):
        values = [v for k, n, v in rows if k == key and n > position and v is not None]
        return sum(values) if values else None

    result_df = with_following_sum(
        frame(rows, "k int, n int, v int"), "k", "n", "v", "later", block
    )
    assert_rows(result_df, [(*row, sum_following(*row[:2])) for row in rows])


def test_splits_match_fractions_and_are_deterministic_per_row(spark):
    fractions = {"train": 0.6, "valid": 0.3, "test": 0.1}
    split_by_id = dict(
        with_split(spark.range(10_000), ["id"], fractions, seed=1).collect()
    )
    for name, size in Counter(split_by_id.values()).items():
        assert size == pytest.approx(fractions[name] * 10_000, abs=150)
    subset_df = spark.range(0, 10_000, 7).repartition(3)
    assert (
        dict(with_split(subset_df, ["id"], fractions, seed=1).collect()).items()
        <= split_by_id.items()
    )
    assert (
        not dict(with_split(subset_df, ["id"], fractions, seed=2).collect()).items()
        <= split_by_id.items()
    )


@pytest.mark.parametrize("shares", [{"a": 0.5, "b": 0.4}, {"a": 1.5, "b": -0.5}])
def test_rejects_invalid_split_fractions(spark, shares):
    with pytest.raises(ValueError, match="Shares"):
        with_split(spark.range(1), ["id"], shares, seed=1)


def test_copies_are_numbered_across_chunks(frame):
    counts = [("none", 0), ("one", 1), ("full", 4), ("many", 11)]
    exploded_df = explode_copies(
        frame(counts, "key string, copies bigint"), "copies", "nth", chunk=4
    )
    assert_rows(exploded_df, [(key, n, i + 1) for key, n in counts for i in range(n)])


def test_json_parsing_requires_single_complete_object(frame):
    # Synthetic documents that are malformed or are not a single JSON object.
    invalid_docs = [
        None,
        "",
        "{",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "[]",
        '[{"a": 1}]',
    ]
    invalid_docs += [
        "null",
        "7",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}]',
        '{"a": 1},{}]',
    ]
    valid_docs = {
        "{}": (None,),
        ' {"a": 1, "b": {"a": 2}} ': (1,),
        '{"a": "1"}': (None,),
    }
    raw_df = frame([(text,) for text in (*invalid_docs, *valid_docs)], "text string")
    parsed = dict(with_json_object(raw_df, "text", "a: bigint", "document").collect())
    assert parsed == {**dict.fromkeys(invalid_docs), **valid_docs}


def test_classification_report_returns_zero_on_zero_division(frame):
    df = frame(
        [(0, 0, 0), (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)],
        "y int, a int, never int",
    )
    assert_rows(
        metrics.classification_report(df, "y", ["a", "never"]),
        [
            ("a", 2, 1, 1, 1, 0.6, 7 / 12, 7 / 12, 7 / 12),
            ("never", 3, 0, 2, 0, 0.6, 0.3, 0.5, 0.375),
        ],
    )
    assert_rows(
        metrics.classification_report(df.limit(0), "y", ["a"]), [("a", *[0] * 8)]
    )


def test_binary_metrics_match_python_reference(frame):
    rng = random.Random(2)
    probabilities = [rng.randrange(33) / 32 for _ in range(300)]
    rows = [(int(rng.random() < p), int(p > 0.5), p) for p in probabilities]
    scored_df = frame(rows, "y int, said int, p double")
    scores = metrics.compute_binary_metrics(scored_df, "y", "said", "p").first()

    negatives, positives = ([p for y, _, p in rows if y == label] for label in (0, 1))
    pair_scores = [(a > b) + (a == b) / 2 for a, b in product(positives, negatives)]
    true_positives = sum(y and pred for y, pred, _ in rows)
    predicted_positives = sum(pred for _, pred, _ in rows)
    assert scores.asDict() == pytest.approx(
        {
            "precision": true_positives / predicted_positives,
            "recall": true_positives / len(positives),
            "f1": 2 * true_positives / (predicted_positives + len(positives)),
            "accuracy": sum(y == pred for y, pred, _ in rows) / len(rows),
            "roc_auc": sum(pair_scores) / len(pair_scores),
        }
    )


def test_log_loss_stays_finite(frame):
    df = frame([(1, 0.5), (0, 0.75), (1, 0.0)], "y int, p double")
    expected = (
        -(math.log(0.5) + math.log(0.25) + math.log(metrics.PROBABILITY_EPSILON)) / 3
    )
    assert_rows(df.selectExpr(metrics.log_loss("y", "p")), [(expected,)])


def test_average_precision(frame):
    recommendations = [(1, 30, 1), (1, 20, 2), (1, 10, 3), (1, 40, 4), (3, 10, 1)]
    ranked_df = frame(recommendations, "user int, item int, place int")
    relevant_df = frame(
        [(1, 10), (1, 30), (1, 40), (1, 50), (2, 10)], "user int, item int"
    )
    assert_rows(
        metrics.compute_average_precision_at_k(
            ranked_df, relevant_df, ["user"], "item", "place", k=3
        ),
        [(1, (1 + 2 / 3) / 3, 1 / 3), (2, 0, 0)],
    )


def test_roc_auc_distinguishes_nearly_equal_probabilities(frame):
    df = frame(
        [(0, 0.5), (1, 0.5 + 1e-12), (0, 0.5 + 2e-12), (1, 0.5 + 3e-12)],
        "y int, p double",
    )
    assert metrics.compute_binary_metrics(df, "y", "y", "p").first().roc_auc == 0.75


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS detail")
    static_plan_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, static_plan_config):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], spread_by="id", rows_per_salt=100
        )
        actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:3] for row in actual) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert max(Counter(row.task for row in actual).values()) < 0.1 * len(actual)
