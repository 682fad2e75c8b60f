"""Tests for the SQL expression builders."""

import statistics
from datetime import date, datetime, timedelta, timezone
from itertools import accumulate

import pytest

from tallyhouse.functions import arrays, time
from tallyhouse.functions.hashing import hash_bucket, uniform_draw
from tallyhouse.functions.sketches import minhash_signature, minhash_similarity
from tallyhouse.functions.sql import (
    identifier,
    is_finite,
    literal,
    aliased_columns,
    round_half_up,
)
from tallyhouse.functions.voting import VotingRule
from tests.support import assert_rows


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    values = [
        None,
        True,
        -7,
        2**62,
        0.1,
        float("inf"),
        "it's \\ a `b`\n",
        date(2021, 2, 3),
    ]
    values += [datetime(2021, 3, 14, 2, 30, 0, 5), timedelta(hours=30, microseconds=1)]
    assert evaluate(*map(literal, values)) == values


def test_literal_converts_timezone_aware_datetime_to_utc(evaluate):
    noon = datetime(2021, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(literal(noon)) == [datetime(2021, 1, 1, 10)]


def test_literal_rejects_unsupported_type():
    with pytest.raises(TypeError):
        literal([1])


def test_identifier_escapes_special_characters(spark):
    name = "odd `name`.x"
    assert spark.range(1).select(*aliased_columns(**{name: "7"})).selectExpr(
        identifier(name)
    ).first() == (7,)


def test_halves_round_away_from_zero(evaluate):
    cases = {
        0.5: 1,
        1.5: 2,
        2.5: 3,
        -0.5: -1,
        -2.5: -3,
        -0.2: 0,
        0.49999999999999994: 0,
        7.6: 8,
    }
    assert evaluate(*(round_half_up(literal(x)) for x in cases)) == list(cases.values())


def test_is_finite_is_false_for_null_nan_and_infinity(evaluate):
    values = [0.0, -1e300, None, float("nan"), float("inf"), float("-inf")]
    assert (
        evaluate(*(is_finite(literal(x)) for x in values)) == [True] * 2 + [False] * 4
    )


def test_iso_timestamps_are_parsed_as_utc(evaluate):
    cases = {
        "2021-01-07T14:52:06.000Z": datetime(2021, 1, 7, 14, 52, 6),
        "2021-01-07 14:52:06.000123": datetime(2021, 1, 7, 14, 52, 6, 123),
        "2021-01-07T14:52Z": datetime(2021, 1, 7, 14, 52),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-01-01 00:05:00.000+01:00": datetime(2020, 12, 31, 23, 5),
        "2021-01-07T14:52-0530": datetime(2021, 1, 7, 20, 22),
        "20210107T145206Z": datetime(2021, 1, 7, 14, 52, 6),
        "20210107T1452": datetime(2021, 1, 7, 14, 52),
        "20210107T145206,25+01": datetime(2021, 1, 7, 13, 52, 6, 250_000),
        "2021-01-07T14:52:06,5Z": datetime(2021, 1, 7, 14, 52, 6, 500_000),
        "20210230T100000Z": None,
        "2021-02-30T10:00:00Z": None,
        "2021-01-07T25:00:00Z": None,
        "2021-01-07T14:52:06Z ": None,
        "07/01/2021 14:52": None,
        "yesterday": None,
        "2021": None,
        "": None,
    }
    assert evaluate(*(time.parse_iso_time(literal(text)) for text in cases)) == list(
        cases.values()
    )


def test_ceil_and_floor_epoch_at_interval_boundaries(evaluate):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        literal(epoch + timedelta(microseconds=n)) for n in (-1, 0, 1, 900_000_000)
    ]
    assert evaluate(*(time.ceil_epoch(ts, 900) for ts in timestamps)) == [
        0,
        0,
        900,
        900,
    ]
    assert evaluate(*(time.floor_epoch(ts, 900) for ts in timestamps)) == [
        -900,
        0,
        0,
        900,
    ]


def test_is_weekend_respects_daylight_saving_time(evaluate):
    saturdays = [datetime(2016, 3, 12, 4, 30), datetime(2016, 3, 19, 4, 30)]
    flags = (time.is_weekend(literal(ts), "America/New_York") for ts in saturdays)
    assert evaluate(*flags) == [False, True]


@pytest.mark.parametrize(
    ("text", "held"),
    [
        ("2016-01-02..2016-01-03", [False, True, False]),
        ("2016-01-02..", [False, True, True]),
        ("..2016-01-03", [True, True, False]),
        ("..", [True, True, True]),
    ],
)
def test_time_range_includes_start_and_excludes_end(evaluate, text, held):
    timestamps = [*(literal(datetime(2016, 1, day)) for day in (1, 2, 3)), "NULL"]
    assert evaluate(*map(time.TimeRange.parse(text).holds, timestamps)) == [
        *held,
        False,
    ]


def test_row_statistics_ignore_nulls_and_preserve_precision(frame):
    close_values = (1e9 + 1, 1e9 + 2, 1e9 + 6)
    df = frame(
        [close_values, (None, 5.0, None), (None, None, None)],
        "a double, b double, c double",
    )
    stats = (arrays.row_min, arrays.row_max, arrays.row_mean, arrays.row_stdev)
    assert_rows(
        df.selectExpr(*(stat(["a", "b", "c"]) for stat in stats)),
        [
            (1e9 + 1, 1e9 + 6, 1e9 + 3, statistics.stdev(close_values)),
            (5, 5, 5, None),
            (None,) * 4,
        ],
    )


def test_scan_returns_all_states_for_any_array_length(frame):
    input_arrays = [list(range(size)) for size in (0, 1, 31, 32, 33, 64, 65, 2000)]
    scan_expr = arrays.scan("items", "7L", "({state} * 3 + item) % 1009")
    actual = (
        frame([(items,) for items in input_arrays], "items array<int>")
        .selectExpr(scan_expr)
        .collect()
    )
    for items, (states,) in zip(input_arrays, actual, strict=True):
        assert states == list(
            accumulate(items, lambda acc, x: (acc * 3 + x) % 1009, initial=7)
        )


def test_hash_buckets_are_balanced_for_patterned_ids(spark):
    counts_df = (
        spark.range(20_000)
        .groupBy(*aliased_columns(bucket=hash_bucket(100, "id * 100")))
        .count()
    )
    counts = dict(counts_df.collect())
    assert sorted(counts) == list(range(100))
    assert 140 < min(counts.values()) <= max(counts.values()) < 260


def test_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draw_cols = aliased_columns(a=uniform_draw(1, "id"), b=uniform_draw(2, "id"))
    draws_df = spark.range(20_000).select("id", *draw_cols)
    stats = draws_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)", "corr(a, id)"
    ).first()
    assert list(stats) == pytest.approx([0, 1, 0.5, 0, 0], abs=0.025)


def test_minhash_signatures_estimate_jaccard_index(spark):
    set_filters = {
        "a": "id < 600",
        "same": "id < 600",
        "half": "id < 300",
        "apart": "id >= 600",
    }
    signatures_df = spark.range(900).select(
        *aliased_columns(
            **{
                name: minhash_signature(f"if({condition}, id, NULL)")
                for name, condition in set_filters.items()
            }
        )
    )
    similarities_df = signatures_df.selectExpr(
        *(minhash_similarity("a", name) for name in set_filters)
    )
    _, identical, half_overlap, disjoint = similarities_df.first()
    assert (identical, disjoint) == (1, 0)
    assert half_overlap == pytest.approx(0.5, abs=0.2)


def test_majority_vote_treats_ties_and_nulls_as_negative(frame):
    votes_df = frame(
        [(1, 1, 1, 0), (1, 1, 0, 0), (1, 1, None, 0)], "a int, b int, c int, d int"
    )
    rule = VotingRule.majority(votes_df.columns)
    assert votes_df.selectExpr(rule.votes, rule.outcome).collect() == [
        (3, 1),
        (2, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("needed", [0, 3])
def test_voting_rule_rejects_out_of_range_threshold(needed):
    with pytest.raises(ValueError, match="votes"):
        VotingRule(("a", "b"), needed)
