"""Tests for column expressions against manually computed values."""

import datetime
import hashlib

import pytest

from matchcast.functions.encodings import (
    to_category_string,
    encode_position,
    encode_rank,
)
from matchcast.functions.splits import assign_match_split
from matchcast.functions.times import epoch_week, utc_date
from matchcast.game import DIVISIONS
from matchcast.schemas import LONG, STRING, record
from matchcast.sources.literals import create_local_df


def evaluate(spark, expression, rows, **column_types):
    df = create_local_df(spark, rows, record(**column_types))
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("divisions", "scores"),
    [(DIVISIONS, [0, 12, 15, 36]), (DIVISIONS[::-1], [3, 15, 12, 39])],
)
def test_encode_rank(spark, divisions, scores):
    valid_ranks = [("IRON", "I"), ("GOLD", "I"), ("GOLD", "IV"), ("CHALLENGER", "I")]
    invalid_ranks = [("gold", "I"), ("GOLD", None), ("", "I"), ("IRON,BRONZE", "I")]
    score_col = encode_rank(divisions=divisions)
    assert (
        evaluate(
            spark, score_col, valid_ranks + invalid_ranks, tier=STRING, division=STRING
        )
        == scores + [None] * 4
    )


def test_encodes_roles_as_integers_and_category_strings(spark):
    roles = [("TOP",), ("UTILITY",), ("",), (None,)]
    assert evaluate(spark, encode_position("role"), roles, role=STRING) == [
        0,
        4,
        None,
        None,
    ]
    categories = evaluate(spark, to_category_string("role"), roles, role=STRING)
    assert categories == ["TOP", "UTILITY", "", "None"]


def test_days_and_weeks_round_down_in_utc(spark):
    timestamps = [(-1,), (0,), (86_399,), (604_800,)]
    expected_dates = [
        datetime.date(1970, 1, 1) + datetime.timedelta(days) for days in (-1, 0, 0, 7)
    ]
    assert evaluate(spark, utc_date("ts"), timestamps, ts=LONG) == expected_dates
    assert evaluate(spark, epoch_week("ts"), timestamps, ts=LONG) == [-1, 0, 0, 1]


def test_match_split_is_reproducible_without_spark(spark):
    match_ids = [f"é{i}" for i in range(400)]
    buckets = [
        int(hashlib.md5(f"42:{match_id}".encode()).hexdigest()[:8], 16) % 10_000
        for match_id in match_ids
    ]
    splits = evaluate(spark, assign_match_split(), zip(match_ids), match_id=STRING)
    assert splits == ["test" if bucket < 1500 else "train" for bucket in buckets]
