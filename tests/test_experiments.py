"""Tests for match splits in backtests, cross-validation and the complete-rows model."""

import math
import weakref

import pytest
from matchcast.models.settings import BoostingConfig
from matchcast.queries import features_sql, models
from tests.support import (
    accuracy,
    compute_min_accuracy,
    assert_rows_equal,
    select_columns,
    collect_dicts,
    run_duckdb_query,
)

SMALL_BOOSTING = BoostingConfig(max_rounds=2, depth=4)


def get_train_test_rows(data, features, split):
    rows = run_duckdb_query(data, features_sql.model_dataset_sql(features, split))
    return [
        [row for row in rows if row["split"] == split_name]
        for split_name in ("train", "test")
    ]


def n_matches(rows):
    return len({row["match_id"] for row in rows})


def test_complete_rows_model_scores_all_complete_rows(spark, sample):
    scored = collect_dicts(
        models.complete_rows_model(spark, sample.folder, SMALL_BOOSTING)
    )
    expected = run_duckdb_query(sample, features_sql.COMPLETE_ROWS_DATASET)
    assert_rows_equal(select_columns(scored, *expected[0]), expected)
    assert all(
        0 <= row["prob"] <= 1 and 1 <= row["rounds"] <= row["max_rounds"]
        for row in scored
    )
    held_out = [row for row in scored if row["split"] == "test"]
    assert accuracy(held_out) >= compute_min_accuracy(held_out)
