"""Tests for permutation feature importance, the accuracy lost when a feature is shuffled."""

import math
from collections import Counter

import pytest
from matchcast.models.settings import BoostingConfig
from matchcast.plans.model_data import FEATURES
from matchcast.queries import features_sql, models
from tests.support import (
    accuracy,
    compute_min_accuracy,
    collect_dicts,
    settings,
    run_duckdb_query,
)


def test_feature_importance_permutes_across_all_test_rows(spark, sample):
    report = collect_dicts(
        models.feature_importance(spark, sample.folder, BoostingConfig(20))
    )
    rows = run_duckdb_query(
        sample, f"FROM ({features_sql.MODEL_DATASET}) WHERE split = 'test'"
    )
    assert sorted(entry["feature"] for entry in report) == sorted(FEATURES)
    assert [entry["place"] for entry in report] == list(range(1, 21))
    assert report[0]["importance"] > 0.01 and report[0][
        "base_accuracy"
    ] >= compute_min_accuracy(rows)
    for entry in report:
        values = (row[entry["feature"]] for row in rows)
        counts = Counter(
            round(v, 9) if isinstance(v, float) else v for v in values
        ).values()
        expected_changes = len(rows) - sum(count**2 for count in counts) / len(rows)
        assert entry["n_changed"] == pytest.approx(
            expected_changes, abs=3 * math.sqrt(len(rows))
        )
        assert entry["n_lost"] + entry["n_gained"] <= entry["n_changed"]
