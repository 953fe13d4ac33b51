"""Tests that approximate and randomly sampled query results stay within their documented bounds."""

import math
from collections import Counter

import pytest

from matchcast.plans import model_data
from matchcast.queries import (
    crawl,
    crawl_sql,
    features,
    features_sql,
    reports,
    reports_sql,
)
from tests.support import (
    assert_rows_equal,
    select_columns,
    collect_dicts,
    run_duckdb_query,
)


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_coverage_is_within_tolerance(spark, data):
    estimates = collect_dicts(crawl.approx_crawl_coverage(spark, data.folder))
    exact = run_duckdb_query(data, crawl_sql.EXACT_CRAWL_COVERAGE)
    exact_columns = ("region", "fetch_day", "last_fetched_ts")
    assert_rows_equal(
        select_columns(estimates, *exact_columns), select_columns(exact, *exact_columns)
    )
    exact_by_key = {(row["region"], row["fetch_day"]): row for row in exact}
    for row in estimates:
        expected = exact_by_key[row["region"], row["fetch_day"]]
        for name in ("n_matches", "n_players", "total_players"):
            assert row[name] == pytest.approx(expected[name], rel=0.02, abs=1)


def test_approx_gap_quantiles_are_within_rank_error(spark, data):
    exact = run_duckdb_query(data, reports_sql.SORTED_SIDE_GAPS)
    sorted_gaps = {(row["game_version"], row["feature"]): row["gaps"] for row in exact}
    estimates = collect_dicts(reports.approx_side_gap_quantiles(spark, data.folder))
    assert len(estimates) == 6 * len(sorted_gaps) > 0
    for row in estimates:
        gaps = sorted_gaps[row["game_version"], row["feature"]]
        min_rank = max(1, math.floor((row["pct"] - 0.5) * len(gaps) / 100))
        max_rank = math.ceil((row["pct"] + 0.5) * len(gaps) / 100)
        assert row["n_matches"] == len(gaps)
        assert gaps[min_rank - 1] - 1e-9 <= row["value"] <= gaps[max_rank - 1] + 1e-9


def test_validation_split_is_exact_deterministic_fraction_of_training_rows(spark, data):
    rows = collect_dicts(features.split_validation_rows(spark, data.folder))
    split_by_match = {
        row["match_id"]: row["split"]
        for row in run_duckdb_query(data, features_sql.SPLIT_BY_MATCH)
    }
    for row in rows:
        assert (
            row["is_test"]
            == (row["split"] == "test")
            == (split_by_match[row["match_id"]] == "test")
        )
    split_sizes = Counter(row["split"] for row in rows)
    assert split_sizes["validation"] == math.ceil(
        15 * (len(rows) - split_sizes["test"]) / 100
    )
    assert_rows_equal(
        model_data.split_validation_rows(data.participants.repartition(5)), rows
    )


def test_validation_by_match_assigns_each_match_to_one_split(spark, odd):
    non_test_df = features.split_validation_matches(spark, odd.folder).filter(
        "NOT is_test"
    )
    splits = [
        split
        for _, split in non_test_df.select("match_id", "split").distinct().collect()
    ]
    assert len(splits) == non_test_df.select("match_id").distinct().count()
    assert splits.count("validation") == math.ceil(15 * len(splits) / 100)
