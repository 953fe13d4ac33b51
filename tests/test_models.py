"""Tests for model training, best-iteration selection, persistence and data leakage."""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest

from matchcast.models import training
from matchcast.models.encoding import Encoder
from matchcast.models.settings import BoostingConfig
from matchcast.plans.model_data import FEATURES, is_validation_row
from matchcast.queries import features_sql, models
from tests.support import (
    accuracy,
    compute_min_accuracy,
    assert_rows_equal,
    select_columns,
    collect_dicts,
    run_queries_concurrently,
    run_duckdb_query,
)

SMALL_BOOSTING = BoostingConfig(max_rounds=20)
SIDE_IF_BLUE = {True: "blue", False: "red"}


@pytest.fixture(scope="module")
def dataset(sample):
    teams_sql = "(SELECT match_id, puuid, team_id FROM participants)"
    return run_duckdb_query(
        sample, f"FROM ({features_sql.MODEL_DATASET}) NATURAL JOIN {teams_sql}"
    )


@pytest.fixture(scope="module")
def held_out(dataset):
    return [row for row in dataset if row["split"] == "test"]


@pytest.fixture(scope="module")
def rows_of(sample):
    queries = [
        models.train_model,
        models.model_bundle_round_trip,
        models.select_best_iteration,
        models.predict_match_winners,
        models.probability_calibration,
        models.evaluate_model,
        models.overfit_gap,
        models.label_permutation_check,
        models.rank_hindsight_accuracy,
    ]
    return run_queries_concurrently(queries, sample, SMALL_BOOSTING)


@pytest.fixture(scope="module")
def scores(rows_of):
    return rows_of(models.train_model)


def test_encoder_rejects_high_cardinality_categories(spark):
    with pytest.raises(ValueError, match="too many values"):
        Encoder.fit(
            spark.range(10_001).selectExpr("string(id) AS name"), ["name"], ["name"]
        )


def test_validation_splits_at_most_one_match_unless_sampled_by_row(odd):
    df = odd.participants.selectExpr("match_id", "puuid", "'train' AS split")
    for by_row in (False, True):
        is_validation = training.Examples(df, Encoder((), {}), by_row).is_validation
        overlap_df = df.filter(is_validation).join(
            df.filter(~is_validation), "match_id", "left_semi"
        )
        assert (overlap_df.select("match_id").distinct().count() > 1) == by_row
        assert df.filter(is_validation).count() == math.ceil(15 * df.count() / 100)
    is_validation_match = is_validation_row(df, by_match=True)
    assert (
        df.filter(is_validation_match)
        .join(df.filter(~is_validation_match), "match_id")
        .isEmpty()
    )


def test_backward_selection_tries_all_features_on_edge_case_data(spark, odd):
    trials = collect_dicts(
        models.select_features_backward(spark, odd.folder, BoostingConfig(1, depth=1))
    )
    (baseline,) = collect_dicts(
        models.evaluate_model(spark, odd.folder, BoostingConfig(1, depth=1))
    )
    assert (trials[0]["step"], trials[0]["accuracy"]) == (0, baseline["accuracy"])
    assert tuple(row["left_out"] for row in trials if row["step"] == 1) == FEATURES
    assert all(row["n_features"] == 20 - row["step"] for row in trials)
    assert all(0 <= row["accuracy"] <= 1 for row in trials)


def test_saved_model_scores_all_test_rows_and_meets_min_accuracy(scores, held_out):
    key_columns = ("match_id", "puuid", "label")
    assert_rows_equal(
        select_columns(scores, *key_columns), select_columns(held_out, *key_columns)
    )
    assert all(
        0 <= row["prob"] <= 1 and 1 <= row["rounds"] <= row["max_rounds"]
        for row in scores
    )
    assert accuracy(scores) >= compute_min_accuracy(held_out)


def test_model_keeps_best_iteration(rows_of, scores):
    eval_history = rows_of(models.select_best_iteration)
    (best,) = [row for row in eval_history if row["is_best"]]
    assert [row["round_no"] for row in eval_history] == list(range(1, 21))
    assert (best["round_no"], best["n_test"]) == (scores[0]["rounds"], len(scores))
    assert (
        best["accuracy"]
        == max(row["accuracy"] for row in eval_history)
        == accuracy(scores)
    )


def test_bundle_round_trip_is_lossless(rows_of, sample):
    loaded = rows_of(models.model_bundle_round_trip)
    winrates = run_duckdb_query(sample, features_sql.CHAMPION_WINRATE)
    expected = [
        *[
            ("feature", name, index + 1.0, index < 2)
            for index, name in enumerate(FEATURES)
        ],
        *[("champion", row["champion_id"], row["champ_wr"], None) for row in winrates],
        ("check", "changed_scores", 0.0, None),
    ]
    assert_rows_equal(loaded, [dict(zip(loaded[0], row)) for row in expected])


def test_match_winners_are_predicted_from_mean_team_scores(rows_of, scores, held_out):
    team_ids = {(row["match_id"], row["puuid"]): row["team_id"] for row in held_out}
    rows_by_team = defaultdict(list)
    for row in scores:
        rows_by_team[row["match_id"], team_ids[row["match_id"], row["puuid"]]].append(
            row
        )
    expected = []
    for match_id in {
        game
        for game, team in rows_by_team
        if team == 100 and (game, 200) in rows_by_team
    }:
        blue_prob, red_prob = (
            mean(row["prob"] for row in rows_by_team[match_id, team])
            for team in (100, 200)
        )
        blue_won = any(row["label"] == "Win" for row in rows_by_team[match_id, 100])
        outcomes = {
            "predicted": SIDE_IF_BLUE[blue_prob > red_prob],
            "winner": SIDE_IF_BLUE[blue_won],
        }
        expected.append(
            {"match_id": match_id, "blue_team": blue_prob, "red_team": red_prob}
            | outcomes
        )
    assert_rows_equal(rows_of(models.predict_match_winners), expected)

    blue_participants = (row for row in held_out if row["team_id"] == 100)
    blue_outranks_red = {
        row["match_id"]: (row["rank_diff"] or 0) > 0 for row in blue_participants
    }
    baseline_accuracy = mean(
        SIDE_IF_BLUE[blue_outranks_red[row["match_id"]]] == row["winner"]
        for row in expected
    )
    model_accuracy = mean(row["predicted"] == row["winner"] for row in expected)
    assert model_accuracy >= baseline_accuracy - 2 / math.sqrt(len(expected))


def test_calibration_buckets_cover_all_scores(rows_of, scores):
    totals = {
        "n_test": len(scores),
        "n_test_wins": sum(row["label"] == "Win" for row in scores),
    }
    expected = []
    for bucket in range(10):
        bucket_rows = [row for row in scores if min(int(10 * row["prob"]), 9) == bucket]
        wins = sum(row["label"] == "Win" for row in bucket_rows)
        metrics = {
            "mean_prob": (
                mean(row["prob"] for row in bucket_rows) if bucket_rows else None
            ),
            "win_share": wins / len(bucket_rows) if bucket_rows else None,
        }
        expected.append(
            {"bucket": bucket, "n_rows": len(bucket_rows), "n_wins": wins}
            | metrics
            | totals
        )
    assert_rows_equal(rows_of(models.probability_calibration), expected)


def test_evaluation_and_overfit_gap_report_consistent_metrics(
    rows_of, dataset, held_out
):
    (report,) = rows_of(models.evaluate_model)
    n_train = len(dataset) - len(held_out)
    assert (
        report["n_validation"]
        == n_train - report["n_fit"]
        == math.ceil(15 * n_train / 100)
    )
    assert report["n_test_wins"] == sum(row["label"] == "Win" for row in held_out)
    assert (
        report["accuracy"]
        == report["n_correct"] / len(held_out)
        >= compute_min_accuracy(held_out)
    )

    metrics_by_split = {row["split"]: row for row in rows_of(models.overfit_gap)}
    train = metrics_by_split["train"]
    test = metrics_by_split["test"]
    assert (train["n_rows"], test["n_correct"]) == (n_train, report["n_correct"])
    assert test["n_matches"] == len({row["match_id"] for row in held_out})
    assert train["gap"] == test["gap"] == train["accuracy"] - test["accuracy"]


def test_shuffled_labels_give_chance_accuracy(rows_of, held_out):
    original, shuffled = rows_of(models.label_permutation_check)
    n_train = original["n_train"]
    n_wins = original["n_train_wins"]
    assert (shuffled["n_train"], shuffled["n_train_wins"]) == (n_train, n_wins)
    assert original["n_changed"] == 0
    expected_changes = 2 * n_wins * (n_train - n_wins) / n_train
    assert shuffled["n_changed"] == pytest.approx(
        expected_changes, abs=3 * math.sqrt(n_train)
    )
    assert original["accuracy"] >= compute_min_accuracy(held_out)
    assert shuffled["accuracy"] == pytest.approx(0.5, abs=0.08)


def test_rank_leakage_is_measured_against_point_in_time_baseline(rows_of, held_out):
    point_in_time, latest_rank = rows_of(models.rank_hindsight_accuracy)
    assert (
        point_in_time["accuracy"]
        == rows_of(models.evaluate_model)[0]["accuracy"]
        != latest_rank["accuracy"]
    )
    assert point_in_time["n_test"] == latest_rank["n_test"] == len(held_out)
    assert latest_rank["accuracy"] >= compute_min_accuracy(held_out)


def test_random_forest_scores_all_complete_test_rows_and_meets_min_accuracy(
    spark, sample
):
    scored = collect_dicts(models.train_random_forest(spark, sample.folder, n_trees=8))
    rows = run_duckdb_query(
        sample, f"FROM ({features_sql.NUMERIC_MODEL_DATASET}) WHERE split = 'test'"
    )
    key_columns = ("match_id", "puuid", "label")
    assert_rows_equal(
        select_columns(scored, *key_columns), select_columns(rows, *key_columns)
    )
    assert all((row["prediction"] == "Win") == (row["prob"] > 0.5) for row in scored)
    assert accuracy(scored) >= compute_min_accuracy(rows)
