"""Tests for boosting: reference parity, early stopping and consistency across execution modes."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.models import boosting, shards
from matchcast.models.boosting import FitState, boost, fit_boosted
from matchcast.models.bundle import ModelBundle, load_bundle, save_bundle
from matchcast.models.encoding import Encoder
from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shards
from matchcast.models.trees import choose_splits, get_leaf_indices
from matchcast.operators.joins import Bounded
from matchcast.queries import features_sql, models
from matchcast.sources.dataset import Dataset
from tests.support import compute_min_accuracy, collect_dicts, run_duckdb_query
from tests.worlds import write_dataset

SMALL_BOOSTING = BoostingConfig(max_rounds=20, depth=3, rounds_per_pass=4)


@pytest.fixture(scope="module")
def dealt(toy):
    sharded_data = Shards.deal(toy.train, toy.test, toy.encoder.without("trap"))
    assert sharded_data.n_shards == 3
    return sharded_data


@pytest.fixture
def fitted_rounds(monkeypatch):
    """Record the round numbers whose leaf values are fitted in any pass."""
    round_numbers, make_pass = [], boosting.make_pass

    def make_pass_spy(sharded_data, tasks):
        round_numbers.extend(
            task.block_start + n + 1 for task in tasks for n in range(len(task.splits))
        )
        return make_pass(sharded_data, tasks)

    monkeypatch.setattr(boosting, "make_pass", make_pass_spy)
    return round_numbers


def fit_single_model(sharded_data, config, features=None):
    return boost(
        sharded_data, [FitState(features or sharded_data.binning.features, config)]
    )[0]


def outcome(boosted):
    trees = [
        (tree.splits.tolist(), tree.leaves.tolist()) for tree in boosted.model.trees
    ]
    return boosted.best_round, boosted.rounds, trees


@pytest.mark.parametrize(
    ("correct", "best"), [([5], 1), ([5, 7, 7], 2), ([5, 4, 6], 3), ([5, 4, 5, 9], 1)]
)
def test_best_round_requires_strict_improvement_within_patience(correct, best):
    assert boosting.best_round(correct, patience=2) == best


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 1000), st.integers(0, 200))
def test_each_level_chooses_best_candidate_split(seed, n_rows):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 6, (4, n_rows), np.uint8)
    residuals = rng.uniform(-1, 1, n_rows)
    feature_mask = rng.random((3, 4)).argsort(axis=1) < 2
    chosen_splits = choose_splits(bins, residuals, feature_mask, penalty=2).tolist()

    def score_splits(splits):
        leaf = get_leaf_indices(np.array(splits), bins)
        return sum(
            residuals[leaf == n].sum() ** 2 / ((leaf == n).sum() + 2) for n in range(8)
        )

    for level, features in enumerate(map(np.flatnonzero, feature_mask)):
        best_score = max(
            score_splits([*chosen_splits[:level], (f, threshold)])
            for f in features
            for threshold in range(6)
        )
        assert chosen_splits[level][0] in features
        assert score_splits(chosen_splits[: level + 1]) == pytest.approx(
            best_score, rel=1e-4
        )


@pytest.mark.parametrize(("rounds_per_pass", "tolerance"), [(1, 1e-6), (20, 0.005)])
def test_leaf_values_and_metrics_match_reference(
    toy, dealt, rounds_per_pass, tolerance
):
    fit = FitState(
        dealt.binning.features,
        BoostingConfig(25, depth=4, rounds_per_pass=rounds_per_pass),
    )
    boost(dealt, [fit])
    rows = toy.rows.select("split", "label", *dealt.binning.columns()).toArrow()
    is_train = rows["split"].to_numpy() == "train"
    is_win = rows["label"].to_numpy() == "Win"
    bins = dealt.binning.bins(rows.columns[2:])
    base_rate = is_win[is_train].mean()
    reference_logits = fitted_logits = np.full(
        len(rows), np.log(base_rate / (1 - base_rate))
    )
    probs_by_round = [1 / (1 + np.exp(-fitted_logits))]
    for tree in fit.trees:
        leaf = get_leaf_indices(tree.splits, bins)
        probs = 1 / (1 + np.exp(-reference_logits))
        gradient = np.bincount(leaf, is_train * (is_win - probs))
        hessian = np.bincount(leaf, is_train * probs * (1 - probs))
        reference_logits = reference_logits + 0.03 * (gradient / (hessian + 3))[leaf]
        fitted_logits = fitted_logits + tree.steps(bins)
        probs_by_round.append(1 / (1 + np.exp(-fitted_logits)))
        assert np.abs(fitted_logits - reference_logits).mean() < tolerance

    for metrics, prev_probs, probs in zip(
        fit.rounds, [probs_by_round[0], *probs_by_round], probs_by_round
    ):
        loss = -np.log(np.where(is_win, probs, 1 - probs))[is_train].mean()
        n_correct = ((probs > 0.5) == is_win)[~is_train].sum()
        assert metrics == pytest.approx(
            (n_correct, loss, np.abs(probs - prev_probs)[is_train].max())
        )
    assert len(fit.rounds) == 26 and 0 < fit.rounds[1].max_move < 0.02


def test_early_stopping_fits_no_rounds_beyond_patience(toy, dealt, fitted_rounds):
    fit = fit_single_model(
        dealt, BoostingConfig(depth=3, learning_rate=0.3, patience=7, rounds_per_pass=5)
    )
    assert len(fit.correct_by_round) == max(fitted_rounds) == fit.best_round + 7
    assert len(fit.model.trees) == fit.best_round
    assert toy.test_result(fit.model)[0] == max(fit.correct_by_round)


def test_batched_fits_match_individual_fits(dealt, monkeypatch):
    fits = [
        FitState(["noise"], replace(SMALL_BOOSTING, max_rounds=3)),
        FitState(["signal", "noise"], SMALL_BOOSTING),
        FitState(
            ["constant", "signal"],
            replace(SMALL_BOOSTING, depth=5, rounds_per_pass=7, patience=9),
        ),
    ]
    expected = [
        outcome(fit_single_model(dealt, fit.settings, fit.features)) for fit in fits
    ]
    monkeypatch.setattr(boosting, "STORE_EVERY", 4)
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    assert list(map(outcome, boost(dealt, fits))) == expected


def test_parallel_groups_preserve_order_and_match_single_group(dealt, monkeypatch):
    def make_fits():
        return [
            FitState([name], replace(SMALL_BOOSTING, max_rounds=6))
            for name in dealt.binning.features
        ]

    monkeypatch.setattr(boosting, "TEAM_FITS", 2)
    expected = list(map(outcome, boost(dealt, make_fits())))
    assert (
        list(map(outcome, boosting.boost_in_parallel_groups(dealt, make_fits())))
        == expected
    )


def test_treats_categories_as_unordered_and_null_as_distinct_value(spark):
    df = spark.range(900).selectExpr(
        "string(id) AS match_id",
        "'p' AS puuid",
        "string(id % 60) AS champion",
        "if(id % 7 = 0, NULL, -1e30) AS points",
        "if(id % 2 = 0 OR id % 7 = 0, 'Win', 'Loss') AS label",
    )
    encoder = Encoder.fit(df, ["champion", "points"], ["champion"])
    config = BoostingConfig(1, depth=2, learning_rate=1, feature_share=1)
    fit = fit_boosted(df, df, encoder, config)
    assert fit.correct_by_round == [900]
    unseen_df = spark.sql(
        "VALUES ('unseen', double('NaN')), (NULL, 5D) AS rows(champion, points)"
    )
    assert all(0 < row["prob"] < 1 for row in collect_dicts(fit.model.score(unseen_df)))
    with pytest.raises(ValueError, match="no training rows"):
        fit_boosted(df.filter("false"), df, encoder, config)


def test_save_and_load_preserve_trees_and_settings(spark, dealt, tmp_path):
    fit = fit_single_model(dealt, SMALL_BOOSTING)
    win_rates = Bounded(spark.sql("SELECT '1' AS champion_id, 0.5D AS champ_wr"), 1)
    save_bundle(ModelBundle(fit.model, win_rates), str(tmp_path))
    model = load_bundle(spark, str(tmp_path)).model
    assert outcome(fit._replace(model=model)) == outcome(fit)
    assert (model.settings, model.binning.edges) == (
        SMALL_BOOSTING,
        fit.model.binning.edges,
    )


def test_training_resumes_and_stops_early_on_generated_data(spark, sample):
    history = collect_dicts(models.resume_training(spark, sample.folder))
    (best,) = [row for row in history if row["is_best"]]
    assert best == max(history[1:], key=lambda row: row["accuracy"])
    assert [row["round_no"] for row in history] == list(range(best["round_no"] + 201))
    assert history[0]["max_move"] == 0 < history[1]["max_move"] <= 0.04
    assert (
        history[-1]["train_loss"]
        < history[0]["train_loss"]
        == pytest.approx(np.log(2), abs=1e-3)
    )
    test_rows = run_duckdb_query(
        sample, f"FROM ({features_sql.MODEL_DATASET}) WHERE split = 'test'"
    )
    assert best["n_test"] == len(test_rows) and best[
        "accuracy"
    ] >= compute_min_accuracy(test_rows)
    uninterrupted_history = collect_dicts(
        models.select_best_iteration(spark, sample.folder)
    )
    assert [row["accuracy"] for row in uninterrupted_history] == [
        row["accuracy"] for row in history[1:]
    ]


def test_resume_training_returns_no_rows_without_both_labels(spark, tmp_path):
    empty_dataset = Dataset(spark, write_dataset({}, tmp_path))
    assert collect_dicts(models.resume_training(spark, empty_dataset.folder)) == []


def test_lazy_training_loss_is_computed_once_and_matches_eager(toy, dealt, monkeypatch):
    expected = outcome(fit_single_model(dealt, SMALL_BOOSTING))
    loss_computed = []
    make_pass = boosting.make_pass

    def make_pass_spy(sharded_data, tasks):
        results = make_pass(sharded_data, tasks)
        loss_computed.append(results[0].loss.any())
        return results

    monkeypatch.setattr(boosting, "STORE_EVERY", 8)
    monkeypatch.setattr(boosting, "make_pass", make_pass_spy)
    fit = fit_boosted(toy.train, toy.test, toy.encoder.without("trap"), SMALL_BOOSTING)
    assert loss_computed and not any(loss_computed)
    assert [outcome(fit), outcome(fit)] == [expected, expected]
    assert sum(loss_computed) == 1
