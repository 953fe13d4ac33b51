"""Tests that chunked training passes over a shard match whole-array computations."""

from types import SimpleNamespace

import numpy as np
import pytest

from matchcast.models import trees
from matchcast.models.passes import PassSpec, make_pass
from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shard


@pytest.mark.parametrize(
    ("strip_rows", "min_leaf_rows"), [(7, 1), (100, 60), (5000, 1)]
)
def test_pass_results_are_independent_of_chunk_size(
    monkeypatch, strip_rows, min_leaf_rows
):
    monkeypatch.setattr(trees, "STRIP_ROWS", strip_rows)
    rng, n_fit = np.random.default_rng(1), 803
    labels = rng.random(1000) < 0.5
    bins = rng.integers(0, 8, (4, 1000), np.uint8)
    splits = np.stack(
        [rng.integers(0, 4, (31, 3)), rng.integers(0, 7, (31, 3))], axis=2
    )
    ensemble = [
        trees.Tree(tree_splits, rng.normal(0, 0.2, 8)) for tree_splits in splits[:30]
    ]
    config = BoostingConfig(depth=3, min_leaf_rows=min_leaf_rows)
    spec = PassSpec(
        0,
        [0, 1, 2, 3],
        config,
        0.1,
        0,
        ensemble,
        range(26, 31),
        28,
        splits[30:],
        range(0),
    )
    shard = Shard(0, n_fit, labels, bins, np.zeros((0, 1000)))
    (result,) = make_pass(
        SimpleNamespace(n_shards=1, tally=lambda fn: fn(shard)), [spec]
    )

    margins = np.cumsum(
        [np.full(1000, 0.1), *(tree.steps(bins) for tree in ensemble)], axis=0
    )
    probs = 1 / (1 + np.exp(-margins[:, :n_fit]))
    losses = -np.log(np.where(labels[:n_fit], probs, 1 - probs)).sum(axis=1)
    assert (
        result.n_correct.tolist()
        == ((margins > 0) == labels)[26:, n_fit:].sum(axis=1).tolist()
    )
    assert result.loss == pytest.approx(losses[26:], abs=1e-6)
    assert result.max_move == pytest.approx(
        np.abs(np.diff(probs[25:], axis=0)).max(axis=1)
    )
    leaf_indices = sum(
        (bins[f, :n_fit] > threshold) << level
        for level, (f, threshold) in enumerate(splits[30])
    )
    residual = np.bincount(leaf_indices, labels[:n_fit] - probs[28], 8)
    hessian = np.bincount(leaf_indices, probs[28] * (1 - probs[28]), 8)
    leaf_values = (
        0.03
        * residual
        / (hessian + 3)
        * (np.bincount(leaf_indices, minlength=8) >= min_leaf_rows)
    )
    assert result.trees[0].leaves == pytest.approx(leaf_values, abs=1e-8)


def test_batched_trials_gather_rows_once_per_round_and_match_individual_runs(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    gathered_from_bins = []
    labels = rng.random(1000) < 0.5
    bins = rng.integers(0, 32, (6, 1000), np.uint8)
    shard = Shard(0, 900, labels, bins, np.zeros((0, 1000)))
    shards = SimpleNamespace(n_shards=1, tally=lambda fn: fn(shard))
    base_spec = PassSpec(
        0,
        [],
        BoostingConfig(),
        0.0,
        0,
        [],
        range(1),
        0,
        np.zeros(0, np.int64),
        range(3),
    )
    specs = [
        base_spec._replace(features=[f for f in range(6) if f != excluded])
        for excluded in range(6)
    ]
    expected_splits = [
        make_pass(shards, [spec])[0].next_splits.tolist() for spec in specs
    ]

    def gather_spy(values, indices):
        gathered_from_bins.append(np.shares_memory(values, bins))
        return values[indices]

    monkeypatch.setattr("matchcast.models.passes.picked", gather_spy)
    assert [
        result.next_splits.tolist() for result in make_pass(shards, specs)
    ] == expected_splits
    assert sum(gathered_from_bins) == 3 * len(bins)


def test_feature_histogram_is_skipped_below_last_candidate_level(monkeypatch):
    rng = np.random.default_rng(3)
    calls = []
    bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    bins = rng.integers(0, 32, (4, 500), np.uint8)
    candidate_mask = np.eye(3, 4, dtype=bool)
    splits = trees.choose_splits(
        bins, rng.uniform(-1, 1, 500), candidate_mask, penalty=2
    )
    assert splits[:, 0].tolist() == [0, 1, 2] and len(calls) == 1 + 2 + 3


def fit_block_of_twenty(config):
    rng = np.random.default_rng(4)
    labels = rng.random(2000) < 0.5
    bins = rng.integers(0, 8, (4, 2000), np.uint8)
    splits = np.stack(
        [rng.integers(0, 4, (20, 3)), rng.integers(0, 7, (20, 3))], axis=2
    )
    spec = PassSpec(
        0, [0, 1, 2, 3], config, 0.1, 0, [], range(1, 1), 0, splits, range(0)
    )
    shard = Shard(0, 2000, labels, bins, np.zeros((0, 2000)))
    (result,) = make_pass(
        SimpleNamespace(n_shards=1, tally=lambda fn: fn(shard)), [spec]
    )
    return shard, result.trees


def test_block_leaf_values_match_reference_without_exp_per_row_and_tree(monkeypatch):
    input_sizes, exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x, **kwargs: input_sizes.append(x.size) or exp(x, **kwargs)
    )
    shard, ensemble = fit_block_of_twenty(BoostingConfig(depth=3))
    assert sum(input_sizes) < 3 * shard.n_fit
    margin = np.full(shard.n_fit, 0.1)
    for tree in ensemble:
        leaf_indices = trees.get_leaf_indices(tree.splits, shard.bins)
        probs = 1 / (1 + exp(-margin))
        hessian = np.bincount(leaf_indices, probs * (1 - probs), 8)
        leaf_values = (
            0.03 * np.bincount(leaf_indices, shard.won - probs, 8) / (hessian + 3)
        )
        assert tree.leaves == pytest.approx(leaf_values, abs=1e-8)
        margin += leaf_values[leaf_indices]


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_leaf_values_stay_finite_with_extreme_learning_rate():
    _, ensemble = fit_block_of_twenty(
        BoostingConfig(depth=3, learning_rate=500, leaf_penalty=1e-3)
    )
    assert np.isfinite([tree.leaves for tree in ensemble]).all()


def test_precomputed_margins_avoid_reapplying_evaluated_trees_to_training_rows(
    monkeypatch,
):
    shard, ensemble = fit_block_of_twenty(BoostingConfig(depth=3))
    shard, splits = shard._replace(n_fit=1500), np.array(
        [tree.splits for tree in ensemble]
    )
    spec = PassSpec(
        0,
        [0, 1, 2, 3],
        BoostingConfig(depth=3),
        0.1,
        0,
        ensemble,
        range(11, 21),
        20,
        splits,
        [],
    )
    (baseline,) = make_pass(
        SimpleNamespace(n_shards=1, tally=lambda fn: fn(shard)), [spec]
    )

    precomputed_shard = shard._replace(
        margins=spec._replace(traced=False).first_margin(shard)[None]
    )
    spec = spec._replace(traced=False, n_stored=10, trees=ensemble[10:], n_ahead=10)
    add_leaves_calls = []
    monkeypatch.setattr(
        trees, "add_leaves", lambda *args: add_leaves_calls.append(args)
    )
    (result,) = make_pass(
        SimpleNamespace(n_shards=1, tally=lambda fn: fn(precomputed_shard)), [spec]
    )
    assert (
        not add_leaves_calls
        and result.n_correct.tolist() == baseline.n_correct.tolist()
    )
    assert np.array_equal(
        *([tree.leaves for tree in output.trees] for output in (result, baseline))
    )
