"""A single data pass of gradient boosting.

Growing trees level by level would take one Spark job per level per tree. Instead, rounds are
grouped into blocks, and each pass pipelines three blocks:

* it *evaluates* the trees completed by the previous pass, round by round;
* it aggregates *leaf sums* over all rows for the next block, whose splits are known;
* it *chooses the splits* for the block after that, assigning trees to shards round-robin.

Within a block, global leaf values are not yet available, so each shard updates its predictions
from local estimates. This is exact for one shard or one round per pass, and a close approximation
otherwise. Every block restarts from the exact margins.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shard, Shards, Tally
from matchcast.models.trees import (
    Tree,
    add_leaves,
    add_tree_predictions,
    choose_splits,
    get_leaf_indices,
    picked,
    probability,
    iter_row_slices,
)

# Floats are quantised to integer multiples of this step, so sums do not depend on reduction order.
_QUANTISATION_STEP = 2.0**-20

# A row's Hessian is at most 1/4, so multiplying by 4 converts a Hessian penalty to a row count.
_ROWS_PER_CURVATURE = 4

# Probabilities multiplied per logarithm. Each is at least 1e-14, so the product cannot underflow.
_FACTORS_PER_PRODUCT = 16

# Exponents are clipped to this magnitude so that exp() does not overflow a double.
_MAX_EXPONENT = 700


class PassResult(NamedTuple):
    """One fit's output from a pass: the correct validation count, total training loss and largest
    probability change per evaluated round, plus the new trees and the next block's splits.
    """

    n_correct: np.ndarray
    loss: np.ndarray
    max_move: np.ndarray
    trees: list[Tree]
    next_splits: np.ndarray


class PassSpec(NamedTuple):
    """The work that a pass performs for one fit.

    Margins were checkpointed at round ``n_stored``, and ``trees`` holds all trees added since.
    ``splits`` holds the splits that need leaf values, starting at the round after ``block_start``.
    If ``traced`` is false, only validation rows are evaluated, and losses and probability changes
    stay 0. The checkpointed training margins may then already include the first ``n_ahead`` trees.
    """

    slot: int
    features: list[int]
    settings: BoostingConfig
    base: float
    n_stored: int
    trees: Sequence[Tree]
    measured: range
    block_start: int
    splits: np.ndarray
    chosen: range
    traced: bool = True
    n_ahead: int = 0

    @property
    def first_rounds(self) -> tuple[int, int]:
        """The earliest rounds whose margins are still needed, as ``(training, validation)``."""
        first_round = max(self.n_stored, min(self.block_start, self.measured.start - 1))
        return first_round if self.traced else self.block_start, first_round

    def bins(self, shard: Shard) -> list[np.ndarray]:
        """Return zero-copy views of the shard's bins for this fit's features."""
        return [shard.bins[idx] for idx in self.features]

    def first_margin(self, shard: Shard) -> np.ndarray:
        """Compute the margins (log-odds) of the shard's rows as of :attr:`first_rounds`."""
        margin = np.empty(len(shard.won))
        margin[:] = shard.margins[self.slot] if self.n_stored else self.base
        row_slices = slice(shard.n_fit), slice(shard.n_fit, None)
        for rows, n_applied, round_num in zip(
            row_slices, (self.n_ahead, 0), self.first_rounds
        ):
            trees = self.trees[n_applied : round_num - self.n_stored]
            add_tree_predictions(
                margin[rows], trees, [values[rows] for values in self.bins(shard)]
            )
        return margin


def make_pass(shards: Shards, works: Sequence[PassSpec]) -> list[PassResult]:
    """Run one pass for any number of fits, reading each shard once."""
    n_shards = shards.n_shards
    sums, maxima = shards.tally(lambda shard: _process_shard(shard, n_shards, works))
    shapes = [shape for spec in works for shape in _accumulator_shapes(spec)]
    segments = np.split(sums, np.cumsum([math.prod(shape) for shape in shapes]))
    arrays = iter(segment.reshape(shape) for segment, shape in zip(segments, shapes))
    max_deltas = np.split(maxima, np.cumsum([len(spec.measured) for spec in works]))
    results = []
    for spec, max_delta, metrics, leaf_sums, next_splits in zip(
        works, max_deltas, arrays, arrays, arrays
    ):
        leaves = (
            _compute_leaf_values(sums * _QUANTISATION_STEP, spec.settings)
            for sums in leaf_sums
        )
        trees = list(map(Tree, spec.splits, leaves))
        results.append(
            PassResult(
                metrics[:, 0],
                metrics[:, 1] * _QUANTISATION_STEP,
                max_delta,
                trees,
                next_splits,
            )
        )
    return results


def _accumulator_shapes(spec: PassSpec) -> list[tuple[int, ...]]:
    depth = spec.settings.depth
    return [
        (len(spec.measured), 2),
        (len(spec.splits), 3, 2**depth),
        (len(spec.chosen), depth, 2),
    ]


def _process_shard(shard: Shard, n_shards: int, works: Sequence[PassSpec]) -> Tally:
    """Compute a shard's partial aggregates. Row samples shared by several fits are built once."""
    sums, maxima, requests_by_sample = [], [], defaultdict(list)
    for spec in works:
        _, leaf_sums, next_splits = (
            np.zeros(shape, np.int64) for shape in _accumulator_shapes(spec)
        )
        metrics, max_deltas, train_margins = _evaluate_rounds(shard, spec)
        odds = _odds_against(train_margins)
        _accumulate_leaf_sums(leaf_sums, odds, shard, n_shards, spec)
        sums += metrics, leaf_sums, next_splits
        maxima.append(max_deltas)
        assigned = [
            pair
            for pair in zip(next_splits, spec.chosen)
            if pair[1] % n_shards == shard.number
        ]
        if assigned:
            residuals = shard.won[: shard.n_fit] - _win_probability(odds)
            settings = spec.settings
            for out, round_num in assigned:
                requests_by_sample[settings.seed, round_num, settings.row_share].append(
                    (out, spec, residuals)
                )

    for (seed, round_num, sample_fraction), requests in requests_by_sample.items():
        rng = np.random.default_rng([seed % 2**64, round_num])
        row_indices = np.flatnonzero(rng.random(shard.n_fit) < sample_fraction)
        sample = [picked(values, row_indices) for values in shard.bins]
        rng_state = rng.bit_generator.state
        for out, spec, residuals in requests:
            rng.bit_generator.state = rng_state
            bins = [sample[idx] for idx in spec.features]
            out[:] = _choose_round_splits(
                bins, picked(residuals, row_indices), rng, spec.settings
            )
    return Tally(
        np.concatenate([values.ravel() for values in sums]), np.concatenate(maxima)
    )


def _accumulate_leaf_sums(
    leaf_sums: np.ndarray, odds: np.ndarray, shard: Shard, n_shards: int, spec: PassSpec
) -> None:
    """Fill the block's ``leaf_sums``, updating ``odds`` in place from shard-local leaf estimates.

    Odds against a win need one exponential per leaf; log-odds would need one per row and tree.
    """
    n_fit, settings = shard.n_fit, spec.settings
    bins = [values[:n_fit] for values in spec.bins(shard)]
    labels = shard.won[:n_fit]
    for out, splits in zip(leaf_sums, spec.splits, strict=True):
        leaf_indices = get_leaf_indices(splits, bins)
        sums = _leaf_sums(leaf_indices, odds, labels, settings)
        out[:] = np.rint(sums / _QUANTISATION_STEP)
        factors = _odds_against(_compute_leaf_values(sums * n_shards, settings))
        with np.errstate(over="ignore"):
            for chunk in iter_row_slices(n_fit):
                odds[chunk] *= picked(factors, leaf_indices[chunk])


def _odds_against(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to odds against a win, clipped to avoid ``0 * inf`` in later products."""
    return np.exp(-log_odds.clip(-_MAX_EXPONENT, _MAX_EXPONENT))


def _win_probability(odds_against: np.ndarray) -> np.ndarray:
    values = odds_against + 1
    return np.divide(1, values, out=values)


def _evaluate_rounds(
    shard: Shard, spec: PassSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-round metric sums, max probability changes and block-start training margins.

    Each chunk of rows is processed through all rounds before the next chunk is read.
    """
    first_round = spec.first_rounds[1]
    margins = spec.first_margin(shard)
    bins = spec.bins(shard)
    trees = spec.trees[first_round - spec.n_stored :]
    (n_correct, loss, max_deltas), train_margins = (
        np.zeros((3, len(spec.measured))),
        margins[: shard.n_fit].copy(),
    )

    def iter_round_margins(chunk: slice) -> Iterator[tuple[int, np.ndarray]]:
        margin = margins[chunk]
        chunk_bins = [values[chunk] for values in bins]
        yield first_round, margin
        for round_num, tree in enumerate(trees, start=first_round + 1):
            add_leaves(margin, tree.leaves, get_leaf_indices(tree.splits, chunk_bins))
            yield round_num, margin

    for chunk in iter_row_slices(shard.n_fit if spec.traced else 0):
        inverted_labels = 1.0 - shard.won[chunk]
        prev_prob = None
        for round_num, margin in iter_round_margins(chunk):
            if round_num == spec.block_start:
                train_margins[chunk] = margin
            prob = probability(margin)
            if (idx := round_num - spec.measured.start) >= 0:
                loss[idx] -= _sum_log_probabilities(prob - inverted_labels)
                if round_num:
                    prev_prob -= prob
                    max_deltas[idx] = max(
                        max_deltas[idx], prev_prob.max(), -prev_prob.min()
                    )
            prev_prob = prob

    for chunk in iter_row_slices(len(shard.won), start=shard.n_fit):
        for round_num, margin in iter_round_margins(chunk):
            if (idx := round_num - spec.measured.start) >= 0:
                n_correct[idx] += np.count_nonzero((margin > 0) == shard.won[chunk])
    return (
        np.stack([n_correct, np.rint(loss / _QUANTISATION_STEP)], axis=1).astype(
            np.int64
        ),
        max_deltas,
        train_margins,
    )


def _sum_log_probabilities(factors: np.ndarray) -> float:
    """Sum the logarithms of the given probabilities, ignoring their signs."""
    remainder = len(factors) % _FACTORS_PER_PRODUCT
    products = factors[remainder:].reshape(_FACTORS_PER_PRODUCT, -1).prod(axis=0)
    return np.log(np.abs(products)).sum() + math.log(abs(factors[:remainder].prod()))


def _leaf_sums(
    leaf_indices: np.ndarray,
    odds: np.ndarray,
    labels: np.ndarray,
    settings: BoostingConfig,
) -> np.ndarray:
    """Compute the residual sum, Hessian sum and row count of each leaf.

    Empty leaves get a value of 0 anyway, so rows are counted only if ``min_leaf_rows`` exceeds 1.
    """
    n_leaves = 2**settings.depth
    sums = np.zeros((3, n_leaves))
    for chunk in iter_row_slices(len(labels)):
        prob = _win_probability(odds[chunk])
        indices = leaf_indices[chunk].astype(np.intp)
        residuals = labels[chunk] - prob
        sums[0] += np.bincount(indices, residuals, n_leaves)
        prob *= np.subtract(1, prob, out=residuals)
        sums[1] += np.bincount(indices, prob, n_leaves)
    sums[2] = (
        np.bincount(leaf_indices, minlength=n_leaves)
        if settings.min_leaf_rows > 1
        else 1
    )
    return sums


def _compute_leaf_values(sums: np.ndarray, settings: BoostingConfig) -> np.ndarray:
    """Compute each leaf's Newton step on the log loss, scaled by the learning rate."""
    residual, hessian, n_rows = sums
    step = residual / (hessian + settings.leaf_penalty)
    return np.where(n_rows >= settings.min_leaf_rows, settings.learning_rate * step, 0)


def _choose_round_splits(
    bins: Sequence[np.ndarray],
    residuals: np.ndarray,
    rng: np.random.Generator,
    settings: BoostingConfig,
) -> np.ndarray:
    random_ranks = rng.random((settings.depth, len(bins))).argsort(axis=1)
    feature_mask = random_ranks < settings.feature_share * len(bins)
    return choose_splits(
        bins, residuals, feature_mask, _ROWS_PER_CURVATURE * settings.leaf_penalty
    )
