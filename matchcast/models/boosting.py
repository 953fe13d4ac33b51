"""Resumable gradient boosting with early stopping on validation accuracy.

The rows are binned once (:mod:`~matchcast.models.shards`), and multiple fits can share each data
pass (:mod:`~matchcast.models.passes`). The driver holds only the trees and per-round metrics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from matchcast.models.binning import Binning
from matchcast.models.encoding import Encoder
from matchcast.models.passes import PassResult, PassSpec, make_pass
from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shard, Shards
from matchcast.models.trees import Tree
from matchcast.models.win_model import WinModel, base_log_odds
from matchcast.session import run_concurrently
from matchcast.sources.scratch import trigger_cleanup

# Approximate rounds between margin checkpoints. Each pass reapplies the trees since the last one.
STORE_EVERY = 100

# Fits per group: enough to amortise the cost of reading a shard.
TEAM_FITS = 5

# At this many margin values or more, freeing stale copies justifies a garbage collection.
_RELEASED_MARGINS = 5_000_000


class RoundMetrics(NamedTuple):
    """Metrics for one round: the number of correct validation predictions, the mean training log
    loss, and the largest change in any training row's predicted probability.
    """

    n_correct: int
    train_loss: float | None = None
    max_move: float | None = None


class BoostingResult(NamedTuple):
    """The best round's model and the number of correct validation predictions per round, from 1."""

    model: WinModel
    best_round: int
    correct_by_round: list[int]
    trace: Callable[[], list[RoundMetrics]]

    @property
    def rounds(self) -> list[RoundMetrics]:
        """Full metrics for every round, starting at round 0 (no trees).

        If the fit was not traced, the first access triggers an extra pass over the data.
        """
        return self.trace()


@dataclass
class FitState:
    """State of a fit in progress: its trees, its metrics so far and the current block's splits.

    Training loss and probability changes are diagnostic and cost an exponential per row and tree.
    Only ``traced`` fits compute them eagerly; others defer to :attr:`BoostingResult.rounds`.
    """

    features: Sequence[str]
    settings: BoostingConfig
    trees: list[Tree] = field(default_factory=list)
    rounds: list[RoundMetrics] = field(default_factory=list)
    splits: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    traced: bool = True

    @property
    def best_round(self) -> int:
        """The best round evaluated so far."""
        return best_round(
            [n_correct for n_correct, *_ in self.rounds[1:]], self.settings.patience
        )

    @property
    def last_round(self) -> int:
        """The round at which training stops if validation accuracy does not improve further."""
        return min(self.settings.max_rounds, self.best_round + self.settings.patience)

    @property
    def is_finished(self) -> bool:
        """Whether the last round has been fitted and evaluated."""
        return len(self.rounds) > max(self.last_round, len(self.trees))

    @property
    def block_start(self) -> int:
        """The last round before the current block. Resuming a fit never shifts block boundaries."""
        return len(self.trees) - len(self.trees) % self.settings.rounds_per_pass

    def next_work(
        self, binning: Binning, slot: int, n_stored: int, n_ahead: int = 0
    ) -> PassSpec:
        """Build the spec for the next pass, fitting no rounds beyond :attr:`last_round`."""
        start = self.block_start
        block_size = self.settings.rounds_per_pass
        splits = self.splits[
            : self.last_round - start if self.last_round > len(self.trees) else 0
        ]
        n_chosen = block_size if len(splits) == len(self.splits) else 0
        return PassSpec(
            slot=slot,
            features=[binning.features.index(name) for name in self.features],
            settings=self.settings,
            base=base_log_odds(binning),
            n_stored=n_stored,
            trees=self.trees[n_stored:],
            measured=range(len(self.rounds), len(self.trees) + 1),
            block_start=start,
            splits=splits,
            chosen=range(start + len(splits), start + len(splits) + n_chosen),
            traced=self.traced,
            n_ahead=n_ahead,
        )

    def take(self, result: PassResult, n_fit: int) -> None:
        """Update the state with the metrics, trees and splits from a pass."""
        train_metrics = (result.loss / n_fit, result.max_move) if self.traced else ()
        self.rounds += map(
            RoundMetrics,
            *(values.tolist() for values in (result.n_correct, *train_metrics)),
        )
        self.trees += result.trees[len(self.trees) - self.block_start :]
        if len(result.next_splits):
            self.splits = result.next_splits.copy()

    def trace(self, shards: Shards) -> list[RoundMetrics]:
        """Return the finished fit's full per-round metrics, running one extra pass if untraced."""
        if self.traced:
            return self.rounds
        traced_fit = FitState(self.features, self.settings, list(self.trees))
        spec = traced_fit.next_work(shards.binning, 0, 0)._replace(chosen=range(0))
        traced_fit.take(make_pass(shards, [spec])[0], shards.n_fit)
        return traced_fit.rounds

    def result(self, shards: Shards) -> BoostingResult:
        """Return the finished fit's result, with the model truncated to its best round."""
        trees = tuple(self.trees[: self.best_round])
        model = WinModel(shards.binning.only(self.features), trees, self.settings)
        correct_by_round = [metrics.n_correct for metrics in self.rounds[1:]]
        return BoostingResult(
            model, len(trees), correct_by_round, cache(partial(self.trace, shards))
        )


def fit_boosted(
    train_df: DataFrame,
    validation: DataFrame | Column,
    encoder: Encoder,
    settings: BoostingConfig,
) -> BoostingResult:
    """Fit a boosted model on ``train_df`` until validation accuracy stops improving.

    ``validation`` is a separate DataFrame or a predicate that holds out rows of ``train_df``.
    """
    build_shards = (
        Shards.deal_divided if isinstance(validation, Column) else Shards.deal
    )
    return boost_single_model(build_shards(train_df, validation, encoder), settings)


def boost_single_model(shards: Shards, settings: BoostingConfig) -> BoostingResult:
    """Fit one new model on all features in the shards."""
    return boost(shards, [FitState(shards.binning.features, settings, traced=False)])[0]


def boost(
    shards: Shards,
    fits: Sequence[FitState],
    on_progress: Callable[[], None] = lambda: None,
) -> list[BoostingResult]:
    """Run new or resumed fits to completion. Sharing passes does not affect their results.

    ``on_progress`` is called whenever the margins are checkpointed.
    """
    initial_shards, margin_state = shards, {
        fit_id: (0, 0) for fit_id in range(len(fits))
    }
    while running := [
        fit_id for fit_id in margin_state if not fits[fit_id].is_finished
    ]:
        specs = {
            i: fits[i].next_work(shards.binning, *margin_state[i]) for i in running
        }
        for fit_id, result in zip(
            running, make_pass(shards, list(specs.values())), strict=True
        ):
            fits[fit_id].take(result, shards.n_fit)
            if fits[fit_id].is_finished:
                del specs[fit_id]
        if any(
            spec.block_start >= spec.n_stored + STORE_EVERY for spec in specs.values()
        ):
            on_progress()
            next_specs = {
                i: fits[i].next_work(shards.binning, *margin_state[i]) for i in specs
            }
            shards, margin_state = (
                _with_updated_margins(list(next_specs.values()), shards),
                {},
            )
            for slot, (fit_id, spec) in enumerate(next_specs.items()):
                train_round, validation_round = spec.first_rounds
                margin_state[fit_id] = (
                    slot,
                    validation_round,
                    train_round - validation_round,
                )
    return [fit.result(initial_shards) for fit in fits]


def boost_in_parallel_groups(
    shards: Shards, fits: Sequence[FitState]
) -> list[BoostingResult]:
    """Run :func:`boost` concurrently on small groups of fits, sharing passes within each group.

    A pass waits for its slowest task, so the other groups use the cores that it leaves idle.
    """
    groups = [
        fits[start : start + TEAM_FITS] for start in range(0, len(fits), TEAM_FITS)
    ]
    jobs = [partial(boost, shards, group) for group in groups]
    return [
        result for results in run_concurrently(shards.spark, jobs) for result in results
    ]


def _with_updated_margins(specs: Sequence[PassSpec], shards: Shards) -> Shards:
    def compute_margins(shard: Shard) -> np.ndarray:
        return np.stack([spec.first_margin(shard) for spec in specs])

    if shards.n_fit * len(specs) >= _RELEASED_MARGINS:
        trigger_cleanup(shards.spark, wait=False)
    return shards.with_margins(compute_margins)


def best_round(correct_by_round: Sequence[int], patience: int) -> int:
    """Return the best round (1-based) reached before early stopping. Ties go to the earliest."""
    best = 1
    for round_num, n_correct in enumerate(correct_by_round, start=1):
        if round_num > best + patience:
            break
        if n_correct > correct_by_round[best - 1]:
            best = round_num
    return best
