"""Gradient boosting hyperparameters."""

from dataclasses import dataclass

from matchcast.functions.splits import SEED


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting with log loss.

    Training stops after ``patience`` rounds without an improvement in validation accuracy.
    Participants in a match share most features and their labels derive from one outcome, so small
    leaves can memorise matches. ``leaf_penalty`` applies L2 regularisation to leaf values, and
    leaves with fewer than ``min_leaf_rows`` rows get a value of 0.

    A tree's splits are chosen on a random fraction (``row_share``) of one shard, and each split
    considers a random fraction (``feature_share``) of the features. Leaf values are fitted on all
    training rows, and each pass over the data fits ``rounds_per_pass`` trees.
    """

    max_rounds: int = 2000
    depth: int = 8
    learning_rate: float = 0.03
    patience: int = 200
    seed: int = SEED
    min_leaf_rows: int = 1
    leaf_penalty: float = 3.0
    row_share: float = 0.5
    feature_share: float = 0.5
    rounds_per_pass: int = 20

    def __post_init__(self):
        if min(self.max_rounds, self.patience, self.rounds_per_pass) < 1:
            raise ValueError("rounds and patience must be at least 1")
        if min(self.leaf_penalty, self.row_share, self.feature_share) <= 0:
            raise ValueError("the penalty and the shares must be positive")
