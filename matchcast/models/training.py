"""Prepare training datasets from the stored tables and fit models on them."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchcast.functions.encodings import WIN, to_category_string
from matchcast.functions.splits import (
    SEED,
    TEST,
    TRAIN,
    is_test_match,
    assign_match_split,
)
from matchcast.models.boosting import BoostingResult, fit_boosted
from matchcast.models.bundle import ModelBundle, save_bundle
from matchcast.models.encoding import Encoder, ForestModel, count_correct
from matchcast.models.progress import boost_resumably
from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shards
from matchcast.models.win_model import WinModel
from matchcast.operators.joins import Bounded
from matchcast.plans import model_data
from matchcast.plans.features import PlayerTimelines
from matchcast.plans.model_data import CATEGORICAL, FEATURES, ROW_KEY
from matchcast.session import run_concurrently
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.scratch import checkpoint, materialize_to_parquet

log = logging.getLogger(__name__)

# Each random forest task sends split statistics at every tree level, so tasks should not be tiny.
# The task count grows with the square root of the row count until tasks reach their row limit.
_ROWS_PER_TASK_SQUARED = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Examples:
    """A checkpointed model dataset and its encoder, reusable across fits.

    ``relabelled`` is the source dataset if this one is a relabelled copy. Both have the same keys,
    so they share a validation split.
    """

    rows: DataFrame
    encoder: Encoder
    validate_by_row: bool = False
    relabelled: "Examples | None" = None

    @property
    def train(self) -> DataFrame:
        """The rows in the training split."""
        return self.rows.filter(f"split = '{TRAIN}'")

    @property
    def test(self) -> DataFrame:
        """The rows in the test split."""
        return self.rows.filter(f"split = '{TEST}'")

    @cached_property
    def counts(self) -> Row:
        """Row and win counts: ``n_train``, ``n_test``, ``n_train_wins`` and ``n_test_wins``."""
        return self.rows.selectExpr(
            *[f"count_if(split = '{split}') AS n_{split}" for split in (TRAIN, TEST)],
            *[
                f"count_if(split = '{split}' AND label = '{WIN}') AS n_{split}_wins"
                for split in (TRAIN, TEST)
            ],
        ).first()

    @cached_property
    def is_validation(self) -> Column:
        """The predicate that holds out training rows for validation.

        Whole matches are held out by default. With ``validate_by_row``, most validation rows have
        team-mates in the training data, and this leakage makes overfitting look like improvement.
        """
        if self.relabelled is not None:
            return self.relabelled.is_validation
        if self.validate_by_row:
            return model_data.is_validation_row(self.train)
        return model_data.is_validation_row_by_match(self.train)

    @cached_property
    def validated_shards(self) -> Shards:
        """Training shards, binned once for all fits that stop early on the validation split."""
        return Shards.deal_divided(self.train, self.is_validation, self.encoder)

    def test_results(
        self, models: Sequence[WinModel | ForestModel]
    ) -> list[tuple[int, float | None]]:
        """Return each model's correct prediction count and accuracy on the test split."""
        scored_df = self.test
        prob_cols = [f"prob_{i}" for i in range(len(models))]
        for model, prob_col in zip(models, prob_cols, strict=True):
            scored_df = model.score(scored_df, prob_col)
        n_test, *counts = scored_df.agg(
            F.count("*"), *map(count_correct, prob_cols)
        ).first()
        return [
            (n_correct, n_correct / n_test if n_test else None) for n_correct in counts
        ]

    def test_result(self, model: WinModel | ForestModel) -> tuple[int, float | None]:
        """Return :meth:`test_results` for a single model."""
        return self.test_results([model])[0]


class TrainingResult(NamedTuple):
    """The saved bundle, examples and boosting result of a training run."""

    bundle: ModelBundle
    examples: Examples
    boosted: BoostingResult


def prepare_examples(history: HistoryTables) -> tuple[Examples, Bounded]:
    """The examples of a history, and the champion rates that went into them."""
    participants = history.participants
    jobs = [
        partial(model_data.rate_lookup, model_data.champion_rates(participants)),
        partial(fit_encoder, participants),
    ]
    rates, encoder = run_concurrently(participants.sparkSession, jobs)
    return (
        Examples(checkpoint(model_data.model_dataset(history, rates)), encoder),
        rates,
    )


def split_examples(
    timelines: PlayerTimelines, participants: DataFrame, split: Column
) -> tuple[Examples, Bounded]:
    """Like :func:`prepare_examples`, but for materialised participant rows with rate features.
    ``split`` assigns whole matches to the training or test split, or excludes them if null.
    """
    train_df = participants.filter(split == TRAIN)
    participants = participants.filter(split.isNotNull())
    jobs = [
        partial(model_data.rate_lookup, model_data.aggregate_champion_stats(train_df)),
        partial(Encoder.fit, train_df, FEATURES, CATEGORICAL),
    ]
    rates, encoder = run_concurrently(participants.sparkSession, jobs)
    dataset_df = model_data.finalize_dataset(timelines, participants, rates, split)
    return Examples(checkpoint(dataset_df), encoder), rates


def prepare_complete_examples(history: HistoryTables) -> Examples:
    """Build examples from complete rows only, with champion and role as categorical features."""
    timelines = PlayerTimelines(history)
    participants = materialize_to_parquet(
        timelines.complete_seats(categorical=True), "complete-seats"
    )
    return split_examples(timelines, participants, assign_match_split())[0]


def fit_encoder(participants: DataFrame) -> Encoder:
    """Fit the encoder directly on the training matches in the participants table."""
    train_df = participants.filter(~is_test_match())
    categories_df = train_df.select(
        [to_category_string(name).alias(name) for name in CATEGORICAL]
    )
    return Encoder.fit(categories_df, FEATURES, CATEGORICAL)


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition, sort and checkpoint ``df`` so that its layout depends only on the data.

    The random forest samples split candidates by position, so a fit is reproducible across
    machines only if the layout is independent of the core count and session configuration.
    """
    n_tasks = max(
        1, math.isqrt(n_rows // _ROWS_PER_TASK_SQUARED), n_rows // _MAX_ROWS_PER_TASK
    )
    return checkpoint(df.repartition(n_tasks, *ROW_KEY).sortWithinPartitions(*ROW_KEY))


def fit_with_early_stopping_on_test(
    examples: Examples,
    settings: BoostingConfig = BoostingConfig(),
    progress_dir: str | None = None,
) -> BoostingResult:
    """Fit a boosted model on all training rows, using the test split for early stopping.

    This makes test accuracy slightly optimistic; ``evaluate_model`` gives an unbiased estimate.
    If ``progress_dir`` is set, the fit saves its progress there and resumes from any saved rounds.
    """
    is_test = F.when(F.col("split").isin(TRAIN, TEST), F.col("split") == TEST)
    dataset_args = examples.rows, is_test, examples.encoder
    if progress_dir is None:
        return fit_boosted(*dataset_args, settings)
    return boost_resumably(Shards.deal_divided(*dataset_args), settings, progress_dir)


def train_model(
    history: HistoryTables,
    bundle_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    progress_dir: str | None = None,
) -> TrainingResult:
    """Train the boosted win model on the stored tables and save its bundle for scoring."""
    examples, rates = prepare_examples(history)
    result = fit_with_early_stopping_on_test(examples, settings, progress_dir)
    bundle = ModelBundle(result.model, rates, history.versions)
    save_bundle(bundle, bundle_dir)
    log.info("saved a model of %d trees in %s", result.best_round, bundle_dir)
    return TrainingResult(bundle, examples, result)


class Forest(NamedTuple):
    """A fitted random forest, its examples and its accuracy on the test matches."""

    model: ForestModel
    examples: Examples
    accuracy: float | None


def train_random_forest(
    history: HistoryTables, n_trees: int, depth: int = 8, seed: int = SEED
) -> Forest:
    """Fit a random forest on the complete rows, treating every feature as numeric."""
    df = _repartition_deterministically(
        model_data.build_complete_rows_dataset(history), history.participants.count()
    )
    examples = Examples(df, Encoder(FEATURES, categories={}))
    estimator = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed)
    model = ForestModel(
        examples.encoder, estimator.fit(examples.encoder.examples(examples.train))
    )
    _, accuracy = examples.test_result(model)
    log.info("test accuracy of a forest of %d trees: %s", n_trees, accuracy)
    return Forest(model, examples, accuracy)
