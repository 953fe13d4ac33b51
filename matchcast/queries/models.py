"""Training, evaluation and inference for the win models. Each query fits its own model.

Training stops early after 200 rounds without improvement, and is capped at 2,000 rounds for
serving models and 1,000 for experiments.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.splits import is_test_match
from matchcast.models import diagnostics, experiments, importance, promotion, training
from matchcast.models.bundle import load_bundle, load_metadata, save_bundle
from matchcast.models.diagnostics import EXPERIMENT
from matchcast.models.encoding import prediction as predicted_label
from matchcast.models.settings import BoostingConfig
from matchcast.plans import accounts, end_to_end, ingest, prediction
from matchcast.plans.model_data import ROW_KEY
from matchcast.plans.prediction import Responses
from matchcast.queries.scans import write_landing_files
from matchcast.schemas import DOUBLE, BOOLEAN, STRING, record
from matchcast.sources.dataset import Dataset
from matchcast.sources.json_lines import FEEDS
from matchcast.sources.literals import create_local_df
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.store import Store
from matchcast.sources.table import Table

FOREST_TREES = 20


def train_bundle(
    data: Dataset, settings: BoostingConfig = BoostingConfig()
) -> tuple[str, training.TrainingResult]:
    """Train on a dataset's stored tables and return the bundle directory and training result."""
    bundle_dir = new_scratch_path(data.spark, "bundle")
    return bundle_dir, training.train_model(data.history(), bundle_dir, settings)


def _load_examples(spark: SparkSession, data_dir: str) -> training.Examples:
    return training.prepare_examples(Dataset(spark, data_dir).history())[0]


def _score_test_rows(
    spark: SparkSession, data_dir: str, settings: BoostingConfig
) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    return training.fit_with_early_stopping_on_test(examples, settings).model.score(
        examples.test
    )


def train_model(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train and save the boosted model, then reload it and score the test set."""
    bundle_dir, result = train_bundle(Dataset(spark, data_dir), settings)
    bundle = load_bundle(spark, bundle_dir)
    return bundle.model.score(result.examples.test).selectExpr(
        *ROW_KEY,
        "label",
        "prob",
        f"{bundle.max_rounds} AS max_rounds",
        f"{bundle.rounds} AS rounds",
    )


def model_bundle_round_trip(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Save and reload a bundle, then report its contents and how many test scores changed."""
    bundle_dir, result = train_bundle(Dataset(spark, data_dir), settings)
    loaded_bundle = load_bundle(spark, bundle_dir)
    metadata = load_metadata(spark, bundle_dir)
    feature_rows = [
        ("feature", name, float(position), name in metadata["cat_features"])
        for position, name in enumerate(metadata["feature_columns"], start=1)
    ]
    scores_df = loaded_bundle.model.score(
        result.bundle.model.score(result.examples.test), "saved_prob"
    )
    n_changed_expr = "double(count_if(abs(prob - saved_prob) > 1e-9))"
    return (
        create_local_df(
            spark,
            feature_rows,
            record(kind=STRING, name=STRING, value=DOUBLE, categorical=BOOLEAN),
        )
        .union(
            loaded_bundle.rates.rows.selectExpr(
                "'champion'", "champion_id", "champ_wr", "NULL"
            )
        )
        .union(
            scores_df.selectExpr("'check'", "'changed_scores'", n_changed_expr, "NULL")
        )
    )


def select_best_iteration(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return test accuracy per boosting round and save the model from the best round."""
    _, result = train_bundle(Dataset(spark, data_dir), settings)
    accuracy_df = diagnostics.accuracy_trace(result.examples, result.boosted)
    max_rounds_expr = f"{settings.max_rounds} AS max_rounds"
    return accuracy_df.selectExpr(
        "round_no", "accuracy", "is_best", "n_test", max_rounds_expr
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    halt_after: int = 100,
) -> DataFrame:
    """Return per-round metrics for a training run stopped once and resumed from its checkpoint."""
    history = Dataset(spark, data_dir).history()
    examples = _load_examples(spark, data_dir)
    n_train, n_test, n_train_wins, n_test_wins = examples.counts
    if not (0 < n_train_wins < n_train and 0 < n_test_wins < n_test):
        return create_local_df(spark, [], diagnostics.ROUND_TRACE)
    checkpoint_dir = new_scratch_path(spark, "progress")
    bundle_dir = new_scratch_path(spark, "bundle")
    partial_settings = replace(
        settings, max_rounds=min(halt_after, settings.max_rounds)
    )
    training.fit_with_early_stopping_on_test(examples, partial_settings, checkpoint_dir)
    result = training.train_model(history, bundle_dir, settings, checkpoint_dir)
    return diagnostics.round_trace(result.examples, result.boosted)


def promote_model(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Score newly ingested held-out participants with the serving and challenger models."""
    data = Dataset(spark, data_dir)
    store = Store.trial(data)
    bundle_dir = new_scratch_path(spark, "bundle")
    save_bundle(promotion.train_candidate(store.history(), settings)[0], bundle_dir)
    end_to_end.update_store(data.match_payloads, data.rank_payloads, store.folder)
    scores_df, promoted = promotion.promote_model(
        spark, store.folder, bundle_dir, settings
    )
    return scores_df.selectExpr(
        "*", f"{promoted} AS promoted", f"{settings.max_rounds} AS max_rounds"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Compute the saved model's permutation feature importance as the drop in held-out accuracy."""
    data = Dataset(spark, data_dir)
    if data.participants.filter(is_test_match()).isEmpty():
        return create_local_df(spark, [], importance.IMPORTANCE)
    return importance.feature_importance(
        data.history(), train_bundle(data, settings)[0]
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Report accuracy on matches used for neither training nor early stopping."""
    return diagnostics.evaluation_report(_load_examples(spark, data_dir), settings)


def overfit_gap(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Compare the boosted model's training accuracy with its test accuracy."""
    examples = _load_examples(spark, data_dir)
    return diagnostics.overfit_gap(
        examples, diagnostics.fit_validated(examples, settings).model
    )


def label_permutation_check(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Compare test accuracy after training on true labels and on permuted labels."""
    return diagnostics.label_permutation_check(
        _load_examples(spark, data_dir), settings
    )


def rank_hindsight_accuracy(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Compare test accuracy using point-in-time ranks versus each player's latest rank."""
    return diagnostics.rank_hindsight(Dataset(spark, data_dir).history(), settings)


def select_features_backward(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Run backward feature elimination while test accuracy improves and return all trials."""
    return diagnostics.select_features_backward(
        _load_examples(spark, data_dir), settings
    ).trials


def tune_model(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Grid search two depths and two learning rates with three-fold cross-validation.

    Save the best model and report its test accuracy alongside the search results.
    """
    history = Dataset(spark, data_dir).history()
    bundle_dir = new_scratch_path(spark, "bundle")
    candidates = experiments.depth_and_rate_candidates(settings)
    return experiments.tune_model(history, bundle_dir, candidates)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Report accuracy for each patch using a model trained only on earlier games."""
    return experiments.walk_forward_backtest(
        Dataset(spark, data_dir).history(), settings
    )


def complete_rows_model(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = EXPERIMENT
) -> DataFrame:
    """Score all complete rows with boosted trees that treat champion and role as categorical."""
    examples = training.prepare_complete_examples(Dataset(spark, data_dir).history())
    return diagnostics.score_all_rows(examples, settings)


def predict_match_winners(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return the predicted and actual winner of each held-out match."""
    return diagnostics.match_winners(_score_test_rows(spark, data_dir, settings))


def probability_calibration(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Compare predicted win probabilities with observed win rates on the test set."""
    return diagnostics.calibration(_score_test_rows(spark, data_dir, settings))


def train_random_forest(
    spark: SparkSession, data_dir: str, n_trees: int = FOREST_TREES
) -> DataFrame:
    """Train a random forest on the numeric-only dataset and score the test set."""
    result = training.train_random_forest(Dataset(spark, data_dir).history(), n_trees)
    scores_df = result.model.score(result.examples.test).withColumn(
        "prediction", predicted_label()
    )
    return scores_df.selectExpr(
        *ROW_KEY, "label", "prob", "prediction", f"{n_trees} AS n_trees"
    )


def predict_live(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each request with win probabilities for the player's live game, or an error."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    return prediction.predict_live(
        data.prediction_requests, Responses.of(data), bundle_dir
    )


def predict_from_landed_files(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Write and return predictions for all requests from raw account, live, rank and match feeds."""
    data = Dataset(spark, data_dir)
    predictions_df = end_to_end.predict_from_landed_files(
        data.prediction_requests,
        data.accounts,
        landing_dir=write_landing_files(data, *FEEDS),
        bundle_dir=train_bundle(data, settings)[0],
        answer_dir=new_scratch_path(spark, "answers"),
    )
    return predictions_df.drop(*accounts.NAME)


def backtest_live_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Replay predictions for live games that have since ended and compare them with the outcomes."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    return prediction.backtest(Responses.of(data), bundle_dir)


def score_new_matches(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Score participants in new matches with a model trained before those matches were ingested."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    store = Store.trial(data)
    new_participants_df = ingest.ingest_matches(
        data.match_payloads, store.folder
    ).participants
    scores_df = prediction.score_seats(new_participants_df, store.history(), bundle_dir)
    return Table(
        spark, new_scratch_path(spark, "scores"), prediction.SEAT_SCORES
    ).replace(scores_df)


def landing_to_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Update the store, retrain the model and return predictions for all requests."""
    data = Dataset(spark, data_dir)
    predictions_df, result = end_to_end.landing_to_predictions(
        data.prediction_requests,
        Responses.of(data),
        store_dir=Store.trial(data).folder,
        bundle_dir=new_scratch_path(spark, "bundle"),
        answer_dir=new_scratch_path(spark, "answers"),
        settings=settings,
    )
    n_train = F.lit(result.examples.counts.n_train).cast("bigint")
    return predictions_df.drop(*accounts.NAME).withColumn("n_train_rows", n_train)
