"""Queries that build training features and model datasets from stored matches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions.encodings import WIN
from matchcast.models.training import fit_encoder
from matchcast.plans import end_to_end, features, ingest, model_data, refresh
from matchcast.session import run_concurrently
from matchcast.sources.dataset import Dataset
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.store import Store
from matchcast.sources.table import Table


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant with the match timestamp and their rank as of that time."""
    return features.build_training_table(Dataset(spark, data_dir).history())


def training_table_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table using each player's latest rank, even if it postdates the game."""
    return features.build_training_table(
        Dataset(spark, data_dir).history()._replace(latest_rank=True)
    )


def rolling_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game sequence with the previous result and pre-game rolling win rate."""
    data = Dataset(spark, data_dir)
    return features.rolling_winrate(data.participants, data.ranked_matches)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's team with the enemy on pre-match league points, rank and win rate."""
    return features.training_features(Dataset(spark, data_dir).history())


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric-only features from training rows with no nulls."""
    return features.numeric_features(Dataset(spark, data_dir).history())


def split_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match to the train or test split."""
    return model_data.split_by_match(Dataset(spark, data_dir).participants)


def split_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each participant to the test, validation or fit split."""
    return model_data.split_validation_rows(Dataset(spark, data_dir).participants)


def split_validation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign participants to the test, validation or fit split, keeping each match in one split."""
    return model_data.split_validation_rows(
        Dataset(spark, data_dir).participants, by_match=True
    )


def champion_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion win rates on the train split, save them for serving and read them back."""
    table = Table(
        spark, new_scratch_path(spark, "champion-rates"), model_data.CHAMPION_RATES
    )
    return table.replace(
        model_data.champion_rates(Dataset(spark, data_dir).participants)
    )


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, the 20 model features and the label for each participant."""
    return model_data.model_dataset(Dataset(spark, data_dir).history()).drop("team_id")


def numeric_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric-only model dataset from training rows with no nulls."""
    return model_data.build_complete_rows_dataset(
        Dataset(spark, data_dir).history()
    ).drop("team_id")


def complete_rows_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dataset from rows with no nulls, treating champion and role as categorical."""
    history = Dataset(spark, data_dir).history()
    return model_data.build_complete_rows_dataset(history, categorical=True).drop(
        "team_id"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each model dataset row as a numeric feature array and a binary label."""
    history = Dataset(spark, data_dir).history()
    jobs = [
        partial(fit_encoder, history.participants),
        partial(model_data.model_dataset, history),
    ]
    encoder, model_df = run_concurrently(spark, jobs)
    encoded_df = encoder.with_array(model_df)
    return encoded_df.selectExpr(
        *model_data.ROW_KEY, "split", "features", f"int(label = '{WIN}') label"
    )


def landing_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed matches, backfill missing ranks and return the feature table."""
    data = Dataset(spark, data_dir)
    output_dirs = Store.trial(data).folder, new_scratch_path(spark, "features")
    features_df = end_to_end.landing_to_features(
        data.match_payloads, data.rank_payloads, *output_dirs
    )
    return features_df.select(
        "match_id",
        "puuid",
        "team_id",
        "win",
        "game_creation",
        "league_points",
        "winrate",
        "rank",
        *features.SIDE_FEATURES.names,
    )


def refresh_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table rows inserted or updated after ingesting the landed matches."""
    data = Dataset(spark, data_dir)
    store_dir = Store.trial(data).folder
    feature_dir = new_scratch_path(spark, "features")
    before_df = refresh.refresh_features(spark, store_dir, feature_dir)
    ingest.ingest_matches(data.match_payloads, store_dir)
    return refresh.describe_changes(
        before_df, refresh.refresh_features(spark, store_dir, feature_dir)
    )
