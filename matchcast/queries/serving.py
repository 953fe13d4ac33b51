"""Serving queries that need no fitted model: request resolution, live games and their features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.models.bundle import load_metadata, save_metadata
from matchcast.plans import accounts, form, live, model_data
from matchcast.schemas import FETCH_ORDER
from matchcast.sources.dataset import Dataset
from matchcast.sources.scratch import new_scratch_path

# Another model's input columns: a reordered subset of our features, plus one we do not compute.
OTHER_MODEL_COLUMNS = (
    "champ_wr",
    "rank_diff",
    "team_position",
    "mastery",
    "champion_id",
    "winrate",
)


def _get_live_participants(data: Dataset) -> DataFrame:
    return live.explode_rosters(live.get_latest_rosters(data.live_games))


def _get_enriched_participants(data: Dataset) -> DataFrame:
    profiles = live.build_player_profiles(data.rank_payloads, data.match_payloads)
    return live.enrich_participants(_get_live_participants(data), profiles)


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the player name in each prediction request to a player ID."""
    data = Dataset(spark, data_dir)
    return accounts.resolve_names(data.prediction_requests.distinct(), data.accounts)


def resolve_live_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction request with the player's live game, or the reason none was found."""
    data = Dataset(spark, data_dir)
    game_lookup = live.build_live_game_lookup(data.accounts, data.live_games)
    return live.resolve_requests(data.prediction_requests, game_lookup).drop(
        *accounts.NAME
    )


def recent_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win rate over their last 10 matches across all queues."""
    data = Dataset(spark, data_dir)
    return form.compute_recent_winrate(data.match_payloads, data.players)


def train_serve_form_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each player's all-queue and ranked-only recent win rates."""
    return form.compute_form_gap(Dataset(spark, data_dir).match_payloads)


def enrich_live_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live participant with their current rank and recent win rate."""
    return _get_enriched_participants(Dataset(spark, data_dir)).drop(*FETCH_ORDER)


def replay_live_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live participant with their rank and recent win rate as of roster fetch time."""
    data = Dataset(spark, data_dir)
    rosters_df = live.get_latest_rosters(data.live_games)
    return live.enrich_participants_as_of(
        rosters_df, data.rank_payloads, data.match_payloads
    ).drop(*FETCH_ORDER)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20 model features for each live participant."""
    data = Dataset(spark, data_dir)
    champion_rates = model_data.rate_lookup(
        model_data.champion_rates(data.participants)
    )
    return live.build_serving_features(
        _get_enriched_participants(data), champion_rates
    ).drop(*FETCH_ORDER)


def align_feature_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = OTHER_MODEL_COLUMNS
) -> DataFrame:
    """Align the serving features with the ``columns`` saved in another model's metadata."""
    model_dir = new_scratch_path(spark, "other-model")
    save_metadata(
        spark, model_dir, columns, [c for c in columns if c in model_data.CATEGORICAL]
    )
    saved_columns = load_metadata(spark, model_dir)["feature_columns"]
    return live.align_features(
        serving_features(spark, data_dir), saved_columns, ["match_id", "seat"]
    )


def team_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate team win probabilities per live game, using champion win rates in place of a model."""
    data = Dataset(spark, data_dir)
    champion_rates = model_data.rate_lookup(
        model_data.aggregate_champion_stats(data.participants)
    )
    participants_df = model_data.with_champion_rate(
        _get_live_participants(data), champion_rates
    )
    return live.aggregate_team_probabilities(
        participants_df.withColumnRenamed("champ_wr", "prob")
    )
