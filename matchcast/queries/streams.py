"""Streaming queries. Each replays its full input in micro-batches and returns the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchcast.models.settings import BoostingConfig
from matchcast.plans import accounts, live, model_data
from matchcast.plans.prediction import Responses
from matchcast.queries.models import train_bundle
from matchcast.queries.store import denormalize_participants
from matchcast.session import run_concurrently
from matchcast.sources.dataset import Dataset
from matchcast.sources.json_lines import MATCH_FEED
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.store import MATCH_TABLES, Store
from matchcast.streaming import serving, store_updates, views
from matchcast.streaming.fresh_scores import PollPredictions
from matchcast.streaming.runner import (
    StreamConfig,
    replay,
    replay_lines,
    create_small_state_session,
)


def _run_once_schedule(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "stream-progress"))


def _prepare_store_and_stream(
    data: Dataset, feed: str, *tables: str
) -> tuple[Store, DataFrame]:
    """Return a temporary store and a stream of ``feed``, bucketing ``tables`` concurrently."""
    store = Store.trial(data)
    bucketing_jobs = [store.tables[name].bucket_adopted_rows for name in tables]
    return (
        store,
        run_concurrently(data.spark, [partial(replay, data, feed), *bucketing_jobs])[0],
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match payloads into the store and return all participants, denormalized."""
    store, payloads = _prepare_store_and_stream(
        Dataset(spark, data_dir), "match_payloads", *MATCH_TABLES
    )
    store_updates.stream_ingest(
        payloads, store.folder, _run_once_schedule(spark)
    ).awaitTermination()
    return denormalize_participants(store)


def stream_ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw match lines, including malformed ones, into a new store; return participants."""
    store = Store(spark, new_scratch_path(spark, "store"))
    lines = replay_lines(Dataset(spark, data_dir), MATCH_FEED)
    store_updates.stream_ingest_lines(
        lines, store.folder, _run_once_schedule(spark)
    ).awaitTermination()
    return denormalize_participants(store)


def stream_upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert players from streamed match payloads and return the player table."""
    store, payloads = _prepare_store_and_stream(
        Dataset(spark, data_dir), "match_payloads", "players"
    )
    store_updates.stream_players(
        payloads, store.folder, _run_once_schedule(spark)
    ).awaitTermination()
    return store.players.read()


def stream_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append snapshots from streamed rank responses and return the rank history."""
    store, payloads = _prepare_store_and_stream(
        Dataset(spark, data_dir), "rank_payloads", "player_ranks"
    )
    store_updates.stream_ranks(
        payloads, store.folder, _run_once_schedule(spark)
    ).awaitTermination()
    return store.player_ranks.read()


def stream_current_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's serving-time rank from streamed rank responses."""
    view = views.CurrentRanks(spark, new_scratch_path(spark, "current-ranks"))
    view.follow(
        replay(Dataset(spark, data_dir), "rank_payloads"), _run_once_schedule(spark)
    ).awaitTermination()
    return view.read()


def stream_recent_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win rate over their last 10 matches from streamed match payloads."""
    view = views.RecentForm(spark, new_scratch_path(spark, "recent-form"))
    view.follow(
        replay(Dataset(spark, data_dir), "match_payloads"), _run_once_schedule(spark)
    ).awaitTermination()
    return view.read()


def stream_champion_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion win rates on the training split from streamed participant rows."""
    participants = replay(
        Dataset(create_small_state_session(spark), data_dir), "participants"
    )
    view = views.ChampionWinRates(spark, new_scratch_path(spark, "champion-rates"))
    view.follow(participants, _run_once_schedule(spark)).awaitTermination()
    return view.read()


def stream_new_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new ranked matches per game date from streamed match payloads."""
    data = Dataset(spark, data_dir)
    view = views.NewMatchCounts(spark, new_scratch_path(spark, "new-matches"))
    payloads = replay(data, "match_payloads")
    view.follow(
        payloads, data.ranked_matches, _run_once_schedule(spark)
    ).awaitTermination()
    return view.read()


def stream_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each polled live game to its result from the match payload stream."""
    data = Dataset(spark, data_dir)
    view = views.LiveResults(spark, new_scratch_path(spark, "live-results"))
    polls = replay(data, "live_games")
    payloads = replay(data, "match_payloads")
    view.follow(polls, payloads, _run_once_schedule(spark)).awaitTermination()
    return view.read()


def stream_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the model features of every streamed roster and return the log."""
    data = Dataset(spark, data_dir)
    profiles = live.build_player_profiles(data.rank_payloads, data.match_payloads)
    champion_rates = model_data.rate_lookup(
        model_data.champion_rates(data.participants)
    )
    log = serving.FeatureLog(spark, new_scratch_path(spark, "feature-log"))
    log.follow(
        replay(data, "live_games"), profiles, champion_rates, _run_once_schedule(spark)
    ).awaitTermination()
    return log.read()


def stream_score(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train a model and return its prediction for each game's latest streamed roster."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    profiles = live.build_player_profiles(data.rank_payloads, data.match_payloads)
    scores = serving.LivePredictions(spark, new_scratch_path(spark, "live-scores"))
    scores.follow(
        replay(data, "live_games"), profiles, bundle_dir, _run_once_schedule(spark)
    ).awaitTermination()
    return scores.read()


def stream_score_fresh(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Score every streamed poll using the ranks and matches fetched as of the poll time."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    streams = [
        replay(data, name) for name in ("live_games", "rank_payloads", "match_payloads")
    ]
    scores = PollPredictions(spark, new_scratch_path(spark, "fresh-scores"))
    scores.follow(*streams, bundle_dir, _run_once_schedule(spark)).awaitTermination()
    return scores.read()


def stream_predict_requests(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train a model and return one response per streamed prediction request."""
    data = Dataset(spark, data_dir)
    bundle_dir, _ = train_bundle(data, settings)
    predictions = serving.PredictionResponses(spark, new_scratch_path(spark, "answers"))
    requests = replay(data, "prediction_requests")
    predictions.follow(
        requests, Responses.of(data), bundle_dir, _run_once_schedule(spark)
    ).awaitTermination()
    return predictions.read().drop(*accounts.NAME)
