"""Streaming inference: log features, score incoming rosters and respond to prediction requests.

Ranks, form and the model are snapshotted once at stream startup, so each micro-batch needs only
a few lookups. Restart the stream to refresh them; it resumes from its checkpoint.
See :mod:`matchcast.streaming.fresh_scores` for scoring with streaming rank and match updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchcast.models.bundle import load_bundle
from matchcast.operators.joins import Bounded, filter_by_keys
from matchcast.plans import live, prediction
from matchcast.plans.accounts import NAME
from matchcast.plans.model_data import FEATURE_SCHEMA
from matchcast.schemas import DOUBLE, FETCH, INT, LONG, STRING, record
from matchcast.sources.scratch import materialize_to_parquet
from matchcast.sources.spec import LAST_FETCH, TableSpec
from matchcast.sources.table import ProgressMarkers, Table
from matchcast.streaming.runner import StreamConfig


def _enrich_polls(
    polls_df: DataFrame, batch_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Join poll participants to their profiles, shuffling only the profiles the batch needs."""
    batch_profiles_df = filter_by_keys(
        profiles_df, batch_df.selectExpr("explode(participants.puuid) AS puuid")
    )
    return live.enrich_participants(live.explode_rosters(polls_df), batch_profiles_df)


class FeatureLog:
    """Model features for every fetched roster, including those superseded by later polls."""

    SEAT = record(fetch_id=LONG, seat=INT, match_id=STRING, puuid=STRING, team_id=INT)
    SPEC = TableSpec(
        record(SEAT, FEATURE_SCHEMA), ("fetch_id", "seat"), looked_up_by="fetch_id"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = Table(spark, output_dir, self.SPEC)

    def follow(
        self,
        live_games: DataFrame,
        profiles_df: DataFrame,
        rates: Bounded,
        schedule: StreamConfig,
    ) -> StreamingQuery:
        """Log a stream of polls, given ``player_profiles`` and the champion rates."""
        profiles_df = materialize_to_parquet(profiles_df, "profiles")

        def process_batch(batch_df: DataFrame, marks: ProgressMarkers) -> None:
            polls_df = live.extract_rosters(batch_df).dropDuplicates(["fetch_id"])
            polls_df = self.table.absent(
                polls_df, ["fetch_id"], among=batch_df.select("fetch_id")
            )
            participants_df = _enrich_polls(polls_df, batch_df, profiles_df)
            self.table.append(
                live.build_serving_features(participants_df, rates), marks
            )

        return schedule.start(live_games, process_batch)

    def read(self) -> DataFrame:
        """Return one feature row per fetch and participant slot."""
        return self.table.read()


class LivePredictions:
    """Predictions for the latest roster of each live game."""

    SPEC = TableSpec(
        record(
            record(match_id=STRING),
            FETCH,
            n_seats=INT,
            blue_team=DOUBLE,
            red_team=DOUBLE,
        ),
        ("match_id",),
        LAST_FETCH,
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = Table(spark, output_dir, self.SPEC)

    def follow(
        self,
        live_games: DataFrame,
        profiles_df: DataFrame,
        bundle_dir: str,
        schedule: StreamConfig,
    ) -> StreamingQuery:
        """Score streamed polls with a saved model bundle and ``build_player_profiles`` output."""
        bundle = load_bundle(self.table.spark, bundle_dir)
        profiles_df = materialize_to_parquet(profiles_df, "profiles")

        def process_batch(batch_df: DataFrame, marks: ProgressMarkers) -> None:
            polls_df = live.get_latest_rosters(batch_df)
            participants_df = _enrich_polls(polls_df, batch_df, profiles_df)
            scores_df = prediction.score_rosters(participants_df, bundle).drop(
                "match_id"
            )
            roster_sizes_df = polls_df.selectExpr(
                "*", "array_size(participants) AS n_seats"
            )
            self.table.offer(roster_sizes_df.join(scores_df, "fetch_id", "left"), marks)

        return schedule.start(live_games, process_batch)

    def read(self) -> DataFrame:
        """Return one prediction per game, excluding games whose latest roster is empty."""
        return self.table.read().filter("n_seats > 0").drop("fetched_ts")


class PredictionResponses:
    """Responses to prediction requests, written once even if a request is redelivered."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = Table(spark, output_dir, prediction.ANSWERS)

    def follow(
        self,
        requests: DataFrame,
        responses: prediction.Responses,
        bundle_dir: str,
        schedule: StreamConfig,
    ) -> StreamingQuery:
        """Serve streamed requests with a saved model bundle. All live games are scored up front."""
        bundle = load_bundle(self.table.spark, bundle_dir)
        participants_df = live.explode_rosters(
            live.get_latest_rosters(responses.live_games)
        )
        profiles_df = live.build_player_profiles(
            responses.rank_payloads, responses.match_payloads
        )
        scores_df = prediction.score_rosters(
            live.enrich_participants(participants_df, profiles_df), bundle
        )
        games_df = live.build_live_game_lookup(responses.accounts, responses.live_games)
        score_lookup_df = materialize_to_parquet(
            prediction.with_scores(games_df, scores_df), "scores-by-name"
        )

        def process_batch(batch_df: DataFrame, marks: ProgressMarkers) -> None:
            pending_df = self.table.absent(
                batch_df.distinct(), among=batch_df.select("request_id")
            )
            batch_scores_df = filter_by_keys(score_lookup_df, batch_df.select(NAME))
            self.table.append(live.resolve_requests(pending_df, batch_scores_df), marks)

        return schedule.start(requests, process_batch)

    def read(self) -> DataFrame:
        """Return one response per request."""
        return self.table.read()
