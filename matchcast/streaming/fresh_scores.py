"""Score every live game poll using point-in-time ranks and recent form.

Rosters, ranks and matches can arrive in any order. Each micro-batch scores its own polls and
rescores stored polls for whose players it contains data fetched at or before the poll time.
Ranks and match results are keyed by player, so reads are pruned to the players in those polls.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast.game import FORM_GAMES
from matchcast.models.bundle import ModelBundle, load_bundle
from matchcast.operators.joins import Bounded, join_lookup, filter_by_keys
from matchcast.operators.keyed import latest, top_per_key
from matchcast.plans import form, live, prediction, ranks
from matchcast.schemas import (
    FETCH,
    FETCH_ORDER,
    BOOLEAN,
    LIVE_PARTICIPANTS,
    LONG,
    STANDING,
    STRING,
    record,
)
from matchcast.session import run_concurrently
from matchcast.sources.scratch import checkpoint
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import ProgressMarkers, Table
from matchcast.streaming.runner import StreamConfig
from matchcast.streaming.views import GameDocuments

_POLLS_SPEC = TableSpec(
    record(FETCH, match_id=STRING, participants=LIVE_PARTICIPANTS), ("fetch_id",)
)
_ANSWERS, _PLAYED = (
    TableSpec(
        record(FETCH, event_schema, puuid=STRING),
        ("puuid", event_key),
        looked_up_by="puuid",
        spread=True,
    )
    for event_schema, event_key in [
        (record(standing=STANDING), "fetch_id"),
        (
            record(match_id=STRING, game_creation=LONG, won=BOOLEAN, counts=BOOLEAN),
            "match_id",
        ),
    ]
)
_SCORES_SPEC = TableSpec(
    record(
        record(fetch_id=LONG, match_id=STRING, fetched_ts=LONG), prediction.SIDE_FIGURES
    ),
    ("fetch_id",),
)


class PollPredictions:
    """Predictions for every poll with a non-empty roster, and the responses they are based on."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.scores = Table(spark, f"{output_dir}/scores", _SCORES_SPEC)
        self.polls = Table(spark, f"{output_dir}/polls", _POLLS_SPEC)
        self.answers = Table(spark, f"{output_dir}/answers", _ANSWERS)
        self.played = Table(spark, f"{output_dir}/played", _PLAYED)
        self.games = GameDocuments(spark, f"{output_dir}/games")

    def follow(
        self,
        live_games: DataFrame,
        rank_payloads: DataFrame,
        match_payloads: DataFrame,
        bundle_dir: str,
        schedule: StreamConfig,
    ) -> StreamingQuery:
        """Start a query that consumes the three streams and scores with a saved model bundle."""
        feeds = {"live": live_games, "rank": rank_payloads, "match": match_payloads}
        tagged_dfs = [
            df.select(F.struct("*").alias(name)) for name, df in feeds.items()
        ]
        stream_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        bundle = load_bundle(self.scores.spark, bundle_dir)
        return schedule.start(stream_df, partial(self._apply, bundle))

    def read(self) -> DataFrame:
        """Return one prediction per poll."""
        return self.scores.read()

    def _apply(
        self, bundle: ModelBundle, batch_df: DataFrame, marks: ProgressMarkers
    ) -> None:
        """Process a micro-batch.

        Documents are written last, so that a replay either finds the scores committed or computes
        the same changes.
        """

        def select_feed(name: str) -> DataFrame:
            return batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")

        polls_df = live.extract_rosters(select_feed("live")).filter(
            "array_size(participants) > 0"
        )
        polls_df = polls_df.select(self.polls.columns).dropDuplicates(["fetch_id"])
        ranks_df = ranks.parse_rank_responses(select_feed("rank")).select(
            self.answers.columns
        )
        ranks_df = ranks_df.dropDuplicates(["fetch_id"])
        changes = self.games.changes(select_feed("match"))
        results_df = form.explode_player_games(changes.rows).withColumnRenamed(
            "is_new", "counts"
        )
        updates_df = results_df.select("puuid", "fetched_ts").union(
            ranks_df.select("puuid", "fetched_ts")
        )

        def get_pending_polls() -> DataFrame:
            return checkpoint(
                polls_df.union(self._outdated_by(updates_df)).dropDuplicates(
                    ["fetch_id"]
                )
            )

        jobs = [
            get_pending_polls,
            partial(self.answers.offer, ranks_df, marks),
            partial(
                self.played.offer,
                latest(results_df, self.played.key, ["counts"]),
                marks,
            ),
        ]
        pending_df, *_ = run_concurrently(batch_df.sparkSession, jobs)
        if not pending_df.isEmpty():
            scores_df = prediction.score_rosters(
                self._seats_as_known(pending_df), bundle
            )
            self.scores.offer(
                scores_df.join(pending_df.select(FETCH.names), "fetch_id"), marks
            )
        jobs = [
            partial(self.polls.offer, polls_df, marks),
            partial(self.games.apply, changes, marks),
        ]
        run_concurrently(batch_df.sparkSession, jobs)

    def _seats_as_known(self, polls_df: DataFrame) -> DataFrame:
        """Enrich each poll's participants with their rank and form as of the poll time.

        Uses each player's events after their earliest poll, plus the latest few up to that poll.
        """
        participants_df = polls_df.selectExpr(
            "explode(participants.puuid) AS puuid", "fetched_ts"
        )
        cutoffs = Bounded.computed(
            participants_df.groupBy("puuid").agg(F.min("fetched_ts").alias("since"))
        )

        def prune_events(
            events_df: DataFrame, order_by: list[Column], lookback: int
        ) -> DataFrame:
            joined_df = join_lookup(
                events_df, cutoffs.broadcast_if_small(), ["puuid"], "inner"
            )
            prior_df = joined_df.filter("fetched_ts <= since")
            prior_df = top_per_key(
                prior_df, ["puuid"], order_by, lookback, "place"
            ).drop("place")
            return joined_df.filter("fetched_ts > since").union(prior_df)

        player_keys = cutoffs.only("puuid")
        latest_first = [F.desc(name) for name in FETCH_ORDER]
        ranks_df = prune_events(self.answers.read(player_keys), latest_first, 1)
        results_df = prune_events(
            self.played.read(player_keys).filter("counts"),
            form.newest_first(),
            FORM_GAMES,
        )
        array_exprs = "array(puuid) AS puuids", "array(won) AS results"
        games_df = results_df.selectExpr(
            "match_id", "fetch_id", "game_creation", live.AT_FETCH, *array_exprs
        )
        return live.seats_as_of(polls_df, ranks_df, games_df)

    def _outdated_by(self, updates_df: DataFrame) -> DataFrame:
        """Return stored polls invalidated by late-arriving updates. Older files are skipped."""
        cutoffs = Bounded.computed(
            updates_df.groupBy("puuid").agg(F.min("fetched_ts").alias("since"))
        )
        (earliest_ts,) = cutoffs.rows.agg(F.min("since")).first()
        recent_df = self.polls.read().filter(F.col("fetched_ts") >= earliest_ts)
        participants_df = recent_df.selectExpr(
            *FETCH.names, "explode(participants.puuid) AS puuid"
        )
        affected_df = join_lookup(
            participants_df, cutoffs.broadcast_if_small(), ["puuid"], "inner"
        )
        return filter_by_keys(
            recent_df, affected_df.filter("fetched_ts >= since").select("fetch_id")
        )
