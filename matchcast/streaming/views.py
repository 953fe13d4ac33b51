"""Results that streams keep current: ranks, form, champion rates, daily counts and game results.

Each view lives in a folder. ``follow`` starts the stream that maintains it, and ``read`` gives its
rows at any time, from any application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from matchcast.functions.times import MILLIS_PER_DAY, MILLIS_PER_SECOND, utc_date
from matchcast.game import FORM_GAMES
from matchcast.operators.joins import Bounded, filter_by_keys
from matchcast.operators.keyed import first_per_key
from matchcast.plans import documents, form, model_data, ranks
from matchcast.schemas import (
    DATE,
    FETCH,
    FETCH_ORDER,
    BOOLEAN,
    LONG,
    STANDING,
    STRING,
    record,
)
from matchcast.sources.scratch import checkpoint
from matchcast.sources.spec import FIRST_FETCH, LAST_FETCH, TableSpec
from matchcast.sources.table import ProgressMarkers, Table
from matchcast.streaming.runner import StreamConfig


class GameDocuments:
    """The canonical document for each match: its earliest fetch, regardless of arrival order."""

    SPEC = TableSpec(
        record(
            record(match_id=STRING),
            FETCH,
            game_creation=LONG,
            puuids=ArrayType(STRING),
            results=ArrayType(BOOLEAN),
        ),
        ("match_id",),
        FIRST_FETCH,
        looked_up_by="match_id",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SPEC)

    def changes(self, payloads: DataFrame) -> Bounded:
        """Return a batch's new documents, flagged ``is_new``, and the documents they replace."""
        changed_df = self.table.changes(form.select_game_documents(payloads))
        new_struct = f"struct({', '.join(changed_df.select('_old.*').columns)})"
        exploded_df = changed_df.selectExpr(
            "match_id", f"posexplode(array({new_struct}, _old)) AS (age, document)"
        )
        versions_df = exploded_df.dropna().selectExpr(
            "match_id", "document.*", "age = 0 AS is_new"
        )
        return Bounded.computed(versions_df.drop("_version"))

    def after(self, changes: Bounded) -> DataFrame:
        """Return all documents with the changes applied, without writing them."""
        changed_ids = Bounded(
            changes.rows.select("match_id"), changes.at_most
        ).broadcast_if_small()
        unchanged_df = self.table.read().join(changed_ids, "match_id", "left_anti")
        return unchanged_df.unionByName(changes.rows.filter("is_new").drop("is_new"))

    def apply(self, changes: Bounded, marks: ProgressMarkers) -> None:
        """Write the changes. Call this last, as replaced documents cannot be read afterwards."""
        self.table.offer(changes.rows.filter("is_new"), marks)


class CurrentRanks:
    """Each player's current rank, as used at serving time."""

    SPEC = TableSpec(
        record(record(puuid=STRING), FETCH, STANDING, is_default=BOOLEAN),
        ("puuid",),
        LAST_FETCH,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SPEC)

    def follow(
        self, rank_payloads: DataFrame, schedule: StreamConfig
    ) -> StreamingQuery:
        """Update the view from a stream of rank responses."""
        return schedule.start(rank_payloads, self._apply)

    def read(self) -> DataFrame:
        """Return one row per player, from their latest response."""
        return self.table.read().drop("fetch_id")

    def _apply(self, batch: DataFrame, marks: ProgressMarkers) -> None:
        latest_df = (
            ranks.get_latest_responses(batch)
            .withColumn("is_default", F.isnull("standing"))
            .withColumn("standing", ranks.standing_or_default())
        )
        self.table.offer(latest_df.select("*", "standing.*"), marks)


class RecentForm:
    """Each player's win rate over their latest games in any queue.

    Each row lists a player's latest games, and each batch is merged into the affected lists. An
    earlier fetch of a match can arrive late with a different roster and remove a game from a list,
    so lists hold ``reserve`` more games than the win rate needs. A player's list is backfilled from
    the stored documents only when that reserve is exhausted.
    """

    GAME = record(game_creation=LONG, match_id=STRING, won=BOOLEAN)
    LISTS = TableSpec(
        record(puuid=STRING, latest=ArrayType(GAME), unlisted=GAME),
        ("puuid",),
        looked_up_by="puuid",
    )

    def __init__(self, spark: SparkSession, path: str, reserve: int = FORM_GAMES):
        self.games = GameDocuments(spark, f"{path}/games")
        self.lists = Table(spark, f"{path}/lists", self.LISTS)
        self.length = FORM_GAMES + reserve

    def follow(
        self, match_payloads: DataFrame, schedule: StreamConfig
    ) -> StreamingQuery:
        """Update the view from a stream of match documents."""
        return schedule.start(match_payloads, self._apply)

    def read(self) -> DataFrame:
        """Return one row per player who appears in a document."""
        recent_df = self.lists.read().withColumn(
            "recent", F.slice("latest", 1, FORM_GAMES)
        )
        return recent_df.filter("size(recent) > 0").select(
            "puuid",
            F.size("recent").alias("n_games"),
            F.expr("recent[0].match_id AS latest_match_id"),
            form.win_share("recent").alias("winrate"),
        )

    def _apply(self, batch: DataFrame, marks: ProgressMarkers) -> None:
        changes = self.games.changes(batch)
        game_lists = checkpoint(self._folded(form.explode_player_games(changes.rows)))
        needs_backfill = f"size(latest) < {FORM_GAMES} AND unlisted IS NOT NULL"
        backfill_ids = Bounded.counted(
            game_lists.filter(needs_backfill).select("puuid")
        )
        if backfill_ids.at_most:
            games = form.explode_player_games(self.games.after(changes))
            backfill_games = games.join(
                backfill_ids.broadcast_if_small(), "puuid", "left_semi"
            )
            backfilled_df = backfill_ids.rows.join(
                self._newest(_select_game_columns(backfill_games)), "puuid", "left"
            )
            game_lists = game_lists.filter(f"NOT ({needs_backfill})").union(
                self._cut(backfilled_df, "NULL")
            )
        self.lists.offer(game_lists, marks)
        self.games.apply(changes, marks)

    def _folded(self, changed_games: DataFrame) -> DataFrame:
        """Merge changed games into the affected players' lists and return the updated lists."""
        stored_lists = checkpoint(self.lists.matching(changed_games))
        stored_games = stored_lists.selectExpr("puuid", "inline(latest)")
        retained_games = stored_games.join(
            changed_games.filter("NOT is_new"), ["puuid", "match_id"], "left_anti"
        )
        latest_games = self._newest(
            _select_game_columns(retained_games).union(
                _select_game_columns(changed_games.filter("is_new"))
            )
        )
        players = (
            changed_games.select("puuid")
            .distinct()
            .join(stored_lists.drop("latest"), "puuid", "left")
        )
        return self._cut(players.join(latest_games, "puuid", "left"), "unlisted")

    def _newest(self, games: DataFrame) -> DataFrame:
        latest_by_player = form.get_latest_games(games, self.length + 1).groupBy(
            "puuid"
        )
        sorted_games = F.sort_array(
            F.collect_list(F.struct(self.GAME.names)), asc=False
        )
        return latest_by_player.agg(sorted_games.alias("games"))

    def _cut(self, players: DataFrame, cutoff_expr: str) -> DataFrame:
        """Truncate lists to games after the latest unlisted game; older history may have gaps."""
        contiguous_games = f"filter(coalesce(games, array()), game -> coalesce(game > {cutoff_expr}, true))"
        return players.selectExpr(
            "puuid",
            f"slice({contiguous_games}, 1, {self.length}) AS latest",
            f"coalesce(get({contiguous_games}, {self.length}), {cutoff_expr}) AS unlisted",
        )


def _select_game_columns(games: DataFrame) -> DataFrame:
    return games.select("puuid", *RecentForm.GAME.names)


class ChampionWinRates:
    """Champion win rates as used in training. The state is two counters per champion."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, model_data.CHAMPION_RATES)

    def follow(self, participants: DataFrame, schedule: StreamConfig) -> StreamingQuery:
        """Aggregate a stream of newly stored participants, overwriting all rates on each batch."""
        rates = model_data.champion_rates(participants)
        return schedule.start(
            rates, lambda batch, _: self.table.replace(batch), mode="complete"
        )

    def read(self) -> DataFrame:
        """Return one row per champion."""
        return self.table.read()


class NewMatchCounts:
    """Counts of new ranked matches per game date, and of those fetched over a day later."""

    FOUND = TableSpec(
        record(record(match_id=STRING), FETCH, game_creation=LONG),
        ("match_id",),
        FIRST_FETCH,
        looked_up_by="match_id",
    )
    DAYS = TableSpec(record(game_day=DATE, n_new=LONG, n_late=LONG), ("game_day",))

    def __init__(self, spark: SparkSession, path: str):
        self.found = Table(spark, f"{path}/found", self.FOUND)
        self.days = Table(spark, f"{path}/days", self.DAYS)

    def follow(
        self, match_payloads: DataFrame, matches: DataFrame, schedule: StreamConfig
    ) -> StreamingQuery:
        """Count the streamed matches that are not already in ``matches``.

        An earlier fetch can move a match to another day, so each batch retracts its matches'
        previous counts and adds the updated ones. The counts are written first, while the rows to
        retract can still be read.
        """

        def process_batch(batch: DataFrame, marks: ProgressMarkers) -> None:
            match_ids = documents.select_match_ids(batch)
            storable_df = documents.get_first_storable_fetch(batch, "game_creation")
            new_matches = storable_df.join(
                filter_by_keys(matches, match_ids), "match_id", "left_anti"
            )
            previous_df = self.found.matching(match_ids)
            updated_df = first_per_key(
                new_matches.unionByName(previous_df), ["match_id"], FETCH_ORDER
            )
            counts = (
                self.days.read()
                .union(self._tally(updated_df, 1))
                .union(self._tally(previous_df, -1))
            )
            if not self.days.has_reached(marks):
                self.days.replace(
                    counts.groupBy("game_day").sum().toDF(*counts.columns), marks
                )
            self.found.offer(new_matches, marks)

        return schedule.start(match_payloads, process_batch)

    def read(self) -> DataFrame:
        """Return one row per day with at least one new match."""
        return self.days.read().filter("n_new > 0")

    @staticmethod
    def _tally(matches: DataFrame, weight: int) -> DataFrame:
        is_late = f"fetched_ts * {MILLIS_PER_SECOND} - game_creation > {MILLIS_PER_DAY}"
        return matches.select(
            utc_date("game_creation", MILLIS_PER_DAY).alias("game_day"),
            F.lit(weight).alias("n_new"),
            F.expr(f"if({is_late}, {weight}, 0) AS n_late"),
        )


class LiveResults:
    """Each watched live game, with its result once the finished match has arrived."""

    SPEC = TableSpec(
        record(
            game_id=LONG,
            watched_ts=LONG,
            result=record(fetched_ts=LONG, fetch_id=LONG, blue_won=BOOLEAN),
        ),
        ("game_id",),
        totals={"watched_ts": "min", "result": "min"},
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SPEC)

    def follow(
        self, live_games: DataFrame, match_payloads: DataFrame, schedule: StreamConfig
    ) -> StreamingQuery:
        """Merge the two streams on ``game_id``. Either side may arrive first, with any delay."""
        polls = live_games.selectExpr("game_id", "fetched_ts AS watched_ts").dropna()
        results = documents.extract_match_results(match_payloads).select(
            "game_id", F.struct(*FETCH_ORDER, "blue_won").alias("result")
        )

        def process_batch(batch: DataFrame, marks: ProgressMarkers) -> None:
            min_exprs = (F.min(name).alias(name) for name in self.SPEC.totals)
            self.table.offer(batch.groupBy("game_id").agg(*min_exprs), marks)

        return schedule.start(
            polls.unionByName(results, allowMissingColumns=True), process_batch
        )

    def read(self) -> DataFrame:
        """Return one row per watched game."""
        watched_df = self.table.read().filter("watched_ts IS NOT NULL")
        return watched_df.selectExpr(
            "game_id", "watched_ts", "result.fetched_ts AS result_ts", "result.blue_won"
        )
