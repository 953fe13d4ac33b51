"""Point-in-time features for stored matches, using only player data from before each game.

Games and rank snapshots are unioned into one timeline per player, so the rank at game time and the
rolling win rate over previous games need only a single shuffle and sort. A second shuffle, by
match, compares the teams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import (
    to_category_string,
    fill_missing_win_rate,
    encode_position,
    encode_rank,
)
from matchcast.functions.splits import SEED
from matchcast.functions.times import MILLIS_PER_SECOND
from matchcast.game import FORM_GAMES
from matchcast.operators.joins import join_lookup, filter_by_keys
from matchcast.operators.sides import PLAYER_STRENGTHS, StrengthFeature, compare_sides
from matchcast.operators.skew import (
    find_skewed_columns,
    get_sample_fraction,
    max_rows_per_slice,
)
from matchcast.operators.timeline import Timeline, forward_fill
from matchcast.schemas import DOUBLE, INT, LONG, PLAYER_RANKS, STANDING, STRING, record
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.literals import create_empty_df
from matchcast.sources.scratch import materialize_to_parquet

PARTICIPANT_SCHEMA = record(
    match_id=STRING,
    team_id=INT,
    puuid=STRING,
    win=INT,
    champion_id=STRING,
    team_position=STRING,
)
TRAINING_COLUMNS = (*PARTICIPANT_SCHEMA.names, *STANDING.names, "game_creation")
PLAYER_FEATURES = record(
    PARTICIPANT_SCHEMA, STANDING, game_creation=LONG, winrate=DOUBLE, rank=INT
)
SIDE_FEATURES = record(
    team_avg_points=DOUBLE,
    enemy_avg_points=DOUBLE,
    lp_diff=DOUBLE,
    team_avg_rank=DOUBLE,
    enemy_avg_rank=DOUBLE,
    team_avg_wr=DOUBLE,
    enemy_avg_wr=DOUBLE,
    rank_diff=DOUBLE,
    winrate_diff=DOUBLE,
)
TRAINING_FEATURES = record(PLAYER_FEATURES, SIDE_FEATURES)

# Games with no match row have no timestamp and sort after all of a player's other games.
GAME_TIME = f"coalesce(game_creation, {2**63 - 1})"
_EVENT_ORDER = ("at", "match_id")


class PlayerTimelines:
    """Every player's stored games and rank snapshots, in chronological order."""

    def __init__(self, history: HistoryTables):
        history = history._replace(
            participants=history.participants.selectExpr(PARTICIPANT_SCHEMA.names)
        )
        skewed_columns, sample = _detect_skewed_keys(history)
        self._timeline = Timeline(
            "puuid",
            _EVENT_ORDER,
            _select_event_keys(sample) if "puuid" in skewed_columns else None,
        )
        participants = self._timeline.mark(history.participants)
        self._games = self._timeline.assign(_game_events(participants, history.matches))
        self._snapshots = _snapshot_events(history)
        self._has_crowded_match = "match_id" in skewed_columns

    def ranked_seats(self) -> DataFrame:
        """Return each participant with the game time and their latest rank snapshot as of that time."""
        return self._timeline.own_rows(self._with_rank(self._games))

    def ordered_seats(self, n_games: int = FORM_GAMES) -> DataFrame:
        """Return each participant with their game sequence number, previous result and rolling win rate."""
        timeline = self._timeline
        participants = self._with_form(
            timeline.carry_last(self._games, n_games), n_games
        )
        participants = participants.withColumn(
            "previous_win", F.lag("win").over(timeline.window)
        )
        return timeline.own_rows(
            timeline.with_row_number(participants, self._games, "game_seq")
        )

    def rated_seats(self, n_games: int = FORM_GAMES) -> DataFrame:
        """Return each participant with their pre-game rank and win rate, and categoricals as strings."""
        participants = self._with_rank(self._timeline.carry_last(self._games, n_games))
        participants = self._timeline.own_rows(self._with_form(participants, n_games))
        encoded = {
            name: to_category_string(name) for name in ("champion_id", "team_position")
        }
        encoded["rank"] = encode_rank()
        return participants.withColumns(encoded).selectExpr(PLAYER_FEATURES.names)

    def complete_seats(
        self, n_games: int = FORM_GAMES, categorical: bool = False
    ) -> DataFrame:
        """Like :meth:`rated_seats`, but drop rows with any null before computing the win rate.

        Champion and role are numeric by default, or strings if ``categorical`` is set.
        """
        complete_df = self._with_rank(self._games).dropna(subset=TRAINING_COLUMNS)
        participants = self._with_form(
            self._timeline.carry_last(complete_df, n_games), n_games
        )
        string_columns = {"champion_id": to_category_string("champion_id")}
        encoded = (
            string_columns if categorical else {"team_position": encode_position()}
        )
        encoded["rank"] = encode_rank()
        return (
            self._timeline.own_rows(participants)
            .withColumns(encoded)
            .selectExpr(PLAYER_FEATURES.names)
        )

    def compare_sides(
        self, participants: DataFrame, strengths: Sequence[StrengthFeature]
    ) -> DataFrame:
        """Add the team and enemy means for each match, handling ``match_id`` skew if detected."""
        return compare_sides(
            participants, "match_id", "puuid", strengths, self._has_crowded_match
        )

    def _with_rank(self, games: DataFrame) -> DataFrame:
        timeline = self._timeline
        snapshots = timeline.carry_last(timeline.assign(self._snapshots), 1)
        return (
            games.unionByName(snapshots, allowMissingColumns=True)
            .withColumn("snapshot", forward_fill("snapshot", timeline.window))
            .filter("match_id IS NOT NULL")
            .withColumn("snapshot", F.expr("if(game_creation IS NULL, NULL, snapshot)"))
            .selectExpr(*games.columns, "snapshot.*")
        )

    def _with_form(self, games: DataFrame, n_games: int) -> DataFrame:
        lookback_window = self._timeline.window.rowsBetween(-n_games, -1)
        return games.withColumn(
            "winrate", fill_missing_win_rate(F.avg("win").over(lookback_window))
        )


def _detect_skewed_keys(history: HistoryTables) -> tuple[set[str], HistoryTables]:
    """Return which of ``puuid`` and ``match_id`` are skewed, and the history sample used to check."""
    participants = history.participants
    snapshots = history.ranks
    spark = history.ranks.sparkSession
    n_events = participants.unionByName(snapshots, allowMissingColumns=True).count()
    if n_events <= max_rows_per_slice(spark, n_events):
        return set(), history
    fraction = get_sample_fraction(spark, n_events)
    participants = participants.sample(fraction, SEED)
    snapshots = snapshots.sample(fraction, SEED)
    skewed_columns = find_skewed_columns(
        participants.unionByName(snapshots, allowMissingColumns=True),
        ["puuid", "match_id"],
    )
    return skewed_columns, history._replace(participants=participants, ranks=snapshots)


def _select_event_keys(sample: HistoryTables) -> DataFrame:
    participants = materialize_to_parquet(
        sample.participants.select("puuid", "match_id"), "sampled-seats"
    )
    games = _game_events(
        participants, filter_by_keys(sample.matches, participants.select("match_id"))
    )
    return games.select("puuid", *_EVENT_ORDER).union(
        _snapshot_events(sample).select("puuid", *_EVENT_ORDER)
    )


def _game_events(participants: DataFrame, matches: DataFrame) -> DataFrame:
    games = join_lookup(
        participants,
        matches.select("match_id", "game_creation", "game_version"),
        ["match_id"],
    )
    return games.selectExpr("*", f"{GAME_TIME} AS at")


def _snapshot_events(history: HistoryTables) -> DataFrame:
    """Convert rank snapshots to events. A null match id sorts them before games at the same timestamp."""
    return history.ranks.selectExpr(
        "puuid",
        f"snapshot_ts * {1 if history.latest_rank else MILLIS_PER_SECOND} AS at",
        "string(NULL) AS match_id",
        f"struct({', '.join(STANDING.names)}, snapshot_ts) AS snapshot",
    )


def build_training_table(history: HistoryTables) -> DataFrame:
    """Return each participant with the match time and their rank as of that time."""
    return PlayerTimelines(history).ranked_seats().selectExpr(*TRAINING_COLUMNS)


def rolling_winrate(
    participants: DataFrame, matches: DataFrame, n_games: int = FORM_GAMES
) -> DataFrame:
    """Return each player's games with a sequence number, previous result and pre-game rolling win rate."""
    history = HistoryTables(
        participants, matches, create_empty_df(participants.sparkSession, PLAYER_RANKS)
    )
    return (
        PlayerTimelines(history)
        .ordered_seats(n_games)
        .select(
            "match_id", "puuid", "game_creation", "game_seq", "previous_win", "winrate"
        )
    )


def training_features(history: HistoryTables) -> DataFrame:
    """Compare each player's team with the enemy on points, rank and win rate before every match."""
    timelines = PlayerTimelines(history)
    features = timelines.compare_sides(timelines.rated_seats(), PLAYER_STRENGTHS)
    return features.selectExpr(TRAINING_FEATURES.names)


def numeric_features(history: HistoryTables) -> DataFrame:
    """Build the training features from complete rows only, with numeric role and champion columns."""
    timelines = PlayerTimelines(history)
    features = timelines.compare_sides(timelines.complete_seats(), PLAYER_STRENGTHS)
    return features.selectExpr(TRAINING_FEATURES.names)
