"""Look up live games and build model serving features for their participants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import (
    to_category_string,
    fill_missing_win_rate,
    encode_rank,
)
from matchcast.functions.splits import SEED
from matchcast.functions.times import MILLIS_PER_SECOND
from matchcast.game import BLUE, DEFAULT_POSITION, FORM_GAMES, RED
from matchcast.operators.joins import Bounded, join_lookup
from matchcast.operators.keyed import latest
from matchcast.operators.sides import (
    ALL_STRENGTHS,
    compare_sides,
    team_mean_probability,
)
from matchcast.operators.skew import get_sample_fraction
from matchcast.operators.timeline import Timeline, forward_fill
from matchcast.plans import form, ranks
from matchcast.plans.accounts import NAME, directory
from matchcast.plans.model_data import FEATURES, with_champion_rate
from matchcast.schemas import FETCH_ORDER
from matchcast.sources.scratch import checkpoint

ACCOUNT_NOT_FOUND = "Account not found"
NOT_IN_GAME = "Player not in a live game"

# Identifier columns for a roster participant, passed through alongside the features.
SEAT_IDS = ("match_id", *FETCH_ORDER, "seat", "puuid", "team_id")
_SEAT_COLUMNS = (*SEAT_IDS, "champion_id", "team_position")

# Event time, in milliseconds, for records that take effect when they are fetched.
AT_FETCH = f"fetched_ts * {MILLIS_PER_SECOND} AS at"


def extract_rosters(live_games: DataFrame) -> DataFrame:
    """Return the polls with a non-null game ID, cast to a string ``match_id``."""
    valid_polls = live_games.filter("game_id IS NOT NULL")
    return valid_polls.selectExpr(
        "string(game_id) AS match_id", *FETCH_ORDER, "participants"
    )


def get_latest_rosters(live_games: DataFrame) -> DataFrame:
    """Return the latest roster for each game."""
    return latest(extract_rosters(live_games), ["match_id"], FETCH_ORDER)


def explode_rosters(rosters: DataFrame) -> DataFrame:
    """Explode rosters into one row per participant, with the 1-based array index as ``seat``."""
    return rosters.selectExpr(
        "*", "posexplode(participants) AS (pos, listing)"
    ).selectExpr(
        "match_id",
        *FETCH_ORDER,
        "pos + 1 AS seat",
        "listing.puuid",
        "listing.teamId AS team_id",
        "listing.championId AS champion_id",
        "listing.teamPosition AS team_position",
    )


def build_live_game_lookup(accounts: DataFrame, live_games: DataFrame) -> DataFrame:
    """Map each account name to its player and the latest current roster listing them, if any."""
    rosters = extract_rosters(live_games).withColumn(
        "participants", F.col("participants.puuid")
    )
    participants = latest(rosters, ["match_id"], FETCH_ORDER).select(
        F.explode("participants").alias("puuid"), "match_id", *FETCH_ORDER
    )
    latest_games = latest(participants, ["puuid"], FETCH_ORDER).select(
        "puuid", "match_id"
    )
    return join_lookup(
        directory(accounts).select(*NAME, "puuid"), latest_games, ["puuid"]
    )


def resolve_requests(requests: DataFrame, game_lookup: DataFrame) -> DataFrame:
    """Join requests to :func:`build_live_game_lookup` output, setting ``error`` if unresolved."""
    error = F.when(F.isnull("puuid"), ACCOUNT_NOT_FOUND).when(
        F.isnull("match_id"), NOT_IN_GAME
    )
    resolved = join_lookup(requests.distinct(), game_lookup, NAME)
    return resolved.selectExpr("request_id", *game_lookup.columns).withColumn(
        "error", error
    )


def build_player_profiles(
    rank_payloads: DataFrame, match_payloads: DataFrame, players: Bounded | None = None
) -> DataFrame:
    """Return each player's current ``standing`` and ``player_winrate``, where available.

    ``players`` is an optional best-effort filter: other players may still appear in the result.
    """
    games = form.explode_player_games(form.select_game_documents(match_payloads))
    if players is not None:
        games = players.sift(games)
        rank_payloads = players.sift(rank_payloads)
    standings = ranks.get_latest_responses(rank_payloads).select("puuid", "standing")
    win_rates = form.recent_form(games).selectExpr("puuid", "winrate AS player_winrate")
    return standings.join(win_rates, "puuid", "full")


def enrich_participants(participants: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add rank and recent win rate to :func:`explode_rosters` rows, with defaults if missing."""
    return _with_defaults(join_lookup(participants, profiles, ["puuid"]))


def enrich_participants_as_of(
    rosters: DataFrame, rank_payloads: DataFrame, match_payloads: DataFrame
) -> DataFrame:
    """Enrich like :func:`enrich_participants`, using only games finished by each roster's fetch."""
    games = form.select_game_documents(match_payloads, "game_duration")
    finished_games = games.selectExpr(
        "*", f"game_creation + {MILLIS_PER_SECOND}L * game_duration AS at"
    )
    return seats_as_of(
        rosters,
        ranks.parse_rank_responses(rank_payloads),
        finished_games.filter("at IS NOT NULL"),
    )


def seats_as_of(
    rosters: DataFrame,
    rank_responses: DataFrame,
    games: DataFrame,
    n_games: int = FORM_GAMES,
) -> DataFrame:
    """Return participants with their rank and recent win rate as of the roster's fetch time.

    ``games`` are match documents that take effect at event time ``at``. They are merged with
    ``rank_responses`` and the participants into one timeline per player. Games are ranked by start
    time rather than event time, so the win rate uses a running top-N (``n_games``) instead of the
    last N rows.
    """
    participants = Bounded.computed(explode_rosters(rosters))
    events = checkpoint(_build_live_events(participants, rank_responses, games))
    sample = events.sample(
        get_sample_fraction(events.sparkSession, events.count()), SEED
    )
    timeline = Timeline("puuid", ["at", "seat", "fetch_id"], sample)
    events = timeline.assign(events)
    events = (
        events.filter("seat IS NOT NULL")
        .union(
            timeline.carry_greatest(events.filter("game IS NOT NULL"), "game", n_games)
        )
        .union(timeline.carry_last(events.filter("answer IS NOT NULL"), 1))
        .withColumn("answer", forward_fill("answer", timeline.window))
    )
    participants = timeline.greatest_at(
        events, F.isnotnull("seat"), "game", n_games, "recent"
    )
    participants = timeline.own_rows(participants)
    profile_columns = {
        "standing": F.col("answer.standing"),
        "player_winrate": form.win_share("recent"),
    }
    return _with_defaults(participants.withColumns(profile_columns))


def _build_live_events(
    participants: Bounded, rank_responses: DataFrame, games: DataFrame
) -> DataFrame:
    """Union participants with their game and rank response events, with event time ``at``.

    Game and rank events have a null ``seat``, so they sort before participants with the same time.
    """
    game_events = form.explode_player_games(games).selectExpr(
        "puuid", "at", "fetch_id", "struct(game_creation, match_id, won) AS game"
    )
    rank_responses = rank_responses.selectExpr(
        "puuid", AT_FETCH, "fetch_id", "struct(standing) AS answer"
    )
    players = Bounded(participants.rows.select("puuid"), participants.at_most)
    history_events = players.sift(
        game_events.unionByName(rank_responses, allowMissingColumns=True)
    )
    return participants.rows.selectExpr("*", AT_FETCH).unionByName(
        history_events, allowMissingColumns=True
    )


def _with_defaults(participants: DataFrame) -> DataFrame:
    defaults = {
        "champion_id": to_category_string("champion_id"),
        "team_position": F.expr(
            f"coalesce(nullif(team_position, ''), '{DEFAULT_POSITION}')"
        ),
        "standing": ranks.standing_or_default(),
        "player_winrate": fill_missing_win_rate("player_winrate"),
    }
    return participants.withColumns(defaults).selectExpr(
        *_SEAT_COLUMNS, "standing.*", "player_winrate"
    )


def build_serving_features(enriched: DataFrame, rates: Bounded) -> DataFrame:
    """Build the 20 features, in training order, from enriched participants and champion ``rates``.

    Teams are compared within each fetch, whose participants all come from a single input row.
    """
    participants = enriched.withColumns(
        {"winrate": F.col("player_winrate"), "rank": encode_rank()}
    )
    participants = participants.withColumn(
        "poll", F.concat_ws(" ", "fetch_id", "match_id")
    )
    compared = compare_sides(
        with_champion_rate(participants, rates), "poll", "seat", ALL_STRENGTHS
    )
    return compared.selectExpr(*SEAT_IDS, *FEATURES)


def align_features(
    rows: DataFrame, features: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns``, then ``features``, adding missing features as null doubles."""
    existing_columns = set(rows.columns)
    feature_exprs = [
        f"`{name}`" if name in existing_columns else f"double(NULL) `{name}`"
        for name in features
    ]
    return rows.selectExpr(*passthrough_columns, *feature_exprs)


def aggregate_team_probabilities(
    predictions: DataFrame,
    game: Sequence[str] = ("match_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each team's size and mean ``prob``. The two means are not normalised to sum to 1."""
    return predictions.groupBy(*game).agg(
        F.expr(f"int(count_if(team_id = {BLUE})) AS n_blue"),
        F.expr(f"int(count_if(team_id = {RED})) AS n_red"),
        team_mean_probability(BLUE).alias("blue_team"),
        team_mean_probability(RED).alias("red_team"),
        *extra_aggs,
    )
