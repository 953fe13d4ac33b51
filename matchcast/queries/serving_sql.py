"""DuckDB reference SQL for the serving queries."""

from matchcast.queries.features_sql import CHAMPION_WINRATE
from matchcast.queries.shared_sql import (
    CHAMPION_MEANS,
    LATEST_RANK_RESPONSES,
    MODEL_FEATURES,
    NEWEST_FIRST,
    PLAYER_GAMES,
    PLAYER_MEANS,
    RANK_RESPONSES,
    RANK_SCORE,
    SOLO_OR_DEFAULT,
    recent_form_sql,
    side_means_sql,
)

_LATEST_FETCH_FIRST = "ORDER BY fetched_ts DESC, fetch_id DESC"

POLLS = "(SELECT DISTINCT * FROM live_games WHERE game_id IS NOT NULL)"
_LATEST_ROSTERS = f"(SELECT * FROM {POLLS} QUALIFY row_number() OVER (PARTITION BY game_id {_LATEST_FETCH_FIRST}) = 1)"


def _participants_sql(rosters: str) -> str:
    return f"""(
        SELECT fetch_id, fetched_ts, game_id::VARCHAR AS match_id, seat::INT AS seat,
            s.puuid AS puuid, s.teamId AS team_id,
            coalesce(s.championId::VARCHAR, 'None') AS champion_id,
            if(s.teamPosition <> '', s.teamPosition, 'UTILITY') AS team_position
        FROM (
            SELECT *, unnest(participants) AS s, generate_subscripts(participants, 1) AS seat
            FROM {rosters}
        )
    )"""


def _enriched_participants_sql(rosters: str) -> str:
    return f"""(
        SELECT listed.*, {SOLO_OR_DEFAULT}, coalesce(winrate, 0.5) AS player_winrate
        FROM {_participants_sql(rosters)} listed
        LEFT JOIN {LATEST_RANK_RESPONSES} USING (puuid)
        LEFT JOIN {recent_form_sql(PLAYER_GAMES)} USING (puuid)
    )"""


def _serving_features_sql(
    enriched_participants: str, id_columns: str, game: str = "match_id"
) -> str:
    participants = f"""(
        SELECT enriched.*, player_winrate AS winrate, {RANK_SCORE} AS rank,
            coalesce(rates.champ_wr, 0.5) AS champ_wr
        FROM {enriched_participants} enriched LEFT JOIN ({CHAMPION_WINRATE}) rates USING (champion_id)
    )"""
    return f"""
    SELECT {id_columns}, puuid, team_id, {MODEL_FEATURES}
    FROM {side_means_sql(participants, game, PLAYER_MEANS + CHAMPION_MEANS)}
    """


RESOLVE_ACCOUNTS = f"""
SELECT DISTINCT request_id, game_name, tag_line, puuid
FROM prediction_requests LEFT JOIN (
    SELECT * FROM accounts
    QUALIFY row_number() OVER (PARTITION BY game_name, tag_line {_LATEST_FETCH_FIRST}) = 1
) USING (game_name, tag_line)
"""

RESOLVE_LIVE_GAME = f"""
SELECT request_id, puuid, match_id,
    CASE WHEN puuid IS NULL THEN 'Account not found'
        WHEN match_id IS NULL THEN 'Player not in a live game' END AS error
FROM ({RESOLVE_ACCOUNTS}) LEFT JOIN (
    SELECT puuid, first(match_id {_LATEST_FETCH_FIRST}) AS match_id FROM {_participants_sql(_LATEST_ROSTERS)} GROUP BY puuid
) USING (puuid)
"""

RECENT_WINRATE = f"""
SELECT puuid, coalesce(n_games, 0) AS n_games, coalesce(n_wins, 0) AS n_wins,
    coalesce(winrate, 0.5) AS winrate
FROM players FULL JOIN {recent_form_sql(PLAYER_GAMES)} USING (puuid)
"""

TRAIN_SERVE_FORM_GAP = f"""
SELECT puuid, a.n_games AS n_any, a.winrate AS any_winrate, coalesce(r.n_games, 0) AS n_ranked,
    coalesce(r.winrate, 0.5) AS ranked_winrate, any_winrate - ranked_winrate AS gap
FROM {recent_form_sql(PLAYER_GAMES)} a
LEFT JOIN {recent_form_sql(f"(SELECT * FROM {PLAYER_GAMES} WHERE queue_id = 420)")} r USING (puuid)
"""

ENRICH_LIVE_ROSTER = f"SELECT * EXCLUDE (fetch_id, fetched_ts) FROM {_enriched_participants_sql(_LATEST_ROSTERS)}"


def _as_of_join_sql(rosters: str, available_at_expr: str) -> str:
    return f"""
    WITH listed AS {_participants_sql(rosters)},
    answers AS (
        SELECT * FROM {RANK_RESPONSES}
        QUALIFY row_number() OVER (PARTITION BY puuid, fetched_ts ORDER BY fetch_id DESC) = 1
    ),
    forms AS (
        SELECT puuid, fetched_ts, avg(won::INT) AS winrate
        FROM (
            SELECT * FROM (SELECT DISTINCT puuid, fetched_ts FROM listed)
            JOIN {PLAYER_GAMES} USING (puuid)
            WHERE {available_at_expr} <= 1000 * fetched_ts
            QUALIFY row_number() OVER (PARTITION BY puuid, fetched_ts {NEWEST_FIRST}) <= 10
        )
        GROUP BY puuid, fetched_ts
    )
    SELECT listed.* EXCLUDE (fetched_ts), {SOLO_OR_DEFAULT},
        coalesce(winrate, 0.5) AS player_winrate
    FROM listed
    ASOF LEFT JOIN answers
        ON listed.puuid = answers.puuid AND listed.fetched_ts >= answers.fetched_ts
    LEFT JOIN forms ON forms.puuid = listed.puuid AND forms.fetched_ts = listed.fetched_ts
    """


_GAME_END = "game_creation + 1000 * game_duration::BIGINT"
REPLAY_LIVE_ROSTER = (
    f"SELECT * EXCLUDE (fetch_id) FROM ({_as_of_join_sql(_LATEST_ROSTERS, _GAME_END)})"
)
FRESH_FEATURES = _serving_features_sql(
    f"({_as_of_join_sql(POLLS, '1000 * first_fetched_ts')})",
    "fetch_id, seat, match_id",
    game="fetch_id",
)
SERVING_FEATURES = _serving_features_sql(f"({ENRICH_LIVE_ROSTER})", "match_id, seat")
REPLAYED_FEATURES = _serving_features_sql(f"({REPLAY_LIVE_ROSTER})", "match_id, seat")
FEATURES_OF_EVERY_POLL = _serving_features_sql(
    _enriched_participants_sql(POLLS), "fetch_id, seat, match_id", game="fetch_id"
)

ALIGN_FEATURE_COLUMNS = f"""
SELECT match_id, seat, champ_wr, rank_diff, team_position, NULL::DOUBLE AS mastery,
    champion_id, winrate
FROM ({SERVING_FEATURES})
"""

TEAM_WIN_PROBABILITY = f"""
SELECT match_id, (count(*) FILTER (team_id = 100))::INT AS n_blue,
    (count(*) FILTER (team_id = 200))::INT AS n_red,
    avg(coalesce(rate, 0.5)) FILTER (team_id = 100) AS blue_team,
    avg(coalesce(rate, 0.5)) FILTER (team_id = 200) AS red_team
FROM {_participants_sql(_LATEST_ROSTERS)} LEFT JOIN (
    SELECT champion_id::VARCHAR AS champion_id, avg(win) AS rate FROM participants GROUP BY 1
) USING (champion_id)
GROUP BY match_id
"""
