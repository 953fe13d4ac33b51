"""DuckDB reference SQL computing the streaming queries' final results over the full input."""

from matchcast.queries import features_sql, serving_sql, store_sql
from matchcast.queries.shared_sql import (
    FETCHES,
    LATEST_RANK_RESPONSES,
    NEW_MATCH_DOCUMENTS,
    PLAYER_GAMES,
    SOLO_OR_DEFAULT,
    recent_form_sql,
)

STREAM_INGEST = store_sql.INGEST_MATCHES
STREAM_UPSERT_PLAYERS = f"SELECT * EXCLUDE (is_new) FROM ({store_sql.UPSERT_PLAYERS})"
STREAM_RANK_SNAPSHOTS = (
    f"SELECT * EXCLUDE (is_new) FROM ({store_sql.APPEND_RANK_SNAPSHOTS})"
)
STREAM_RECENT_WINRATE = (
    f"SELECT * EXCLUDE (n_wins) FROM {recent_form_sql(PLAYER_GAMES)}"
)
STREAM_CHAMPION_WINRATE = features_sql.CHAMPION_WINRATE
STREAM_SERVING_FEATURES = serving_sql.FEATURES_OF_EVERY_POLL

STREAM_CURRENT_RANK = f"""
SELECT puuid, fetched_ts, {SOLO_OR_DEFAULT}, solo IS NULL AS is_default FROM {LATEST_RANK_RESPONSES}
"""

STREAM_NEW_MATCH_COUNT = f"""
SELECT DATE '1970-01-01' + floor(game_creation / 86400000)::INT AS game_day, count(*) AS n_new,
    count(*) FILTER (fetched_ts * 1000 > game_creation + 86400000) AS n_late
FROM {NEW_MATCH_DOCUMENTS} GROUP BY 1
"""

STREAM_LIVE_RESULTS = f"""
SELECT game_id, watched_ts, result_ts, blue_won
FROM (SELECT game_id, min(fetched_ts) AS watched_ts FROM {serving_sql.POLLS} GROUP BY game_id)
LEFT JOIN (
    SELECT game_id, fetched_ts AS result_ts, bool_or(coalesce(s.win, false)) AS blue_won
    FROM (SELECT *, unnest(seats) AS s FROM {FETCHES})
    WHERE s.teamId = 100
    GROUP BY game_id, fetched_ts, fetch_id
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_ts, fetch_id) = 1
) USING (game_id)
"""
