"""DuckDB reference SQL for the store queries."""

from matchcast.queries.shared_sql import (
    ACCEPTED_PARTICIPANTS,
    FETCH_DAY,
    LATEST_RANK_RESPONSES,
    NEW_MATCH_DOCUMENTS,
    RANK_RESPONSES,
    RANK_SCORE,
)

CREATE_STORE = """
SELECT 'players' AS table_name, 4 AS n_columns, count(*) AS n_rows, count(*) AS n_keys FROM players
UNION ALL SELECT 'ranked_matches', 5, count(*), count(*) FROM ranked_matches
UNION ALL SELECT 'participants', 11, count(*), count(*) FROM participants
UNION ALL SELECT 'player_ranks', 7, count(*), count(*) FROM player_ranks
"""

INSERT_MATCHES = f"""
SELECT *, false AS is_new FROM ranked_matches
UNION ALL
SELECT match_id, queue_id, game_creation, game_duration, game_version, true
FROM {NEW_MATCH_DOCUMENTS}
"""

INSERT_PARTICIPANTS = f"""
SELECT * FROM (
    SELECT match_id, s.puuid AS puuid, s.teamId AS team_id, s.championId AS champion_id,
        s.championName AS champion_name, s.teamPosition AS team_position,
        s.individualPosition AS individual_position, coalesce(s.win, false)::INT AS win,
        s.kills AS kills, s.deaths AS deaths, s.assists AS assists
    FROM {ACCEPTED_PARTICIPANTS}
    WHERE s.teamId IS NOT NULL AND s.championId IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY match_id, s.puuid ORDER BY fetched_ts, fetch_id, seat) = 1
) ANTI JOIN participants USING (match_id, puuid)
"""

UPSERT_PLAYERS = f"""
SELECT puuid, coalesce(known.region, seen.region) AS region,
    coalesce(known.first_seen_ts, seen.first_ts) AS first_seen_ts,
    greatest(known.last_seen_ts, seen.last_ts) AS last_seen_ts, known.region IS NULL AS is_new
FROM players known
FULL JOIN (
    SELECT s.puuid AS puuid, first(region ORDER BY fetched_ts, fetch_id) AS region,
        min(fetched_ts) AS first_ts, max(fetched_ts) AS last_ts
    FROM {ACCEPTED_PARTICIPANTS} GROUP BY 1
) seen USING (puuid)
"""

ALL_PARTICIPANTS = f"(SELECT * FROM participants UNION ALL {INSERT_PARTICIPANTS})"

INGEST_MATCHES = f"""
SELECT seat.*, queue_id, game_creation, game_duration, game_version,
    region, first_seen_ts, last_seen_ts
FROM {ALL_PARTICIPANTS} seat
LEFT JOIN ({INSERT_MATCHES}) USING (match_id)
LEFT JOIN ({UPSERT_PLAYERS}) USING (puuid)
"""

INGEST_CHANGE_LOG = f"""
WITH sighted AS (
    SELECT s.puuid AS puuid, {FETCH_DAY} AS fetch_day, max(fetched_ts) AS seen
    FROM {ACCEPTED_PARTICIPANTS} GROUP BY ALL
), days AS (
    SELECT sighted.*,
        greatest(last_seen_ts, lag(seen) OVER (PARTITION BY puuid ORDER BY fetch_day)) AS before
    FROM sighted LEFT JOIN players USING (puuid)
)
SELECT fetch_day, 'players' AS table_name, '' AS match_id, puuid,
    if(before IS NULL, 'insert', 'update') AS change, before AS old_last_seen_ts,
    seen AS last_seen_ts
FROM days WHERE before IS NULL OR seen > before
UNION ALL
SELECT {FETCH_DAY}, 'ranked_matches', match_id, '', 'insert', NULL, NULL FROM {NEW_MATCH_DOCUMENTS}
UNION ALL
SELECT min({FETCH_DAY}), 'participants', match_id, puuid, 'insert', NULL, NULL
FROM (SELECT *, s.puuid AS puuid FROM {ACCEPTED_PARTICIPANTS})
ANTI JOIN participants USING (match_id, puuid)
WHERE s.teamId IS NOT NULL AND s.championId IS NOT NULL
GROUP BY match_id, puuid
"""

_SNAPSHOT_COLUMNS = (
    "puuid, solo.tier, solo.rank, solo.leaguePoints, solo.wins, solo.losses, fetched_ts"
)

APPEND_RANK_SNAPSHOTS = f"""
SELECT *, false AS is_new FROM player_ranks
UNION ALL
SELECT {_SNAPSHOT_COLUMNS}, true FROM {RANK_RESPONSES} response
WHERE solo IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM player_ranks r WHERE r.puuid = response.puuid AND r.snapshot_ts = fetched_ts
)
QUALIFY row_number() OVER (PARTITION BY puuid, fetched_ts ORDER BY fetch_id) = 1
"""

PLAYERS_MISSING_RANK = (
    "SELECT * FROM players WHERE puuid NOT IN (SELECT puuid FROM player_ranks)"
)


def backfilled_ranks_sql(players: str) -> str:
    """Build SQL for the rank history after backfilling any ``players`` with no snapshot."""
    return f"""
    SELECT *, false AS is_new FROM player_ranks
    UNION ALL
    SELECT {_SNAPSHOT_COLUMNS}, true FROM {LATEST_RANK_RESPONSES}
    WHERE solo IS NOT NULL AND puuid IN (SELECT puuid FROM {players})
        AND puuid NOT IN (SELECT puuid FROM player_ranks)
    """


BACKFILL_RANKS = backfilled_ranks_sql("players")

BACKFILL_COUNTS = f"""
SELECT count(*) AS processed, count(*) FILTER (solo IS NOT NULL) AS ranked,
    count(*) FILTER (status = 200 AND NOT no_list AND solo IS NULL) AS unranked,
    count(*) FILTER (status IS DISTINCT FROM 200 OR no_list) AS failed
FROM ({PLAYERS_MISSING_RANK}) LEFT JOIN {LATEST_RANK_RESPONSES} USING (puuid)
"""

CURRENT_RANK = f"""
SELECT p.puuid, snapshot_ts, tier, division, league_points, wins, losses, {RANK_SCORE} AS rank
FROM players p LEFT JOIN player_ranks r USING (puuid)
QUALIFY row_number() OVER (PARTITION BY p.puuid ORDER BY snapshot_ts DESC) = 1
"""
