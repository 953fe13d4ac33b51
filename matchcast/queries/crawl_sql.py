"""DuckDB reference SQL for the crawl queries that do not depend on a budget."""

from matchcast.queries.serving_sql import RESOLVE_ACCOUNTS
from matchcast.queries.shared_sql import (
    ACCEPTED,
    FETCH_DAY,
    FETCHES,
    NEW_MATCH_DOCUMENTS,
    NEWEST_FIRST,
    PLAYER_GAMES,
)

RECENT_MATCHES = f"""
SELECT puuid, (row_number() OVER (PARTITION BY puuid {NEWEST_FIRST}))::INT AS recency,
    match_id, queue_id, game_creation
FROM {PLAYER_GAMES} QUALIFY recency <= 20
"""

NEXT_FRONTIER = f"""
SELECT s.puuid AS puuid, count(DISTINCT match_id) AS n_new_matches,
    first(match_id ORDER BY fetched_ts, fetch_id) AS first_match_id
FROM (SELECT *, unnest(seats) AS s FROM {NEW_MATCH_DOCUMENTS})
WHERE s.puuid NOT IN (SELECT puuid FROM players)
GROUP BY 1
"""

INGEST_OUTCOMES = f"""
SELECT f.fetch_id, f.match_id, CASE
    WHEN f.match_id IS NULL OR f.match_id = '' THEN 'no_id'
    WHEN f.queue_id IS DISTINCT FROM 420 THEN 'other_queue'
    WHEN f.n_nameless > 0 THEN 'rejected'
    WHEN f.match_id IN (SELECT match_id FROM ranked_matches) THEN 'known'
    WHEN n.fetched_ts < f.fetched_ts THEN 'known'
    WHEN n.fetched_ts = f.fetched_ts AND n.fetch_id < f.fetch_id THEN 'known'
    WHEN NOT f.complete THEN 'incomplete'
    ELSE 'new' END AS outcome
FROM {FETCHES} f LEFT JOIN {NEW_MATCH_DOCUMENTS} n ON n.match_id = f.match_id
"""

MISSING_REQUIRED_FIELDS = f"""
WITH ranked AS (SELECT * FROM {FETCHES} WHERE match_id <> '' AND queue_id = 420),
listed AS (SELECT *, unnest(seats) AS s, generate_subscripts(seats, 1)::INT AS seat FROM ranked)
SELECT fetch_id, seat, 'puuid' AS field, match_id, 'document' AS skips
    FROM listed WHERE s.puuid IS NULL
UNION ALL SELECT fetch_id, seat, 'teamId', match_id, 'participant'
    FROM listed WHERE s.teamId IS NULL
UNION ALL SELECT fetch_id, seat, 'championId', match_id, 'participant'
    FROM listed WHERE s.championId IS NULL
UNION ALL SELECT fetch_id, 0, 'gameCreation', match_id, 'match'
    FROM ranked WHERE game_creation IS NULL
UNION ALL SELECT fetch_id, 0, 'gameDuration', match_id, 'match'
    FROM ranked WHERE game_duration IS NULL
UNION ALL SELECT fetch_id, 0, 'gameVersion', match_id, 'match'
    FROM ranked WHERE game_version IS NULL
"""

NEW_MATCH_COUNT = f"""
SELECT *, (sum(n_new) OVER (ORDER BY fetch_day))::BIGINT AS total_new
FROM (
    SELECT {FETCH_DAY} AS fetch_day, count(*) AS n_fetched,
        count(*) FILTER (fetch_id IN (SELECT fetch_id FROM {ACCEPTED})) AS n_accepted,
        count(*) FILTER (fetch_id IN (SELECT fetch_id FROM {NEW_MATCH_DOCUMENTS})) AS n_new
    FROM {FETCHES} GROUP BY 1
)
"""

EXACT_CRAWL_COVERAGE = f"""
WITH days AS (
    SELECT region, {FETCH_DAY} AS fetch_day, max(fetched_ts) AS last_fetched_ts,
        count(DISTINCT match_id) AS n_matches, flatten(list([s.puuid FOR s IN seats])) AS ids
    FROM {ACCEPTED} GROUP BY 1, 2
)
SELECT * EXCLUDE (ids), list_unique(ids) AS n_players,
    list_unique(flatten(list(ids) OVER (PARTITION BY region ORDER BY fetch_day))) AS total_players
FROM days
"""

LOOKUP_PLAYER_HISTORY = f"""
SELECT request_id, coalesce(recency, 0) AS recency, puuid, match_id, queue_id, game_creation,
    played_champion_id AS champion_id, won::INT AS win
FROM ({RESOLVE_ACCOUNTS}) LEFT JOIN (
    SELECT *, (row_number() OVER (PARTITION BY puuid {NEWEST_FIRST}))::INT AS recency
    FROM {PLAYER_GAMES} QUALIFY recency <= 10
) USING (puuid)
"""
