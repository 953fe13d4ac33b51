"""DuckDB reference SQL for the feature queries."""

from matchcast.queries.shared_sql import (
    CHAMPION_MEANS,
    MODEL_FEATURES,
    PLAYER_MEANS,
    RANK_SCORE,
    SPLIT,
    side_means_sql,
)
from matchcast.queries.store_sql import (
    ALL_PARTICIPANTS,
    INSERT_MATCHES,
    UPSERT_PLAYERS,
    backfilled_ranks_sql,
)

_PLAYER_WINDOW = "PARTITION BY puuid ORDER BY game_creation NULLS LAST, match_id"
_ROLLING_WINRATE_EXPR = f"coalesce(avg(win) OVER ({_PLAYER_WINDOW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0.5)"
_STRING_CATEGORICALS = "champion_id::VARCHAR AS champion_id, coalesce(team_position, 'None') AS team_position"
_NUMERIC_CATEGORICALS = """
    (list_position(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'], team_position) - 1)::INT
    AS team_position"""


def _training_table_sql(
    participants="participants",
    matches="ranked_matches",
    ranks="player_ranks",
    scale=1000,
) -> str:
    return f"""
    SELECT match_id, team_id, seat.puuid, win, champion_id, team_position,
        tier, division, league_points, wins, losses, game_creation
    FROM (SELECT p.*, game_creation FROM {participants} p LEFT JOIN {matches} USING (match_id)) seat
    ASOF LEFT JOIN (SELECT *, snapshot_ts * {scale} AS taken FROM {ranks}) r
        ON seat.puuid = r.puuid AND game_creation >= taken
    """


def _training_features_sql(
    source_sql: str, categorical_exprs: str = _STRING_CATEGORICALS
) -> str:
    participants = f"""(
        SELECT * REPLACE ({categorical_exprs}), {_ROLLING_WINRATE_EXPR} AS winrate, {RANK_SCORE} AS rank FROM ({source_sql})
    )"""
    return f"""
    SELECT * EXCLUDE (rank_diff, winrate_diff), rank_diff, winrate_diff
    FROM {side_means_sql(participants, "match_id", PLAYER_MEANS)}
    """


def model_dataset_sql(features_sql: str, split_expr: str = SPLIT) -> str:
    """Build the model dataset query, excluding rows where ``split_expr`` is null."""
    participants = f"""(
        SELECT *, coalesce(avg(win) FILTER (split = 'train') OVER (PARTITION BY champion_id), 0.5)
            AS champ_wr
        FROM (SELECT *, {split_expr} AS split FROM ({features_sql})) WHERE split IS NOT NULL
    )"""
    return f"""
    SELECT match_id, puuid, split, {MODEL_FEATURES}, if(win = 1, 'Win', 'Loss') AS label
    FROM {side_means_sql(participants, "match_id", CHAMPION_MEANS)}
    """


TRAINING_TABLE = _training_table_sql()
TRAINING_TABLE_LATEST_RANK = _training_table_sql(scale=1)
TRAINING_FEATURES = _training_features_sql(TRAINING_TABLE)
_COMPLETE_ROWS = f"SELECT * FROM ({TRAINING_TABLE}) WHERE COLUMNS(*) IS NOT NULL"
NUMERIC_FEATURES = _training_features_sql(_COMPLETE_ROWS, _NUMERIC_CATEGORICALS)
MODEL_DATASET = model_dataset_sql(TRAINING_FEATURES)
NUMERIC_MODEL_DATASET = model_dataset_sql(NUMERIC_FEATURES)
COMPLETE_ROWS_DATASET = model_dataset_sql(_training_features_sql(_COMPLETE_ROWS))

ROLLING_WINRATE = f"""
SELECT match_id, puuid, game_creation, row_number() OVER ({_PLAYER_WINDOW}) AS game_seq,
    lag(win) OVER ({_PLAYER_WINDOW}) AS previous_win, {_ROLLING_WINRATE_EXPR} AS winrate
FROM participants LEFT JOIN ranked_matches USING (match_id)
"""

SPLIT_BY_MATCH = f"""
SELECT match_id, {SPLIT} AS split, count(*) AS n_rows FROM participants GROUP BY match_id
"""

CHAMPION_WINRATE = f"""
SELECT champion_id::VARCHAR AS champion_id, count(*) AS n_games, sum(win)::BIGINT AS n_wins,
    avg(win) AS champ_wr
FROM participants WHERE {SPLIT} = 'train' GROUP BY 1
"""

ASSEMBLE_FEATURES = f"""
WITH dataset AS ({MODEL_DATASET}),
known AS (
    SELECT list_sort(list(DISTINCT champion_id)) AS champions,
        list_sort(list(DISTINCT team_position)) AS positions
    FROM dataset WHERE split = 'train'
)
SELECT match_id, puuid, split, [{MODEL_FEATURES}]::DOUBLE[] AS features,
    (label = 'Win')::INT AS label
FROM (
    SELECT dataset.* REPLACE (
        coalesce(list_position(champions, champion_id) - 1, len(champions), 0) AS champion_id,
        coalesce(list_position(positions, team_position) - 1, len(positions), 0) AS team_position
    )
    FROM dataset, known
)
"""

_ALL_RANKS = backfilled_ranks_sql(f"({UPSERT_PLAYERS})")
FEATURES_AFTER_LANDING = _training_features_sql(
    _training_table_sql(ALL_PARTICIPANTS, f"({INSERT_MATCHES})", f"({_ALL_RANKS})")
)

LANDING_TO_FEATURES = f"""
SELECT match_id, puuid, team_id, win, game_creation, league_points, winrate, rank,
    team_avg_points, enemy_avg_points, lp_diff, team_avg_rank, enemy_avg_rank,
    team_avg_wr, enemy_avg_wr, rank_diff, winrate_diff
FROM ({FEATURES_AFTER_LANDING})
"""

_COMPARED_COLUMNS = (
    "game_creation",
    "winrate",
    "rank",
    "lp_diff",
    "rank_diff",
    "winrate_diff",
)
_HAS_CHANGED = " OR ".join(
    f"(a.{name} IS NULL) <> (b.{name} IS NULL) OR abs(a.{name} - b.{name}) > 1e-9"
    for name in _COMPARED_COLUMNS
)

REFRESH_TRAINING_FEATURES = f"""
SELECT match_id, puuid, if(b.win IS NULL, 'added', 'updated') AS change,
    {", ".join(f"a.{name}" for name in _COMPARED_COLUMNS)}
FROM ({_training_features_sql(_training_table_sql(ALL_PARTICIPANTS, f"({INSERT_MATCHES})"))}) a
LEFT JOIN ({TRAINING_FEATURES}) b USING (match_id, puuid)
WHERE b.win IS NULL OR {_HAS_CHANGED}
"""
