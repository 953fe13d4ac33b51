"""DuckDB reference SQL for the audits and match reports."""

from matchcast.queries.features_sql import (
    MODEL_DATASET,
    TRAINING_FEATURES,
    TRAINING_TABLE,
)
from matchcast.queries.serving_sql import SERVING_FEATURES
from matchcast.queries.shared_sql import MODEL_FEATURES

_DATASET_WITH_TEAMS = f"""(
    SELECT d.*, team_id, win FROM ({MODEL_DATASET}) d JOIN participants USING (match_id, puuid)
)"""

STORE_INTEGRITY_AUDIT = """
WITH games AS (
    SELECT match_id, list(win) FILTER (team_id = 100) AS blue,
        list(win) FILTER (team_id = 200) AS red, bool_or(team_id NOT IN (100, 200)) AS has_other
    FROM participants GROUP BY match_id
)
SELECT 'no_match_row' AS problem, match_id AS item_id
    FROM games ANTI JOIN ranked_matches USING (match_id)
UNION SELECT 'missing_side', match_id FROM games WHERE blue IS NULL OR red IS NULL
UNION SELECT 'uneven_sides', match_id FROM games WHERE len(blue) <> len(red)
UNION SELECT 'odd_team', match_id FROM games WHERE has_other
UNION SELECT 'unclear_winner', match_id FROM games
    WHERE blue IS NOT NULL AND red IS NOT NULL
        AND list_distinct(blue) || list_distinct(red) NOT IN ([0, 1], [1, 0])
UNION SELECT 'no_participants', match_id FROM ranked_matches ANTI JOIN games USING (match_id)
UNION SELECT 'unknown_player', puuid FROM participants ANTI JOIN players USING (puuid)
UNION SELECT 'unknown_player', puuid FROM player_ranks ANTI JOIN players USING (puuid)
"""

RANK_LEAKAGE_AUDIT = """
WITH newest AS (
    SELECT * FROM player_ranks QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY puuid)
)
SELECT game_version, count(*) AS n_rows,
    count(*) FILTER (n.puuid IS NULL) AS n_unranked,
    count(*) FILTER (n.puuid IS NOT NULL AND r.puuid IS NULL) AS n_only_later,
    count(*) FILTER (r.snapshot_ts = n.snapshot_ts) AS n_same,
    count(*) FILTER (r.snapshot_ts <> n.snapshot_ts) AS n_superseded,
    count(*) FILTER (r.snapshot_ts <> n.snapshot_ts AND (
        r.tier IS DISTINCT FROM n.tier OR r.division IS DISTINCT FROM n.division)) AS n_rank_changed
FROM (SELECT * FROM participants JOIN ranked_matches USING (match_id)) seat
ASOF LEFT JOIN (SELECT *, snapshot_ts * 1000 AS taken FROM player_ranks) r
    ON seat.puuid = r.puuid AND game_creation >= taken
LEFT JOIN newest n ON n.puuid = seat.puuid
GROUP BY game_version
"""

_COLUMNS = """match_id team_id puuid win champion_id team_position
    tier division league_points wins losses game_creation""".split()
_NULL_CHECKS = {name: f"{name} IS NULL" for name in _COLUMNS} | {"any": "n_nulls > 0"}

INCOMPLETE_ROWS_REPORT = f"""
WITH counted AS (
    SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _COLUMNS)} AS n_nulls
    FROM ({TRAINING_TABLE})
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({predicate}) AS n_null,
        count(*) FILTER ({predicate} AND n_nulls = 1) AS n_only,
        count(DISTINCT match_id) FILTER ({predicate}) AS n_matches
    FROM counted""" for name, predicate in _NULL_CHECKS.items()
)

TRAIN_SERVE_FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT true AS train, {MODEL_FEATURES} FROM ({MODEL_DATASET}) WHERE split = 'train'
    UNION ALL SELECT false, {MODEL_FEATURES} FROM ({SERVING_FEATURES})
)
SELECT feature,
    avg((value IS NULL)::INT) FILTER (train) AS train_null_share,
    avg(value) FILTER (train) AS train_mean,
    stddev_pop(value) FILTER (train) AS train_stddev,
    avg((value IS NULL)::INT) FILTER (NOT train) AS serve_null_share,
    avg(value) FILTER (NOT train) AS serve_mean,
    stddev_pop(value) FILTER (NOT train) AS serve_stddev,
    (serve_mean - train_mean) / nullif(train_stddev, 0) AS shift
FROM both_sides UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (train, champion_id, team_position)))
)
GROUP BY feature
"""

TEAM_MEANS = f"""
SELECT match_id, team_id, count(*) AS n_players, count(rank) AS n_ranked,
    avg(league_points) AS avg_points, avg(rank) AS avg_rank, avg(winrate) AS avg_winrate
FROM ({TRAINING_FEATURES}) GROUP BY match_id, team_id
"""

MATCH_SIDE_MEANS = f"""
SELECT match_id,
    avg(league_points) FILTER (team_id = 100) AS blue_points,
    avg(league_points) FILTER (team_id = 200) AS red_points,
    avg(rank) FILTER (team_id = 100) AS blue_rank,
    avg(rank) FILTER (team_id = 200) AS red_rank,
    avg(winrate) FILTER (team_id = 100) AS blue_wr,
    avg(winrate) FILTER (team_id = 200) AS red_wr,
    avg(champ_wr) FILTER (team_id = 100) AS blue_cwr,
    avg(champ_wr) FILTER (team_id = 200) AS red_cwr,
    max(win) FILTER (team_id = 100) AS blue_win
FROM {_DATASET_WITH_TEAMS} GROUP BY match_id
"""

BASELINE_ACCURACY = f"""
SELECT rule, split, count(*) AS n_rows,
    count(*) FILTER (coalesce(says_win, false) = (label = 'Win')) AS n_correct,
    n_correct / n_rows AS accuracy
FROM (
    SELECT split, label,
        unnest(['lp_diff', 'rank_diff', 'winrate_diff', 'champ_wr_diff', 'blue_side']) AS rule,
        unnest([lp_diff > 1e-12, rank_diff > 1e-12, winrate_diff > 1e-12, champ_wr_diff > 1e-12,
                team_id = 100]) AS says_win
    FROM {_DATASET_WITH_TEAMS}
)
GROUP BY rule, split
"""

WIN_RATE_BY_RANK_GAP = f"""
SELECT floor(gap + 1e-9)::INT AS gap_bucket, count(*) AS n_matches,
    count(*) FILTER (blue_won) AS n_blue_wins, n_blue_wins / n_matches AS blue_win_rate
FROM (
    SELECT any_value(rank_diff) AS gap, bool_or(win = 1) AS blue_won
    FROM ({TRAINING_FEATURES}) WHERE team_id = 100 AND rank_diff IS NOT NULL GROUP BY match_id
)
GROUP BY 1
"""

SORTED_SIDE_GAPS = f"""
WITH blue AS (
    SELECT DISTINCT match_id, game_version, lp_diff, rank_diff, winrate_diff
    FROM ({TRAINING_FEATURES}) JOIN ranked_matches USING (match_id) WHERE team_id = 100
)
SELECT game_version, feature, list_sort(list(abs(gap))) AS gaps
FROM blue UNPIVOT (gap FOR feature IN (lp_diff, rank_diff, winrate_diff))
GROUP BY game_version, feature
"""

CHAMPION_MATCHUPS = """
WITH seats AS (SELECT * FROM participants WHERE team_id IN (100, 200)),
pairs AS (
    SELECT a.champion_id, b.champion_id AS other_champion_id, a.win,
        a.team_id = b.team_id AS allied,
        a.team_position = b.team_position
            AND a.team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY') AS same_role
    FROM seats a JOIN seats b ON a.match_id = b.match_id AND a.puuid <> b.puuid
), meetings AS (
    SELECT if(allied, 'ally', 'enemy') AS relation, * FROM pairs
    UNION ALL SELECT 'lane', * FROM pairs WHERE same_role AND NOT allied
)
SELECT relation, champion_id, other_champion_id, count(*) AS n_meetings,
    count(*) FILTER (win = 1) AS n_wins, n_wins / n_meetings AS winrate,
    if(abs(winrate - overall) < 1e-12, 0, winrate - overall) AS lift
FROM meetings
JOIN (SELECT champion_id, avg((win = 1)::INT) AS overall FROM seats GROUP BY 1) USING (champion_id)
GROUP BY relation, champion_id, other_champion_id, overall
"""
