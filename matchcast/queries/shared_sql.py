"""DuckDB SQL fragments shared by multiple queries.

The SQL is written independently of the Spark jobs. It uses plain window functions, as-of joins
and aggregate-then-join, without the batching and staging that the jobs need at scale.
"""

RANK_SCORE = """(
    4 * (list_position(['IRON', 'BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'EMERALD', 'DIAMOND',
                        'MASTER', 'GRANDMASTER', 'CHALLENGER'], tier) - 1)
    + list_position(['I', 'II', 'III', 'IV'], division) - 1
)::INT"""

SPLIT = """CASE WHEN ('0x' || md5('42:' || match_id)[1:8])::BIGINT % 10000 < 1500
    THEN 'test' ELSE 'train' END"""

FETCH_DAY = "DATE '1970-01-01' + floor(fetched_ts / 86400)::INT"

FETCHES = """(
    SELECT DISTINCT fetch_id, fetched_ts, region, game_id, metadata.matchId AS match_id,
        info.queueId AS queue_id, info.gameCreation AS game_creation,
        info.gameDuration AS game_duration, info.gameVersion AS game_version,
        info.participants AS seats,
        coalesce(len([s FOR s IN info.participants IF s.puuid IS NULL]), 0) AS n_nameless,
        info.gameCreation IS NOT NULL AND info.gameDuration IS NOT NULL
            AND info.gameVersion IS NOT NULL AS complete
    FROM match_payloads
)"""

ACCEPTED = f"(SELECT * FROM {FETCHES} WHERE match_id <> '' AND queue_id = 420 AND n_nameless = 0)"

ACCEPTED_PARTICIPANTS = f"""(
    SELECT *, unnest(seats) AS s, generate_subscripts(seats, 1) AS seat FROM {ACCEPTED}
)"""

NEW_MATCH_DOCUMENTS = f"""(
    SELECT * FROM {ACCEPTED}
    WHERE complete AND match_id NOT IN (SELECT match_id FROM ranked_matches)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_ts, fetch_id) = 1
)"""

PLAYER_GAMES = f"""(
    SELECT match_id, queue_id, game_creation, game_duration, s.puuid AS puuid,
        coalesce(s.win, false) AS won, fetched_ts AS first_fetched_ts,
        s.championId AS played_champion_id
    FROM (
        SELECT *, unnest(seats) AS s, generate_subscripts(seats, 1) AS seat
        FROM (
            SELECT * FROM {FETCHES} WHERE match_id <> '' AND len(seats) > 0 AND n_nameless = 0
            QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_ts, fetch_id) = 1
        )
    )
    QUALIFY row_number() OVER (PARTITION BY match_id, s.puuid ORDER BY seat) = 1
)"""

NEWEST_FIRST = "ORDER BY game_creation DESC NULLS LAST, match_id DESC"

RANK_RESPONSES = """(
    SELECT DISTINCT fetch_id, fetched_ts, puuid, status, entries IS NULL AS no_list,
        CASE WHEN status = 200
            THEN ([e FOR e IN entries IF e.queueType = 'RANKED_SOLO_5x5'])[1] END AS solo
    FROM rank_payloads
)"""

LATEST_RANK_RESPONSES = f"""(
    SELECT * FROM {RANK_RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_ts DESC, fetch_id DESC) = 1
)"""

SOLO_OR_DEFAULT = """
    if(solo IS NULL, 'GOLD', solo.tier) AS tier, if(solo IS NULL, 'IV', solo.rank) AS division,
    if(solo IS NULL, 50, solo.leaguePoints) AS league_points,
    if(solo IS NULL, 50, solo.wins) AS wins, if(solo IS NULL, 50, solo.losses) AS losses"""

MODEL_FEATURES = """
    champion_id, team_position, league_points, wins, losses, winrate, rank,
    team_avg_points, enemy_avg_points, lp_diff, rank_diff, winrate_diff,
    team_avg_rank, enemy_avg_rank, team_avg_wr, enemy_avg_wr,
    champ_wr, team_avg_cwr, enemy_avg_cwr, champ_wr_diff"""

PLAYER_MEANS = (
    ("league_points", "points", "lp_diff"),
    ("rank", "rank", "rank_diff"),
    ("winrate", "wr", "winrate_diff"),
)
CHAMPION_MEANS = (("champ_wr", "cwr", "champ_wr_diff"),)


def recent_form_sql(games: str) -> str:
    """Build SQL for each player's game count, wins and latest match over their last 10 games."""
    return f"""(
        SELECT puuid, count(*)::INT AS n_games, sum(won::INT)::INT AS n_wins,
            first(match_id {NEWEST_FIRST}) AS latest_match_id, avg(won::INT) AS winrate
        FROM (
            SELECT * FROM {games}
            QUALIFY row_number() OVER (PARTITION BY puuid {NEWEST_FIRST}) <= 10
        )
        GROUP BY puuid
    )"""


def side_means_sql(participants: str, game_key: str, mean_specs: tuple) -> str:
    """Build SQL adding each spec's team mean, enemy mean and difference to ``participants``."""
    averages = ", ".join(
        f"avg({column}) AS {suffix}" for column, suffix, _ in mean_specs
    )
    columns = ", ".join(
        f"""own.{suffix} AS team_avg_{suffix}, enemy.{suffix} AS enemy_avg_{suffix},
        if(abs(own.{suffix} - enemy.{suffix}) < 1e-12, 0, own.{suffix} - enemy.{suffix})
            AS {diff_column}""" for _, suffix, diff_column in mean_specs
    )
    return f"""(
        WITH seats AS {participants}, teams AS (SELECT {game_key}, team_id, {averages} FROM seats GROUP BY ALL)
        SELECT seats.*, {columns}
        FROM seats
        LEFT JOIN teams own
            ON own.{game_key} = seats.{game_key} AND own.team_id = if(seats.team_id = 100, 100, 200)
        LEFT JOIN teams enemy
            ON enemy.{game_key} = seats.{game_key} AND enemy.team_id = if(seats.team_id = 100, 200, 100)
    )"""
