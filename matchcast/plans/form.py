"""Players' latest games and recent win rates, computed from landed documents across all queues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import fill_missing_win_rate
from matchcast.game import FORM_GAMES
from matchcast.operators.keyed import top_per_key
from matchcast.plans import documents

# Number of recent matches that the game's API lists per player.
MATCH_LIST_LENGTH = 20


def select_game_documents(payloads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match with its creation time, players, results and any extra ``columns``."""
    return documents.get_first_readable_fetch(
        payloads, "game_creation", "puuids", "results", *columns
    )


def explode_player_games(games: DataFrame) -> DataFrame:
    """Explode games into one row per distinct player, taking ``won`` from the player's first entry."""
    won_expr = "get(results, int(array_position(puuids, puuid)) - 1) <=> true"
    return (
        games.withColumn("puuid", F.explode(F.array_distinct("puuids")))
        .withColumn("won", F.expr(won_expr))
        .drop("puuids", "results")
    )


def newest_first() -> list[Column]:
    """Return the sort order of a player's match list: newest first, with null timestamps last."""
    return [F.desc_nulls_last("game_creation"), F.desc("match_id")]


def get_latest_games(games: DataFrame, n_games: int) -> DataFrame:
    """Return each player's latest ``n_games`` games, with ``recency`` 1 for the newest."""
    return top_per_key(games, ["puuid"], newest_first(), n_games, "recency")


def get_recent_matches(
    payloads: DataFrame, list_length: int = MATCH_LIST_LENGTH
) -> DataFrame:
    """Return each player's match list as a crawl reads it."""
    games = explode_player_games(select_game_documents(payloads, "queue_id"))
    return get_latest_games(games, list_length).select(
        "puuid", "recency", "match_id", "queue_id", "game_creation"
    )


def recent_form(games: DataFrame, n_games: int = FORM_GAMES) -> DataFrame:
    """Aggregate each player's wins over their latest ``n_games`` rows from :func:`explode_player_games`."""
    return (
        get_latest_games(games, n_games)
        .groupBy("puuid")
        .agg(
            F.expr("int(count(*)) AS n_games"),
            F.expr("int(count_if(won)) AS n_wins"),
            F.expr("min_by(match_id, recency) AS latest_match_id"),
            F.expr("count_if(won) / count(*) AS winrate"),
        )
    )


def compute_recent_winrate(payloads: DataFrame, players: DataFrame) -> DataFrame:
    """Return the recent win rate of every player in either input, or 0.5 for those without games."""
    win_stats = recent_form(explode_player_games(select_game_documents(payloads)))
    return win_stats.join(players.select("puuid"), "puuid", "full").select(
        "puuid",
        F.zeroifnull("n_games").alias("n_games"),
        F.zeroifnull("n_wins").alias("n_wins"),
        fill_missing_win_rate("winrate").alias("winrate"),
    )


def win_share(games_col: str) -> Column:
    """Return the fraction of games ``won`` in an array column, or 0.5 if the array is empty."""
    return fill_missing_win_rate(
        F.expr(
            f"try_divide(size(array_remove({games_col}.won, false)), size({games_col}))"
        )
    )


def compute_form_gap(payloads: DataFrame, n_games: int = FORM_GAMES) -> DataFrame:
    """Compare each player's all-queue win rate (serving) with their ranked win rate (training).

    Both sets of games are contained in the latest ranked plus the latest unranked games, so one pass
    limits each player to twice ``n_games`` rows and the remaining work runs on that small array.
    """
    games = explode_player_games(
        select_game_documents(payloads, f"{documents.IS_RANKED} AS ranked")
    )
    recent_games = F.collect_list(
        F.struct("game_creation", "match_id", "ranked", "won")
    )
    return (
        top_per_key(games, ["puuid", "ranked"], newest_first(), n_games, "recency")
        .groupBy("puuid")
        .agg(F.sort_array(recent_games, asc=False).alias("games"))
        .selectExpr(
            "puuid",
            f"slice(games, 1, {n_games}) AS any_queue",
            f"slice(filter(games, game -> game.ranked), 1, {n_games}) AS ranked_only",
        )
        .select(
            "puuid",
            F.size("any_queue").alias("n_any"),
            win_share("any_queue").alias("any_winrate"),
            F.size("ranked_only").alias("n_ranked"),
            win_share("ranked_only").alias("ranked_winrate"),
        )
        .selectExpr("*", "any_winrate - ranked_winrate AS gap")
    )
