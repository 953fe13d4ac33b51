"""Store ingestion queries. Writes go to a temporary store and the results are read back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.joins import join_lookup
from matchcast.plans import change_log, end_to_end, ingest, ranks
from matchcast.queries.scans import write_landing_files
from matchcast.schemas import PARTICIPANTS, PLAYERS, RANKED_MATCHES, STANDING
from matchcast.sources.dataset import Dataset
from matchcast.sources.json_lines import MATCH_FEED, RANK_FEED
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.store import Store


def denormalize_participants(store: Store) -> DataFrame:
    """Left join the stored participants to the match and player tables."""
    participants = join_lookup(
        store.participants.read(), store.ranked_matches.read(), ["match_id"]
    )
    columns = [*PARTICIPANTS.names, *RANKED_MATCHES.names[1:], *PLAYERS.names[1:]]
    return join_lookup(participants, store.players.read(), ["puuid"]).select(columns)


def _union_with_new_flag(existing: DataFrame, new: DataFrame) -> DataFrame:
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store and load it twice, then count each table's columns, rows and distinct keys."""
    store_dir = new_scratch_path(spark, "store")
    for _ in range(2):
        store = Store(spark, store_dir)
        store.load(Dataset(spark, data_dir))
    summaries = [
        table.read().selectExpr(
            f"'{name}' AS table_name",
            f"{len(table.columns)} AS n_columns",
            "count(*) AS n_rows",
            f"count(DISTINCT {', '.join(table.key)}) AS n_keys",
        )
        for name, table in store.tables.items()
    ]
    return reduce(DataFrame.union, summaries)


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match payloads into the store and return all participants, denormalized."""
    data = Dataset(spark, data_dir)
    store = Store.trial(data)
    ingest.ingest_matches(data.match_payloads, store.folder)
    return denormalize_participants(store)


def ingest_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the match payloads in daily batches and return every insert and update."""
    data = Dataset(spark, data_dir)
    return change_log.ingest_daily(data.match_payloads, Store.trial(data).folder)


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from raw match and rank lines and return participants with their ranks."""
    landing_dir = write_landing_files(Dataset(spark, data_dir), MATCH_FEED, RANK_FEED)
    store = end_to_end.ingest_landed_files(
        spark, landing_dir, new_scratch_path(spark, "store")
    )
    players = store.players.read().join(store.player_ranks.read(), "puuid", "left")
    participants = join_lookup(
        store.participants.read(), store.ranked_matches.read(), ["match_id"]
    )
    return join_lookup(participants, players, ["puuid"]).select(
        "match_id",
        "puuid",
        "team_id",
        "champion_id",
        "team_position",
        "win",
        "kills",
        "game_creation",
        "first_seen_ts",
        "last_seen_ts",
        *STANDING.names,
        "snapshot_ts",
    )


def insert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new ranked matches and return the match table with an ``is_new`` flag."""
    data = Dataset(spark, data_dir)
    matches = Store.trial(data).ranked_matches
    return _union_with_new_flag(
        matches.read(), ingest.insert_matches(data.match_payloads, matches)
    )


def insert_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new participants from the match payloads and return the inserted rows."""
    data = Dataset(spark, data_dir)
    return ingest.insert_participants(
        data.match_payloads, Store.trial(data).participants
    )


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert players from the match payloads and return the table with an ``is_new`` flag."""
    data = Dataset(spark, data_dir)
    players = Store.trial(data).players
    existing_players = players.read().selectExpr("puuid", "false AS is_new")
    ingest.upsert_players(ingest.extract_player_updates(data.match_payloads), players)
    return (
        players.read().join(existing_players, "puuid", "left").fillna({"is_new": True})
    )


def append_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append solo-queue snapshots and return the rank history with an ``is_new`` flag."""
    data = Dataset(spark, data_dir)
    table = Store.trial(data).player_ranks
    return _union_with_new_flag(
        table.read(), ranks.append_snapshots(data.rank_payloads, table)
    )


def backfill_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill players with no snapshot and return the rank history with an ``is_new`` flag."""
    data = Dataset(spark, data_dir)
    store = Store.trial(data)
    existing_ranks = store.player_ranks.read()
    return _union_with_new_flag(
        existing_ranks, ranks.backfill_ranks(data.rank_payloads, store.folder).snapshots
    )


def players_missing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players that have no rank snapshot and need a backfill."""
    data = Dataset(spark, data_dir)
    return ranks.find_players_missing_rank(data.players, data.player_ranks)


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, ranked, unranked and failed players for a dry run of the rank backfill."""
    data = Dataset(spark, data_dir)
    attempts = ranks.get_backfill_attempts(
        data.players, data.player_ranks, data.rank_payloads
    )
    return ranks.count_attempts(attempts)


def current_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rank and rank score for each stored player."""
    data = Dataset(spark, data_dir)
    return ranks.current_rank(data.players, data.player_ranks)
