"""A read-only directory of input tables, each a ``<name>.parquet`` file or directory."""

from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchcast import schemas


class HistoryTables(NamedTuple):
    """The three source tables for the training features.

    ``latest_rank`` is for stores whose ranks were all collected after the games. It compares
    snapshot seconds with game milliseconds without unit conversion, so every real snapshot
    qualifies and each player's latest is selected. That rank can leak the game's result.

    ``versions`` records the version read for each table, if the tables come from a store.
    """

    participants: DataFrame
    matches: DataFrame
    ranks: DataFrame
    latest_rank: bool = False
    versions: Mapping[str, int] = MappingProxyType({})


class _InputTable:
    """A descriptor that reads the table named after its attribute, using the declared schema."""

    def __init__(self, schema: StructType):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, data: "Dataset | None", owner: type) -> "DataFrame | _Input":
        if data is None:
            return self
        return data.spark.read.schema(self.schema).parquet(data.path(self.name))


class Dataset:
    """The tables written by previous crawls and the raw API responses received since."""

    players = _InputTable(schemas.PLAYERS)
    ranked_matches = _InputTable(schemas.RANKED_MATCHES)
    participants = _InputTable(schemas.PARTICIPANTS)
    player_ranks = _InputTable(schemas.PLAYER_RANKS)
    match_payloads = _InputTable(schemas.MATCH_PAYLOADS)
    rank_payloads = _InputTable(schemas.RANK_PAYLOADS)
    live_games = _InputTable(schemas.LIVE_GAMES)
    accounts = _InputTable(schemas.ACCOUNTS)
    landed_lines = _InputTable(schemas.LANDED_LINES)
    prediction_requests = _InputTable(schemas.PREDICTION_REQUESTS)
    crawl_starts = _InputTable(schemas.CRAWL_STARTS)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def history(self) -> HistoryTables:
        """Return the stored participant, match and rank tables."""
        return HistoryTables(self.participants, self.ranked_matches, self.player_ranks)
