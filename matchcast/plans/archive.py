"""Lookup tables for landed matches: match documents and an index of players' latest matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchcast.game import FORM_GAMES
from matchcast.operators.joins import Bounded, join_lookup
from matchcast.plans import documents
from matchcast.plans.accounts import NAME, resolve_names
from matchcast.plans.form import MATCH_LIST_LENGTH, get_latest_games
from matchcast.schemas import BOOLEAN, INT, LONG, MATCH_LINE, STRING, record
from matchcast.sources.scratch import checkpoint
from matchcast.sources.spec import FIRST_FETCH, TableSpec
from matchcast.sources.table import Table

GAME = record(
    match_id=STRING, queue_id=INT, game_creation=LONG, champion_id=INT, win=INT
)

# When a document replaces another, ``displaced`` holds the players of the replaced document.
DOCUMENTS = TableSpec(
    record(record(match_id=STRING), MATCH_LINE, displaced=ArrayType(STRING)),
    ("match_id",),
    FIRST_FETCH,
    looked_up_by="match_id",
)
PLAYER_INDEX = TableSpec(
    record(record(puuid=STRING), GAME, storable=BOOLEAN, withdrawn=BOOLEAN),
    ("puuid", "match_id"),
    looked_up_by="puuid",
)


class MatchArchive:
    """A document table and a player index that persist across crawls and serve small key lookups.

    A match's document is its earliest fetch that identifies all its players. Each batch indexes
    only its ``length`` latest matches per player, so even a player in every match adds few entries.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, length: int = MATCH_LIST_LENGTH
    ):
        self.length = length
        self.documents = Table(
            spark, f"{base_path}/latest-{length}/documents", DOCUMENTS
        )
        self.entries = Table(
            spark, f"{base_path}/latest-{length}/entries", PLAYER_INDEX
        )

    def add(self, payloads: DataFrame) -> None:
        """Upsert match documents in any order, updating the index only for affected players.

        A late-arriving earlier fetch can remove a match from a player's list and expose an older
        one. Only then are the stored documents scanned for the affected players. An interrupted
        call is completed by the next one.
        """
        self._list_new_documents()
        first_fetches = documents.get_first_readable_fetch(
            payloads, "region", "metadata", "info"
        )
        changed = self.documents.changes(
            first_fetches.withColumn("displaced", F.lit(None))
        )
        self.documents.offer(
            changed.withColumn("displaced", F.col("_old.info.participants.puuid"))
        )
        self._list_new_documents()

    def latest(self, players: Bounded, limit: int) -> DataFrame:
        """Return each given player's ``limit`` latest matches, joined to ``players``."""
        if limit > self.length:
            raise ValueError(
                f"the archive lists only {self.length} matches of a player"
            )
        active_entries = (
            self.entries.read(players.only("puuid"))
            .filter("NOT withdrawn")
            .drop("withdrawn")
        )
        return get_latest_games(active_entries, limit).join(
            players.broadcast_if_small(), "puuid"
        )

    def documents_of(self, matches: Bounded) -> DataFrame:
        """Return the stored documents for the given matches, joined to ``matches``."""
        stored_docs = self.documents.read(matches.only("match_id"))
        return stored_docs.join(matches.broadcast_if_small(), "match_id")

    def answer(
        self, requests: DataFrame, accounts: DataFrame, limit: int = FORM_GAMES
    ) -> DataFrame:
        """Return the named player's latest matches per request, or one recency-0 row if none."""
        resolved_requests = checkpoint(
            resolve_names(requests.distinct(), accounts).drop(*NAME)
        )
        games = self.latest(
            Bounded.computed(resolved_requests.select("puuid").distinct()), limit
        )
        return join_lookup(resolved_requests, games, ["puuid"]).select(
            "request_id", F.zeroifnull("recency").alias("recency"), "puuid", *GAME.names
        )

    def _list_new_documents(self) -> None:
        indexed_version = self.entries.marks.get("documents", 1)
        current_version = self.documents.version
        if indexed_version == current_version:
            return
        new_docs = self.documents.written_since(indexed_version)
        stale_entries = new_docs.selectExpr(
            "explode(array_distinct(displaced)) AS puuid", "match_id"
        )
        if indexed_version == 1 or stale_entries.isEmpty():
            entries = get_latest_games(_build_player_index(new_docs), self.length)
        else:
            entries = self._relisted(new_docs, checkpoint(stale_entries))
        self.entries.offer(entries, {"documents": current_version})

    def _relisted(self, new_docs: DataFrame, stale_entries: DataFrame) -> DataFrame:
        """Return new entries, rebuilt lists for players with stale entries, and tombstones."""
        players = Bounded.computed(
            stale_entries.select("puuid").distinct()
        ).broadcast_if_small()
        rebuilt = _build_player_index(self.documents.read()).join(
            players, "puuid", "left_semi"
        )
        entries = (
            _build_player_index(new_docs)
            .join(players, "puuid", "left_anti")
            .union(rebuilt)
        )
        latest_entries = checkpoint(
            get_latest_games(entries, self.length).drop("recency")
        )
        removed_entries = stale_entries.join(
            latest_entries, self.entries.key, "left_anti"
        )
        tombstones = removed_entries.withColumn("withdrawn", F.lit(True))
        return latest_entries.unionByName(tombstones, allowMissingColumns=True)


def _build_player_index(stored_docs: DataFrame) -> DataFrame:
    """Build one entry per player and match, from the player's first occurrence in the document."""
    participants = documents.seats(
        documents.flatten(stored_docs.select(MATCH_LINE.names))
    )
    return participants.filter("seat = array_position(puuids, puuid)").selectExpr(
        "puuid",
        *GAME.names[:-1],
        "int(win <=> true) AS win",
        f"{documents.IS_STORABLE} AS storable",
        "false AS withdrawn",
    )
