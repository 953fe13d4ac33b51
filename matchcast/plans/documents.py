"""Flattening, validation and deduplication of match documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.game import BLUE, RANKED_QUEUE_ID
from matchcast.operators.keyed import first_per_key
from matchcast.schemas import FETCH_ORDER

# Mappings from column name to source document field.
HEADER_FIELDS = {
    "queue_id": "queueId",
    "game_creation": "gameCreation",
    "game_duration": "gameDuration",
    "game_version": "gameVersion",
}
SEAT_FIELDS = {
    "puuid": "puuid",
    "team_id": "teamId",
    "champion_id": "championId",
    "champion_name": "championName",
    "team_position": "teamPosition",
    "individual_position": "individualPosition",
    "win": "win",
    "kills": "kills",
    "deaths": "deaths",
    "assists": "assists",
}

# Columns that must be non-null for a match or participant row to be stored.
REQUIRED_MATCH_FIELDS = ("game_creation", "game_duration", "game_version")
REQUIRED_PARTICIPANT_FIELDS = ("team_id", "champion_id")

# SQL predicates on flattened documents. None of them ever evaluates to null.
HAS_ID = "coalesce(match_id != '', false)"
IS_RANKED = f"(queue_id <=> {RANKED_QUEUE_ID})"
HAS_NULL_PUUID = "coalesce(exists(puuids, id -> id IS NULL), false)"
IS_COMPLETE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_MATCH_FIELDS) + ")"
)
IS_STORABLE = f"({IS_RANKED} AND {IS_COMPLETE})"
IS_ACCEPTED = f"({HAS_ID} AND {IS_RANKED} AND NOT {HAS_NULL_PUUID})"


def flatten(payloads: DataFrame) -> DataFrame:
    """Add the header fields as columns, and participant ids and results as two parallel arrays."""
    return payloads.selectExpr(
        "*",
        "metadata.matchId AS match_id",
        *[f"info.{field} AS {name}" for name, field in HEADER_FIELDS.items()],
        "info.participants.puuid AS puuids",
        "info.participants.win AS results",
    )


def select_match_ids(payloads: DataFrame) -> DataFrame:
    """Select each document's match id without reading its participants."""
    return payloads.selectExpr("metadata.matchId AS match_id")


def accepted(payloads: DataFrame) -> DataFrame:
    """Return the flattened documents valid for ingestion: ranked, with an id and no null ``puuid``."""
    return flatten(payloads).filter(IS_ACCEPTED)


def filter_rejected(payloads: DataFrame) -> DataFrame:
    """Return the ranked documents rejected entirely because a participant has a null ``puuid``."""
    return flatten(payloads).filter(f"{HAS_ID} AND {IS_RANKED} AND {HAS_NULL_PUUID}")


def seats(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode flattened documents into one row per participant, with its 1-based index as ``seat``."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return documents.select(
        "*", explode("info.participants").alias("pos", "listing")
    ).selectExpr(
        *documents.columns,
        "pos + 1 AS seat",
        *[f"listing.{field} AS {name}" for name, field in SEAT_FIELDS.items()],
    )


def get_first_storable_fetch(payloads: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the earliest complete, accepted fetch of each ranked match."""
    return _deduplicate_by_match(accepted(payloads).filter(IS_COMPLETE), columns)


def get_first_readable_fetch(payloads: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the document that represents each match in player histories.

    This is the earliest fetch with at least one participant and no null ``puuid``, in any queue.
    """
    is_readable = f"{HAS_ID} AND array_size(puuids) > 0 AND NOT {HAS_NULL_PUUID}"
    return _deduplicate_by_match(flatten(payloads).filter(is_readable), columns)


def _deduplicate_by_match(documents: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    projected = documents.selectExpr("match_id", *FETCH_ORDER, *columns)
    return first_per_key(projected, ["match_id"], FETCH_ORDER)


def extract_match_results(payloads: DataFrame) -> DataFrame:
    """Return ``game_id`` and whether blue won for every fetch with a blue-side participant."""
    blue_results = f"filter(info.participants.win, (won, pos) -> info.participants.teamId[pos] = {BLUE})"
    return (
        payloads.selectExpr("game_id", *FETCH_ORDER, f"{blue_results} AS blue")
        .filter("game_id IS NOT NULL AND array_size(blue) > 0")
        .selectExpr(
            "game_id", *FETCH_ORDER, "array_contains(blue, true) <=> true AS blue_won"
        )
    )
