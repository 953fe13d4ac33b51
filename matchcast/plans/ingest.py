"""Ingest landed match documents into the match, participant and player tables.

Matches and participants are insert-only, so the first version is kept. Every step checks the store
before writing, which makes the job idempotent: rerunning an interrupted job completes it.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import win_flag
from matchcast.plans import documents
from matchcast.schemas import MATCH_LINE, PARTICIPANTS, RANKED_MATCHES
from matchcast.session import run_concurrently
from matchcast.sources.scratch import checkpoint
from matchcast.sources.store import (
    ORIGIN_COLUMN,
    Store,
    aggregate_sightings,
    deduplicate_by_earliest_fetch,
    max_origin_sentinel,
    origin,
)
from matchcast.sources.table import Table


class IngestResult(NamedTuple):
    """The rows written by one ingestion run, read back from the store."""

    matches: DataFrame
    participants: DataFrame
    players: DataFrame
    rejected: DataFrame


def extract_match_rows(payloads: DataFrame) -> DataFrame:
    """Return one row per ranked match, from its earliest complete fetch."""
    first_fetches = documents.get_first_storable_fetch(
        payloads, *documents.HEADER_FIELDS
    )
    return first_fetches.select(*RANKED_MATCHES.names, origin())


def extract_participant_rows(payloads: DataFrame) -> DataFrame:
    """Return one row per match and player, from the earliest entry that has a team and a champion.

    Participants are included even if their match is too incomplete to be stored itself.
    """
    participants = (
        documents.seats(documents.accepted(payloads))
        .dropna(subset=documents.REQUIRED_PARTICIPANT_FIELDS)
        .withColumn("win", win_flag(F.col("win")))
        .select(*PARTICIPANTS.names, origin("seat"))
    )
    return deduplicate_by_earliest_fetch(participants, ["match_id", "puuid"])


def to_player_updates(seen: DataFrame) -> DataFrame:
    """Convert rows with a ``puuid``, ``region`` and fetch metadata into player table updates."""
    fetched_ts = F.col("fetched_ts")
    return seen.select(
        "puuid",
        "region",
        fetched_ts.alias("first_seen_ts"),
        fetched_ts.alias("last_seen_ts"),
        origin(),
    )


def extract_player_updates(payloads: DataFrame) -> DataFrame:
    """Return one player update per participant of the accepted documents, including refetched matches."""
    return to_player_updates(
        documents.accepted(payloads).withColumn("puuid", F.explode("puuids"))
    )


def extract_rejected_rows(payloads: DataFrame) -> DataFrame:
    """Return the rejected documents, deduplicated by ``fetch_id``."""
    return (
        documents.filter_rejected(payloads)
        .select(MATCH_LINE.names)
        .dropDuplicates(["fetch_id"])
    )


def insert_matches(payloads: DataFrame, matches: Table) -> DataFrame:
    """Insert the ranked matches that are not yet in the table, and return them."""
    match_rows = extract_match_rows(payloads).drop(ORIGIN_COLUMN)
    return matches.insert(match_rows, among=documents.select_match_ids(payloads))


def insert_participants(payloads: DataFrame, participants: Table) -> DataFrame:
    """Insert the participants that are not yet in the table, and return them."""
    participant_rows = extract_participant_rows(payloads).drop(ORIGIN_COLUMN)
    return participants.insert(
        participant_rows, among=documents.select_match_ids(payloads)
    )


def upsert_players(seen: DataFrame, players: Table) -> DataFrame:
    """Upsert :func:`to_player_updates` rows: insert new players and advance existing last-seen times.

    Only new or changed rows are written and returned.
    """
    jobs = [lambda: checkpoint(aggregate_sightings(seen)), players.bucket_adopted_rows]
    return players.offer(
        compute_player_changes(run_concurrently(players.spark, jobs)[0], players)
    )


def compute_player_changes(aggregated_updates: DataFrame, players: Table) -> DataFrame:
    """Return the player rows that ``aggregated_updates`` would insert or update.

    Existing rows, including those written by a stream, are treated as having the earlier origin.
    """
    changed = players.changes(
        aggregated_updates.withColumn(ORIGIN_COLUMN, max_origin_sentinel())
    )
    return changed.withColumn(ORIGIN_COLUMN, F.col("_old")[ORIGIN_COLUMN])


def ingest_matches(payloads: DataFrame, store_dir: str) -> IngestResult:
    """Merge match documents into the store at ``store_dir``, creating any missing table.

    Unranked documents and those without a match id are skipped. Documents with a null ``puuid`` are
    quarantined in the store's ``rejected_documents`` table, and the rest are ingested.
    """
    store = Store(payloads.sparkSession, store_dir)
    write_jobs = [
        partial(insert_matches, payloads, store.ranked_matches),
        partial(insert_participants, payloads, store.participants),
        partial(upsert_players, extract_player_updates(payloads), store.players),
        partial(store.rejected_documents.insert, extract_rejected_rows(payloads)),
    ]
    return IngestResult(*run_concurrently(store.spark, write_jobs))
