"""Parse solo-queue rank responses, append rank snapshots and backfill missing ranks."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import encode_rank
from matchcast.game import DEFAULT_STANDING, SOLO_QUEUE_TYPE, STATUS_OK
from matchcast.operators.keyed import latest
from matchcast.schemas import FETCH_ORDER, RANK_PAYLOADS, STANDING
from matchcast.session import run_concurrently
from matchcast.sources.scratch import checkpoint
from matchcast.sources.spec import LAST_FETCH, TableSpec
from matchcast.sources.store import (
    ORIGIN_COLUMN,
    Store,
    deduplicate_by_earliest_fetch,
    origin,
)
from matchcast.sources.table import Table

log = logging.getLogger(__name__)

LATEST_RESPONSES = TableSpec(RANK_PAYLOADS, ("puuid",), LAST_FETCH)


class BackfillResult(NamedTuple):
    """Snapshots written by a backfill, with counts of processed players by outcome."""

    snapshots: DataFrame
    processed: int
    ranked: int
    unranked: int
    failed: int


def with_solo_entry(payloads: DataFrame) -> DataFrame:
    """Add a ``standing`` struct from each response's first solo-queue entry, or null if absent."""
    solo_position = f"int(array_position(entries.queueType, '{SOLO_QUEUE_TYPE}'))"
    standing = """struct(
        solo.tier, solo.rank AS division, solo.leaguePoints AS league_points, solo.wins, solo.losses
    )"""
    return (
        payloads.selectExpr("*", f"get(entries, {solo_position} - 1) AS solo")
        .selectExpr("*", f"if(solo IS NULL, NULL, {standing}) AS standing")
        .drop("solo")
    )


def parse_rank_responses(payloads: DataFrame) -> DataFrame:
    """Parse each rank response into an ``answered`` success flag and a nullable ``standing``."""
    succeeded = f"status <=> {STATUS_OK}"
    return with_solo_entry(payloads).selectExpr(
        "puuid",
        *FETCH_ORDER,
        f"{succeeded} AND entries IS NOT NULL AS answered",
        f"if({succeeded}, standing, NULL) AS standing",
    )


def get_latest_responses(payloads: DataFrame) -> DataFrame:
    """Return each player's latest response, with no fallback to older ones if it failed."""
    return latest(parse_rank_responses(payloads), ["puuid"], FETCH_ORDER)


def upsert_latest_responses(payloads: DataFrame, table_dir: str) -> DataFrame:
    """Upsert each player's latest response and return the full table."""
    table = Table(payloads.sparkSession, table_dir, LATEST_RESPONSES)
    table.offer(latest(payloads, ["puuid"], FETCH_ORDER))
    return table.read()


def standing_or_default() -> Column:
    """Return ``standing``, falling back to the default only when the whole struct is null."""
    fields = ", ".join(
        f"{value!r} AS {name}" for name, value in DEFAULT_STANDING.items()
    )
    return F.expr(f"coalesce(standing, struct({fields}))")


def extract_snapshot_rows(payloads: DataFrame) -> DataFrame:
    """Extract snapshots, deduplicated by player and second, keeping the lowest fetch ID."""
    snapshots = (
        parse_rank_responses(payloads)
        .filter("standing IS NOT NULL")
        .select(
            "puuid", "standing.*", F.col("fetched_ts").alias("snapshot_ts"), origin()
        )
    )
    return deduplicate_by_earliest_fetch(snapshots, ["puuid", "snapshot_ts"])


def append_snapshots(payloads: DataFrame, ranks: Table) -> DataFrame:
    """Insert a snapshot for each successful response with a solo-queue entry; return new rows."""
    snapshot_keys = payloads.selectExpr("puuid", "fetched_ts AS snapshot_ts")
    return ranks.insert(
        extract_snapshot_rows(payloads).drop(ORIGIN_COLUMN), among=snapshot_keys
    )


def find_players_missing_rank(players: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the players with no rank snapshot."""
    return players.join(ranks.select("puuid").distinct(), "puuid", "left_anti")


def get_latest_snapshots(ranks: DataFrame) -> DataFrame:
    """Return each player's latest snapshot with all of its columns."""
    return latest(ranks, ["puuid"], ["snapshot_ts"])


def current_rank(players: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return every player with their latest snapshot and encoded rank, or nulls if missing."""
    return players.join(get_latest_snapshots(ranks), "puuid", "left").select(
        "puuid", "snapshot_ts", *STANDING.names, encode_rank().alias("rank")
    )


def get_backfill_attempts(
    players: DataFrame, ranks: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Left join players with no snapshot to their latest rank response."""
    missing = find_players_missing_rank(players.select("puuid"), ranks)
    return missing.join(get_latest_responses(payloads), "puuid", "left")


def count_attempts(attempts: DataFrame) -> DataFrame:
    """Return a single row with counts of processed, ranked, unranked and failed players."""
    return attempts.selectExpr(
        "count(*) AS processed",
        "count(standing) AS ranked",
        "count_if(answered AND standing IS NULL) AS unranked",
        "count_if(answered IS NOT TRUE) AS failed",
    )


def backfill_ranks(payloads: DataFrame, store_dir: str) -> BackfillResult:
    """Backfill stored players who have no snapshot from their latest response, if it has a rank.

    Players with a snapshot are never refreshed; unranked players are retried on the next run.
    """
    store = Store(payloads.sparkSession, store_dir)
    attempts = checkpoint(
        get_backfill_attempts(store.players.read(), store.player_ranks.read(), payloads)
    )
    ranked_attempts = attempts.filter("standing IS NOT NULL")
    new_snapshots = ranked_attempts.selectExpr(
        "puuid", "standing.*", "fetched_ts AS snapshot_ts"
    )
    jobs = [
        partial(store.player_ranks.append, new_snapshots),
        count_attempts(attempts).first,
    ]
    snapshots, counts = run_concurrently(store.spark, jobs)
    log.info("rank backfill: %s", counts.asDict())
    return BackfillResult(snapshots, *counts)
