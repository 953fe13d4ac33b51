"""Streaming ingestion of API responses into the store.

Micro-batches never read the store. Rows are appended with their fetch metadata and deduplicated on
read: for each key, the existing row takes precedence, then the earliest fetch. The resulting tables
therefore match a batch ingest of the same responses.

A crawl fetches a match once for each of its players. To avoid writing all those duplicates, the
stream tracks the earliest fetch per match and roster in Spark's RocksDB state store. The state only
reduces writes, so it can safely expire: a duplicate that arrives after eviction is written again
and discarded when the table is read or compacted.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchcast.operators.joins import Bounded
from matchcast.plans import documents, ingest, ranks
from matchcast.schemas import FETCH_ORDER
from matchcast.session import run_concurrently
from matchcast.sources.json_lines import MATCH_FEED, filter_valid_records, quarantine
from matchcast.sources.scratch import checkpoint
from matchcast.sources.store import Store, aggregate_sightings
from matchcast.sources.table import ProgressMarkers
from matchcast.streaming.runner import StreamConfig, state_on_disk

# State retention. Most fetches of a match occur while it is in its players' recent match history.
MEMORY = "28 days"


def stream_ingest(
    payloads: DataFrame, store_dir: str, schedule: StreamConfig, memory: str = MEMORY
) -> StreamingQuery:
    """Upsert matches, participants and players from a stream of match documents.

    Documents are deduplicated within tumbling processing-time windows of length ``memory``. State
    is evicted when a window closes. The window length does not affect the resulting tables.
    """
    return _start_ingest_stream(
        payloads, store_dir, schedule, memory, lambda batch: batch
    )


def stream_ingest_lines(
    parsed_lines: DataFrame,
    store_dir: str,
    schedule: StreamConfig,
    memory: str = MEMORY,
) -> StreamingQuery:
    """Like :func:`stream_ingest` for raw lines; malformed ones go to the store's ``quarantine``."""

    def quarantine_and_filter(lines: DataFrame) -> DataFrame:
        quarantine(lines, MATCH_FEED, f"{store_dir}/quarantine")
        return filter_valid_records(lines)

    return _start_ingest_stream(
        parsed_lines, store_dir, schedule, memory, quarantine_and_filter
    )


def stream_players(
    payloads: DataFrame, store_dir: str, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert each player's first and last sighting from a stream of match documents."""
    store = Store(payloads.sparkSession, store_dir)
    return schedule.start(payloads, partial(_upsert_sightings, store))


def stream_ranks(
    payloads: DataFrame, store_dir: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append snapshots to the rank history from a stream of rank responses."""
    table = Store(payloads.sparkSession, store_dir).player_ranks

    def process_batch(batch: DataFrame, marks: ProgressMarkers) -> None:
        table.offer(ranks.extract_snapshot_rows(batch), marks)

    return schedule.start(payloads, process_batch)


def get_earliest_fetches(payloads: DataFrame, memory: str = MEMORY) -> DataFrame:
    """Return the earliest fetch id per group of accepted documents with the same storable keys.

    All other documents in a group are superseded on every key, regardless of what is stored. The
    watermark is on arrival time, so old fetches are not dropped as late data.
    """
    required_fields = (
        f"seat.{documents.SEAT_FIELDS[name]}"
        for name in documents.REQUIRED_PARTICIPANT_FIELDS
    )
    is_storable = " AND ".join(f"{field} IS NOT NULL" for field in required_fields)
    roster_hash = F.expr(
        f"xxhash64(filter(info.participants, seat -> {is_storable}).puuid)"
    )
    accepted_df = documents.accepted(payloads).withColumn("arrived", _arrival_time())
    grouped = accepted_df.withWatermark("arrived", "0 seconds").groupBy(
        F.window("arrived", memory),
        "match_id",
        F.expr(documents.IS_COMPLETE),
        roster_hash,
    )
    earliest_fetches = grouped.agg(F.min(F.struct(*FETCH_ORDER)).alias("first"))
    return earliest_fetches.selectExpr("first.fetch_id AS first_fetch_id")


def _arrival_time() -> Column:
    """Return the micro-batch timestamp, which is constant across its rows and across replays."""
    return F.current_timestamp()


def _filter_earliest_fetches(payloads: DataFrame, fetch_ids: Bounded) -> DataFrame:
    """Filter to ``fetch_ids``. If empty (clock set back past the watermark), keep all rows."""
    if not fetch_ids.at_most:
        return payloads
    return payloads.join(fetch_ids.broadcast_if_small(), "fetch_id", "left_semi")


def _start_ingest_stream(
    stream: DataFrame,
    store_dir: str,
    schedule: StreamConfig,
    memory: str,
    preprocess: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start ingestion. Each batch holds the input rows and their groups' earliest fetches so far."""
    store = Store(stream.sparkSession, store_dir)

    def process_batch(batch: DataFrame, marks: ProgressMarkers) -> None:
        batch = checkpoint(batch)
        payloads = preprocess(
            batch.filter("first_fetch_id IS NULL").drop("first_fetch_id")
        )
        fetch_ids = batch.selectExpr("first_fetch_id AS fetch_id").dropna()
        writes = [
            lambda: _upsert_matches(
                store,
                _filter_earliest_fetches(payloads, Bounded.counted(fetch_ids)),
                marks,
            ),
            lambda: store.rejected_documents.offer(
                ingest.extract_rejected_rows(payloads), marks
            ),
            partial(_upsert_sightings, store, payloads, marks),
        ]
        run_concurrently(batch.sparkSession, writes)

    combined_df = stream.unionByName(
        get_earliest_fetches(stream, memory), allowMissingColumns=True
    )
    with state_on_disk(stream.sparkSession):
        return schedule.start(combined_df, process_batch, mode="update")


def _upsert_matches(store: Store, batch: DataFrame, marks: ProgressMarkers) -> None:
    writes = [
        lambda: store.participants.offer(ingest.extract_participant_rows(batch), marks),
        lambda: store.ranked_matches.offer(ingest.extract_match_rows(batch), marks),
    ]
    run_concurrently(batch.sparkSession, writes)


def _upsert_sightings(store: Store, batch: DataFrame, marks: ProgressMarkers) -> None:
    store.players.offer(
        aggregate_sightings(ingest.extract_player_updates(batch)), marks
    )
