"""Crawls that persist their results: a single cycle, or one per week of landed documents.

The stored match rows determine what a crawl discovers, so a cycle writes them last. An interrupted
cycle repeats the same traversal on the next run and completes its writes.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.times import epoch_week
from matchcast.operators.joins import Bounded
from matchcast.plans import documents, ingest
from matchcast.plans.archive import MatchArchive
from matchcast.plans.crawl import (
    DEFAULT_MATCH_BUDGET,
    CrawlGraph,
    CrawlTraversal,
    start_players,
    walk,
)
from matchcast.plans.form import MATCH_LIST_LENGTH
from matchcast.schemas import FETCH_ORDER, INT, LONG, RANKED_MATCHES, record
from matchcast.session import run_concurrently
from matchcast.sources.scratch import checkpoint, iter_period_partitions
from matchcast.sources.spec import TableSpec
from matchcast.sources.store import Store
from matchcast.sources.table import Table

log = logging.getLogger(__name__)

CYCLE_LOG = TableSpec(
    record(week=LONG, n_visited=LONG, max_depth=INT, n_new=LONG, total_new=LONG),
    ("week",),
)

# Visits take their timestamp and region from the latest fetch, so reruns are deterministic.
# If no document has landed yet, there is no latest fetch and nothing is stored.
_LATEST_FETCH_EXPR = f"max(struct({', '.join(FETCH_ORDER)}, region))"


def crawl_cycle(
    starts: DataFrame,
    accounts: DataFrame,
    payloads: DataFrame,
    store_dir: str,
    budget: int = DEFAULT_MATCH_BUDGET,
    list_length: int = MATCH_LIST_LENGTH,
) -> CrawlTraversal:
    """Run one crawl and store every document it read and every player it visited.

    ``payloads`` are added to the store's archive, so later cycles need only newly landed documents.
    """
    store = Store(payloads.sparkSession, store_dir)
    graph = open_graph(starts, accounts, payloads, store, list_length)
    jobs = [
        partial(walk, graph, budget),
        partial(_get_latest_fetch, payloads, graph.archive),
    ]
    crawl, latest_fetch, _ = run_concurrently(
        store.spark, [*jobs, store.players.bucket_adopted_rows]
    )
    if latest_fetch:
        store.ranked_matches.append(
            _write_participants_and_players(store, graph.archive, crawl, latest_fetch)
        )
    log.info(
        "crawl visited %d players and stored %d new matches",
        crawl.n_visited,
        crawl.n_new,
    )
    return crawl


def crawl_weekly(
    starts: DataFrame,
    accounts: DataFrame,
    payloads: DataFrame,
    store_dir: str,
    budget: int = DEFAULT_MATCH_BUDGET,
    list_length: int = MATCH_LIST_LENGTH,
) -> DataFrame:
    """Run one cycle per fetch week over all documents landed by then, and return the cycle log.

    Each cycle archives its own week, restarts from the seed players and skips matches stored by
    earlier cycles. A week is committed when its match rows are written, and a later call resumes
    from the first uncommitted week.
    """
    store = Store(payloads.sparkSession, store_dir)
    cycle_log = Table(store.spark, f"{store.folder}/crawl_cycles", CYCLE_LOG)
    archive = open_store_archive(store, list_length)
    graph = CrawlGraph(
        archive, store.ranked_matches, start_players(starts, accounts), list_length
    )
    for week, week_payloads in iter_period_partitions(
        payloads, epoch_week("fetched_ts")
    ):
        if not store.ranked_matches.has_reached({"crawl_week": week}):
            jobs = [
                partial(archive.add, week_payloads),
                partial(_get_latest_fetch, week_payloads, archive),
            ]
            _, latest_fetch = run_concurrently(store.spark, jobs)
            crawl = walk(graph, budget)
            new_matches = _write_participants_and_players(
                store, archive, crawl, latest_fetch
            )
            _finish_week(store, cycle_log, week, crawl, new_matches)
    return cycle_log.read()


def open_graph(
    starts: DataFrame,
    accounts: DataFrame,
    payloads: DataFrame,
    store: Store,
    list_length: int = MATCH_LIST_LENGTH,
) -> CrawlGraph:
    """Build the crawl graph, archiving ``payloads`` and resolving the seed names concurrently."""
    archive = open_store_archive(store, list_length)
    jobs = [partial(start_players, starts, accounts), partial(archive.add, payloads)]
    return CrawlGraph(
        archive,
        store.ranked_matches,
        run_concurrently(store.spark, jobs)[0],
        list_length,
    )


def open_store_archive(
    store: Store, list_length: int = MATCH_LIST_LENGTH
) -> MatchArchive:
    """Open the store's archive with support for match lists of at least ``list_length`` entries."""
    return MatchArchive(
        store.spark, f"{store.folder}/archive", max(list_length, MATCH_LIST_LENGTH)
    )


def _get_latest_fetch(payloads: DataFrame, archive: MatchArchive) -> tuple | None:
    latest_fetch = payloads.selectExpr(_LATEST_FETCH_EXPR).first()[0]
    return (
        latest_fetch
        or archive.documents.read().selectExpr(_LATEST_FETCH_EXPR).first()[0]
    )


def _finish_week(
    store: Store,
    cycle_log: Table,
    week: int,
    crawl: CrawlTraversal,
    new_matches: DataFrame,
) -> None:
    total_new = store.ranked_matches.marks.get("crawl_total", 0) + crawl.n_new
    cycle_log.offer(
        crawl.visits.selectExpr(
            f"{week} AS week",
            "count(*) AS n_visited",
            "max(depth) AS max_depth",
            f"{crawl.n_new} AS n_new",
            f"{total_new} AS total_new",
        )
    )
    store.ranked_matches.append(
        new_matches, {"crawl_week": week, "crawl_total": total_new}
    )
    log.info("crawl of week %d stored %d new matches", week, crawl.n_new)


def _write_participants_and_players(
    store: Store, archive: MatchArchive, crawl: CrawlTraversal, latest_fetch: tuple
) -> DataFrame:
    """Write a crawl's participants and players, and return the match rows for the caller to write."""
    match_ids = Bounded.computed(crawl.lists_read.rows.select("match_id").distinct())
    archived = archive.documents_of(match_ids)
    payloads = archived.drop("match_id")
    visits = crawl.visits.withColumns(
        dict(zip([*FETCH_ORDER, "region"], map(F.lit, latest_fetch)))
    )
    player_updates = ingest.extract_player_updates(payloads).unionByName(
        ingest.to_player_updates(visits)
    )

    def build_match_rows() -> DataFrame:
        new_match_ids = (
            Bounded(crawl.found, crawl.n_new).only("match_id").broadcast_if_small()
        )
        new_payloads = archived.join(new_match_ids, "match_id", "left_semi").drop(
            "match_id"
        )
        return checkpoint(documents.flatten(new_payloads).select(RANKED_MATCHES.names))

    jobs = [
        partial(ingest.upsert_players, player_updates, store.players),
        partial(ingest.insert_participants, payloads, store.participants),
        build_match_rows,
    ]
    return run_concurrently(store.spark, jobs)[-1]
