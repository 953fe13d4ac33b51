"""Breadth-first crawl of the player-match graph over the landed documents.

A crawl visits a player, reads their latest matches and enqueues the players of every match that is
not yet stored. Visits follow FIFO order and stop once the budget of new matches is exhausted.
Each batch of the queue is processed with a few joins, and the order of a sequential traversal is
recovered by sorting: a player's queue position is the first match and seat (participant index) in
which they appear, and a match is discovered by the first queued player whose match list contains it.

Each batch looks up its players and matches in the archive and is sized to the remaining budget.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import Bounded
from matchcast.operators.keyed import first_per_key
from matchcast.operators.numbering import with_row_number, with_running_total
from matchcast.plans.accounts import NAME, resolve_names
from matchcast.plans.archive import MatchArchive
from matchcast.plans.form import MATCH_LIST_LENGTH
from matchcast.sources.scratch import checkpoint
from matchcast.sources.table import Table

# No visit begins once a crawl has found this many new matches.
DEFAULT_MATCH_BUDGET = 5000

# Minimum matches to expand per batch, since every batch has a fixed overhead of a few Spark jobs.
MIN_SLICE_MATCHES = 500

_QUEUE_POSITION = ("queued_by", "seat")
_DISCOVERY_ORDER = (*_QUEUE_POSITION, "recency")
_DISCOVERY_COLUMNS = ("match_id", "game_creation", "puuid", "depth", *_DISCOVERY_ORDER)
_LEVELS_PER_COMPACTION = 8


@dataclass(frozen=True)
class CrawlGraph:
    """Crawl inputs: the match archive, the already ``stored`` matches and the seed players.

    A match is expanded only if it is ranked, complete and not stored. Other matches still count
    toward the ``list_length`` limit of their players' match lists.
    """

    archive: MatchArchive
    stored: Table
    starts: Bounded
    list_length: int = MATCH_LIST_LENGTH

    def lists_of(self, players: Bounded) -> DataFrame:
        """Return the match list entries for ``players``, keeping the input columns."""
        return self.archive.latest(players, self.list_length)

    def unstored(self, matches: DataFrame) -> DataFrame:
        """Return the rows whose match is not in the store."""
        return self.stored.absent(matches, among=matches.select("match_id"))

    def seats_of(self, matches: Bounded) -> DataFrame:
        """Explode matches into ``seat`` and ``puuid`` rows, keeping input columns except ``match_id``."""
        participants = F.posexplode("info.participants.puuid").alias("seat", "puuid")
        other_columns = matches.rows.drop("match_id").columns
        return self.archive.documents_of(matches).select(*other_columns, participants)


def start_players(starts: DataFrame, accounts: DataFrame) -> Bounded:
    """Resolve the seed names into the initial queue, as participants of a placeholder match 0."""
    seed_names = Bounded.counted(starts)
    seed_accounts = accounts.join(seed_names.broadcast_if_small(), NAME, "left_semi")
    players = resolve_names(starts, seed_accounts).dropna(subset="puuid")
    queued = players.selectExpr(
        "puuid", "0 AS depth", "0L AS queued_by", "start_no AS seat"
    )
    return Bounded(checkpoint(queued), seed_names.at_most)


@dataclass(frozen=True)
class CrawlTraversal:
    """The result of one crawl: its player ``visits`` and the new matches it ``found``."""

    visits: DataFrame
    n_visited: int
    found: DataFrame
    n_new: int
    lists_read: Bounded

    def visit_log(self) -> DataFrame:
        """Return each visit with its match list length, new match count and running total."""
        list_counts = self.lists_read.rows.groupBy("visit_no").agg(
            F.expr("int(count(*)) AS n_listed")
        )
        new_counts = self.found.groupBy("visit_no").agg(
            F.expr("int(count(*)) AS n_new")
        )
        visits = self.visits.join(list_counts, "visit_no", "left").join(
            new_counts, "visit_no", "left"
        )
        log_df, _ = with_running_total(
            visits.fillna(0), "n_new", ["visit_no"], self.n_visited, "total_new"
        )
        return log_df


def walk(graph: CrawlGraph, budget: int = DEFAULT_MATCH_BUDGET) -> CrawlTraversal:
    """Crawl until ``budget`` new matches are found or the queue is empty; nothing is stored.

    The last visit reads its whole match list, so a crawl can exceed its budget by up to one list.
    """
    if budget < 1:
        raise ValueError("the budget must be at least 1")
    (discovered, n_new), queued = _find_matches(graph, budget)
    visited_filter = "true"
    if n_new >= budget:
        visited_filter, n_new = _find_budget_cutoff(
            discovered, budget, graph.list_length
        )
    queue = first_per_key(
        queued.rows.filter(visited_filter), ["puuid"], _QUEUE_POSITION
    )
    visits, n_visited = with_row_number(queue, _QUEUE_POSITION, n_new, "visit_no")
    visit_numbers = Bounded(visits.select("puuid", "visit_no"), n_visited)
    discovered = discovered.filter(visited_filter).join(
        visit_numbers.broadcast_if_small(), "puuid"
    )
    return CrawlTraversal(
        visits.select("visit_no", "puuid", "depth"),
        n_visited,
        discovered.selectExpr(
            "match_id",
            "game_creation",
            "found_no",
            "puuid AS found_by",
            "visit_no",
            "depth",
        ),
        n_new,
        Bounded(graph.lists_of(visit_numbers), n_visited * graph.list_length),
    )


def _find_matches(graph: CrawlGraph, budget: int) -> tuple[Bounded, Bounded]:
    """Return the numbered new matches and the queue, through the batch that reaches the budget.

    The queue holds the participants of the discovered matches in order, so a batch is a range of
    match numbers. Each batch has twice the matches needed to fill the budget at the previous batch's
    discovery rate. Re-enqueued players discover nothing: within a batch only their earliest position
    counts, and in later batches all their matches are already known.
    """
    queued = graph.starts
    batches = [graph.starts]
    discovered = []
    n_discovered, batch_range = 0, range(1)
    while True:
        new_matches = _visit_slice(graph, queued, batch_range, discovered)
        discovered = add_level(discovered, new_matches)
        n_discovered = n_discovered + new_matches.at_most
        if n_discovered >= budget or n_discovered < batch_range.stop:
            return reduce(Bounded.union, discovered), reduce(Bounded.union, batches)
        n_needed = math.ceil(
            (budget - n_discovered) * len(batch_range) / max(new_matches.at_most, 1)
        )
        batch_range = range(batch_range.stop, n_discovered + 1)[
            : max(MIN_SLICE_MATCHES, 2 * n_needed)
        ]
        batch_filter = f"found_no BETWEEN {batch_range[0]} AND {batch_range[-1]}"
        matches = Bounded(
            reduce(Bounded.union, discovered).rows.filter(batch_filter),
            len(batch_range),
        )
        matches_to_expand = matches.only(
            "match_id", "depth + 1 AS depth", "found_no AS queued_by"
        )
        queued = Bounded.computed(graph.seats_of(matches_to_expand))
        batches = add_level(batches, queued)


def _visit_slice(
    graph: CrawlGraph, queued: Bounded, batch_range: range, discovered: list[Bounded]
) -> Bounded:
    """Return the new matches for one queue batch, numbered after those already ``discovered``."""
    candidates = (
        graph.lists_of(queued).filter("storable").selectExpr(*_DISCOVERY_COLUMNS)
    )
    offset = 0
    if discovered:
        known = reduce(Bounded.union, discovered)
        candidates = candidates.join(
            known.broadcast_if_small(), "match_id", "left_anti"
        )
        offset = known.at_most
    new_matches = graph.unstored(
        first_per_key(candidates, ["match_id"], _DISCOVERY_ORDER)
    )
    new_matches = new_matches.withColumn("turn", F.col("queued_by") - batch_range.start)
    numbered, n_new = with_row_number(
        new_matches, ["turn", *_DISCOVERY_ORDER], len(batch_range), "found_no"
    )
    return Bounded(numbered.withColumn("found_no", F.col("found_no") + offset), n_new)


def _find_budget_cutoff(
    discovered: DataFrame, budget: int, list_length: int
) -> tuple[str, int]:
    """Return a SQL predicate for the visited queue positions and the match count after the last visit."""
    boundary_df = discovered.filter(
        f"found_no BETWEEN {budget} AND {budget + list_length}"
    )
    rows = sorted(boundary_df.select(*_QUEUE_POSITION, "found_no").collect())
    queued_by, seat, _ = rows[0]
    n_new = max(row.found_no for row in rows if row[:2] == (queued_by, seat))
    return (
        f"queued_by < {queued_by} OR queued_by = {queued_by} AND seat <= {seat}",
        n_new,
    )


def find_reachable_players(graph: CrawlGraph) -> DataFrame:
    """Return every player reachable by a crawl with no budget, with their minimum hop count.

    Without a budget the order of visits is irrelevant, so nothing is numbered.
    """
    frontier = Bounded(
        graph.starts.rows.select("puuid", "depth").distinct(), graph.starts.at_most
    )
    levels, edge_levels = [frontier], []
    while frontier.at_most or not edge_levels:
        candidates = (
            graph.lists_of(frontier)
            .filter("storable")
            .select("match_id", "puuid", "depth")
        )
        edges = Bounded(
            checkpoint(graph.unstored(candidates)), frontier.at_most * graph.list_length
        )
        matches_to_expand = edges.rows.selectExpr(
            "match_id", "depth + 1 AS depth"
        ).distinct()
        neighbors = (
            graph.seats_of(Bounded(matches_to_expand, edges.at_most))
            .select("puuid", "depth")
            .distinct()
        )
        visited = reduce(Bounded.union, levels).broadcast_if_small()
        frontier = Bounded.computed(neighbors.join(visited, "puuid", "left_anti"))
        levels = add_level(levels, frontier)
        edge_levels = add_level(edge_levels, edges)
    by_player = reduce(Bounded.union, edge_levels).rows.groupBy("puuid")
    edge_counts = by_player.agg(F.expr("int(count(*)) AS n_leads"))
    return (
        reduce(Bounded.union, levels).rows.join(edge_counts, "puuid", "left").fillna(0)
    )


def add_level(levels: list[Bounded], level: Bounded) -> list[Bounded]:
    """Append a materialized level, periodically compacting the list to keep query plans small."""
    if len(levels) >= _LEVELS_PER_COMPACTION:
        df, max_rows = reduce(Bounded.union, levels)
        levels = [Bounded(checkpoint(df.hint("rebalance")), max_rows)]
    return [*levels, level]
