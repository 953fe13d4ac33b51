"""Crawl queries and ingestion reports over raw match payloads."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions.times import epoch_week
from matchcast.plans import crawl, crawl_cycles, crawl_starts, form, ingest_reports
from matchcast.plans.archive import MatchArchive
from matchcast.sources.dataset import Dataset
from matchcast.sources.scratch import iter_period_partitions, new_scratch_path
from matchcast.sources.store import Store


def _get_crawl_inputs(data: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
    return data.crawl_starts, data.accounts, data.match_payloads


def _open_crawl_graph(data: Dataset) -> crawl.CrawlGraph:
    return crawl_cycles.open_graph(*_get_crawl_inputs(data), Store.trial(data))


def crawl_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one crawl and return the matches it stores, with their discovery order and visit."""
    data = Dataset(spark, data_dir)
    return crawl_cycles.crawl_cycle(
        *_get_crawl_inputs(data), Store.trial(data).folder
    ).found


def crawl_cycle_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player table after one crawl, flagging new and visited players."""
    data = Dataset(spark, data_dir)
    store = Store.trial(data)
    visits = crawl_cycles.crawl_cycle(*_get_crawl_inputs(data), store.folder).visits
    return (
        store.players.read()
        .join(data.players.selectExpr("puuid", "false AS is_new"), "puuid", "left")
        .join(visits.selectExpr("puuid", "true AS visited"), "puuid", "left")
        .fillna({"is_new": True, "visited": False})
    )


def crawl_repeated_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental crawl per fetch week against the same store and return their counts."""
    data = Dataset(spark, data_dir)
    return crawl_cycles.crawl_weekly(*_get_crawl_inputs(data), Store.trial(data).folder)


def crawl_budget_visits(
    spark: SparkSession, data_dir: str, budget: int = 250
) -> DataFrame:
    """Return a short crawl's visit log, showing where its budget runs out. Nothing is stored."""
    return crawl.walk(_open_crawl_graph(Dataset(spark, data_dir)), budget).visit_log()


def snowball_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player reachable by a crawl with no budget limit, with their hop count."""
    return crawl.find_reachable_players(_open_crawl_graph(Dataset(spark, data_dir)))


def propose_crawl_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player components connected by unstored matches; propose a seed for any without one."""
    data = Dataset(spark, data_dir)
    table_dir = new_scratch_path(spark, "proposed-starts")
    return crawl_starts.propose_crawl_starts(
        *_get_crawl_inputs(data), data.ranked_matches, table_dir
    )


def lookup_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested player's ten latest matches from an archive loaded in weekly batches."""
    data = Dataset(spark, data_dir)
    archive = MatchArchive(spark, new_scratch_path(spark, "archive"))
    for _, payloads in iter_period_partitions(
        data.match_payloads, epoch_week("fetched_ts")
    ):
        archive.add(payloads)
    return archive.answer(data.prediction_requests, data.accounts)


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's 20 latest matches across all queues."""
    return form.get_recent_matches(Dataset(spark, data_dir).match_payloads)


def next_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in newly landed matches who are not yet stored."""
    data = Dataset(spark, data_dir)
    return ingest_reports.find_next_frontier(
        data.match_payloads, data.ranked_matches, data.players
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each fetched match document."""
    data = Dataset(spark, data_dir)
    return ingest_reports.classify_ingest_outcomes(
        data.match_payloads, data.ranked_matches
    )


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null fields that cause ingestion to skip a document, match or participant."""
    return ingest_reports.find_missing_required_fields(
        Dataset(spark, data_dir).match_payloads
    )


def new_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents fetched, accepted and stored as new matches per day."""
    data = Dataset(spark, data_dir)
    return ingest_reports.compute_daily_ingest_counts(
        data.match_payloads, data.ranked_matches
    )


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct match and player counts per region and day."""
    return ingest_reports.estimate_coverage(Dataset(spark, data_dir).match_payloads)
