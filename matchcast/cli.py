"""Command-line interface with one subcommand per job. See ``python -m matchcast --help``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from matchcast.models import diagnostics, experiments, importance, promotion, training
from matchcast.models.settings import BoostingConfig
from matchcast.plans import (
    crawl_cycles,
    end_to_end,
    ingest,
    live,
    prediction,
    ranks,
    refresh,
)
from matchcast.plans.change_log import ingest_daily
from matchcast.plans.crawl import DEFAULT_MATCH_BUDGET
from matchcast.plans.crawl_starts import propose_crawl_starts
from matchcast.plans.form import MATCH_LIST_LENGTH
from matchcast.queries import (
    crawl,
    features,
    models,
    reports,
    scans,
    serving,
    store,
    streams,
)
from matchcast.schemas import PREDICTION_REQUESTS
from matchcast.session import build_session
from matchcast.sources.dataset import Dataset, HistoryTables
from matchcast.sources.json_lines import (
    LIVE_FEED,
    MATCH_FEED,
    RANK_FEED,
    filter_valid_records,
)
from matchcast.sources.literals import create_local_df
from matchcast.sources.store import Store
from matchcast.streaming.fresh_scores import PollPredictions
from matchcast.streaming.runner import StreamConfig, read_lines_stream
from matchcast.streaming.serving import LivePredictions
from matchcast.streaming.store_updates import stream_ingest_lines

QUERIES = {
    name: function
    for module in (crawl, features, models, reports, scans, serving, store, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}

OPTIONS = {
    "name": dict(
        choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    ),
    "--data": dict(
        required=True, help="folder of input tables, one <name>.parquet each"
    ),
    "--landing": dict(
        required=True, help="folder of JSON Lines files, one subfolder per feed"
    ),
    "--store": dict(required=True, help="folder of the stored tables"),
    "--bundle": dict(required=True, help="folder of the saved model"),
    "--table": dict(
        required=True, help="folder of the table that the job keeps current"
    ),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--progress": dict(
        required=True, help="folder in which the stream keeps its progress"
    ),
    "--every": dict(
        help="keep running and look for files this often, such as '60 seconds'"
    ),
    "--budget": dict(
        type=int,
        default=DEFAULT_MATCH_BUDGET,
        help="new matches after which no visit begins",
    ),
    "--list-length": dict(
        type=int, default=MATCH_LIST_LENGTH, help="matches read per player"
    ),
    "--weekly": dict(action="store_true", help="run one cycle per week of fetches"),
    "--max-rounds": dict(type=int, help="limit on boosting rounds"),
    "--resume": dict(
        help="folder in which the fit saves its rounds, and finds them after a stop"
    ),
    "--folds": dict(type=int, default=3, help="folds of the cross-validation"),
    "--by-row": dict(
        action="store_true", help="validate on single rows, not on whole matches"
    ),
    "--latest-rank": dict(
        action="store_true", help="use newest ranks, not those at game time"
    ),
    "--player": dict(
        nargs=2, metavar=("NAME", "TAG"), help="answer for one player only"
    ),
}


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[args.name](spark, args.data)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Create the store if needed, and load existing players, matches, participants and ranks."""
    Store(spark, args.store).load(Dataset(spark, args.data))


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed match payloads into the store."""
    ingest.ingest_matches(Dataset(spark, args.data).match_payloads, args.store)


def run_ingest_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert landed match payloads in daily batches, logging every insert and update."""
    return ingest_daily(Dataset(spark, args.data).match_payloads, args.store)


def run_ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Update the store from raw match and rank JSON Lines files."""
    end_to_end.ingest_landed_files(spark, args.landing, args.store)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a rank snapshot for every player who has none."""
    ranks.backfill_ranks(Dataset(spark, args.data).rank_payloads, args.store)


def run_crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl landed matches into the store, starting from the seed players."""
    dataset = Dataset(spark, args.data)
    job = crawl_cycles.crawl_weekly if args.weekly else crawl_cycles.crawl_cycle
    inputs = dataset.crawl_starts, dataset.accounts, dataset.match_payloads
    job(*inputs, args.store, args.budget, args.list_length)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Add landed match payloads to the store's archive without crawling them."""
    archive = crawl_cycles.open_store_archive(Store(spark, args.store))
    archive.add(Dataset(spark, args.data).match_payloads)


def run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the latest archived matches for the requested players, or for a single player."""
    archive = crawl_cycles.open_store_archive(Store(spark, args.store))
    return archive.answer(
        _load_prediction_requests(spark, args), Dataset(spark, args.data).accounts
    )


def run_propose_starts(spark: SparkSession, args: Namespace) -> None:
    """Write a seed player for each group of unstored matches that no crawl reaches."""
    dataset = Dataset(spark, args.data)
    stored_matches = Store(spark, args.store).ranked_matches.read()
    propose_crawl_starts(
        dataset.crawl_starts,
        dataset.accounts,
        dataset.match_payloads,
        stored_matches,
        args.table,
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each stored table to one row per key and one file per bucket."""
    for table in Store(spark, args.store).tables.values():
        table.compact()


def run_features(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh the feature table from the store."""
    refresh.refresh_features(spark, args.store, args.table)


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train the win model on the store and save its bundle."""
    config = BoostingConfig(args.max_rounds) if args.max_rounds else BoostingConfig()
    training.train_model(_load_history(spark, args), args.bundle, config, args.resume)


def run_promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain, and promote the new model if it beats the saved one on newly stored matches."""
    promotion.promote_model(
        spark, args.store, args.bundle, _get_experiment_config(args)
    )
    return (
        promotion.decisions(spark, args.bundle)
        .read()
        .orderBy("decision_no", ascending=False)
    )


def run_importance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank a saved model's features by permutation importance (drop in accuracy)."""
    return importance.feature_importance(_load_history(spark, args), args.bundle)


def run_evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the win model's accuracy on held-out matches."""
    examples, _ = training.prepare_examples(_load_history(spark, args))
    examples = replace(examples, validate_by_row=args.by_row)
    return diagnostics.evaluation_report(examples, _get_experiment_config(args))


def run_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune tree depth and learning rate by cross-validation, and save the best model's bundle."""
    candidates = experiments.depth_and_rate_candidates(_get_experiment_config(args))
    return experiments.tune_model(
        _load_history(spark, args), args.bundle, candidates, args.folds
    )


def run_backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a walk-forward backtest, evaluating each patch after training on earlier games."""
    return experiments.walk_forward_backtest(
        _load_history(spark, args), _get_experiment_config(args)
    )


def run_predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score all prediction requests, or a single player's, with a saved model bundle."""
    responses = prediction.Responses.of(Dataset(spark, args.data))
    return prediction.predict_live(
        _load_prediction_requests(spark, args), responses, args.bundle
    )


def run_predict_files(spark: SparkSession, args: Namespace) -> None:
    """Score the prediction requests from raw account, live, rank and match records."""
    dataset = Dataset(spark, args.data)
    paths = args.landing, args.bundle, args.table
    end_to_end.predict_from_landed_files(
        dataset.prediction_requests, dataset.accounts, *paths
    )


def run_stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream raw match records into the store as they arrive."""
    lines = read_lines_stream(spark, MATCH_FEED, args.landing)
    stream_ingest_lines(
        lines, args.store, StreamConfig(args.progress, args.every)
    ).awaitTermination()


def run_stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score live games from raw roster records as they arrive."""
    dataset = Dataset(spark, args.data)
    stream_config = StreamConfig(args.progress, args.every)
    polls = filter_valid_records(read_lines_stream(spark, LIVE_FEED, args.landing))
    profiles = live.build_player_profiles(dataset.rank_payloads, dataset.match_payloads)
    LivePredictions(spark, args.table).follow(
        polls, profiles, args.bundle, stream_config
    ).awaitTermination()


def run_stream_fresh(spark: SparkSession, args: Namespace) -> None:
    """Score every poll with point-in-time ranks and form from the live, rank and match feeds."""
    feeds = (LIVE_FEED, RANK_FEED, MATCH_FEED)
    feed_streams = [
        filter_valid_records(read_lines_stream(spark, feed, args.landing))
        for feed in feeds
    ]
    stream_config = StreamConfig(args.progress, args.every)
    PollPredictions(spark, args.table).follow(
        *feed_streams, args.bundle, stream_config
    ).awaitTermination()


def _load_prediction_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.player:
        return create_local_df(spark, [(1, *args.player)], PREDICTION_REQUESTS)
    return Dataset(spark, args.data).prediction_requests


def _get_experiment_config(args: Namespace) -> BoostingConfig:
    return (
        BoostingConfig(args.max_rounds) if args.max_rounds else diagnostics.EXPERIMENT
    )


def _load_history(spark: SparkSession, args: Namespace) -> HistoryTables:
    return Store(spark, args.store).history()._replace(latest_rank=args.latest_rank)


COMMANDS: dict[str, tuple[Callable, str]] = {
    "query": (run_query, "name --data --output"),
    "load": (run_load, "--data --store"),
    "ingest": (run_ingest, "--data --store"),
    "ingest-days": (run_ingest_days, "--data --store --output"),
    "ingest-files": (run_ingest_files, "--landing --store"),
    "backfill-ranks": (run_backfill, "--data --store"),
    "crawl": (run_crawl, "--data --store --budget --list-length --weekly"),
    "archive": (run_archive, "--data --store"),
    "history": (run_history, "--data --store --player --output"),
    "propose-starts": (run_propose_starts, "--data --store --table"),
    "compact": (run_compact, "--store"),
    "features": (run_features, "--store --table"),
    "train": (run_train, "--store --bundle --max-rounds --resume --latest-rank"),
    "promote": (run_promote, "--store --bundle --max-rounds --output"),
    "importance": (run_importance, "--store --bundle --latest-rank --output"),
    "evaluate": (run_evaluate, "--store --max-rounds --by-row --latest-rank --output"),
    "tune": (run_tune, "--store --bundle --max-rounds --folds --latest-rank --output"),
    "backtest": (run_backtest, "--store --max-rounds --latest-rank --output"),
    "predict": (run_predict, "--data --bundle --player --output"),
    "predict-files": (run_predict_files, "--data --landing --bundle --table"),
    "stream-ingest": (run_stream_ingest, "--landing --store --progress --every"),
    "stream-score": (
        run_stream_score,
        "--landing --data --bundle --table --progress --every",
    ),
    "stream-fresh": (run_stream_fresh, "--landing --bundle --table --progress --every"),
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="matchcast")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write or show its result if it has one."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchcast").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
