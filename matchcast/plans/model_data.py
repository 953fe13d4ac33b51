"""The rows that models learn from: split by match, with champion rates from the training side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import fill_missing_win_rate, outcome_label
from matchcast.functions.splits import (
    HOLDOUT_PERCENT,
    SEED,
    TEST,
    is_test_match,
    assign_match_split,
)
from matchcast.operators.joins import Bounded
from matchcast.operators.sampling import build_exact_sample_filter
from matchcast.operators.sides import ALL_STRENGTHS
from matchcast.plans.features import PlayerTimelines
from matchcast.schemas import DOUBLE, INT, LONG, STRING, record
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.scratch import materialize_to_parquet
from matchcast.sources.spec import TableSpec

ROW_KEY = ("match_id", "puuid")

# Model features in training order, followed by the categorical subset.
FEATURE_SCHEMA = record(
    champion_id=STRING,
    team_position=STRING,
    league_points=INT,
    wins=INT,
    losses=INT,
    winrate=DOUBLE,
    rank=INT,
    team_avg_points=DOUBLE,
    enemy_avg_points=DOUBLE,
    lp_diff=DOUBLE,
    rank_diff=DOUBLE,
    winrate_diff=DOUBLE,
    team_avg_rank=DOUBLE,
    enemy_avg_rank=DOUBLE,
    team_avg_wr=DOUBLE,
    enemy_avg_wr=DOUBLE,
    champ_wr=DOUBLE,
    team_avg_cwr=DOUBLE,
    enemy_avg_cwr=DOUBLE,
    champ_wr_diff=DOUBLE,
)
FEATURES = tuple(FEATURE_SCHEMA.names)
CATEGORICAL = ("champion_id", "team_position")

CHAMPION_RATES = TableSpec(
    record(champion_id=STRING, n_games=LONG, n_wins=LONG, champ_wr=DOUBLE),
    ("champion_id",),
)


def split_by_match(participants: DataFrame) -> DataFrame:
    """Return each match's train/test assignment and row count."""
    row_counts = participants.groupBy("match_id").agg(F.count("*").alias("n_rows"))
    return row_counts.select("match_id", assign_match_split().alias("split"), "n_rows")


def validation_size(n_rows: int, percent: int = HOLDOUT_PERCENT) -> int:
    """Return the validation set size: ``percent`` of ``n_rows`` training rows, rounded up."""
    return -(-n_rows * percent // 100)


def is_validation_row(
    train: DataFrame, by_match: bool = False, seed: int = SEED
) -> Column:
    """Return a predicate that selects validation rows from the training set.

    Rows are sampled individually by default, so a match can leak across both sets and inflate
    validation accuracy. ``by_match`` samples the same fraction of whole matches instead.
    """
    sample_keys = (
        train.select("match_id").distinct() if by_match else train.select(*ROW_KEY)
    )
    return build_exact_sample_filter(
        sample_keys, sample_keys.columns, validation_size, seed
    )


def is_validation_row_by_match(train: DataFrame, seed: int = SEED) -> Column:
    """Return a predicate that selects the exact validation fraction of rows, match by match."""
    return build_exact_sample_filter(
        train, ROW_KEY, validation_size, seed, together=["match_id"]
    )


def split_validation_rows(participants: DataFrame, by_match: bool = False) -> DataFrame:
    """Assign each row to the ``test``, ``validation`` or ``fit`` split."""
    rows = participants.select(*ROW_KEY, is_test_match().alias("is_test"))
    is_validation = is_validation_row(rows.filter("NOT is_test"), by_match)
    split = (
        F.when(F.col("is_test"), TEST)
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return rows.withColumn("split", split)


def aggregate_champion_stats(participants: DataFrame) -> DataFrame:
    """Aggregate games, wins and unsmoothed win rate per champion, for batch or streaming input."""
    return (
        participants.groupBy("champion_id")
        .agg(F.count("*").alias("n_games"), F.sum("win").alias("n_wins"))
        .withColumn("champion_id", F.col("champion_id").cast("string"))
        .selectExpr("*", "n_wins / n_games AS champ_wr")
    )


def champion_rates(participants: DataFrame) -> DataFrame:
    """Compute champion statistics from training matches only, to avoid test set leakage."""
    return aggregate_champion_stats(participants.filter(~is_test_match()))


def rate_lookup(rates: DataFrame) -> Bounded:
    """Compute champion rates once, for any number of :func:`with_champion_rate` joins."""
    return Bounded.computed(rates.select("champion_id", "champ_wr"))


def with_champion_rate(participants: DataFrame, rates: Bounded) -> DataFrame:
    """Add ``champ_wr`` from a :func:`rate_lookup`, defaulting to 50% for unseen champions."""
    lookup = rates.broadcast_if_small().withColumnRenamed("champion_id", "rated")
    return (
        participants.join(lookup, F.expr("string(champion_id) = rated"), "left")
        .withColumn("champ_wr", fill_missing_win_rate("champ_wr"))
        .drop("rated")
    )


def model_dataset(history: HistoryTables, rates: Bounded | None = None) -> DataFrame:
    """Build one row per participant with the 20 features, label, split and team.

    Champion win rates are computed from the training split of ``history`` unless a
    :func:`rate_lookup` is provided, for example when a saved model scores newer matches.
    """
    if rates is None:
        rates = rate_lookup(champion_rates(history.participants))
    timelines = PlayerTimelines(history)
    return finalize_dataset(
        timelines, timelines.rated_seats(), rates, assign_match_split()
    )


def build_complete_rows_dataset(
    history: HistoryTables, categorical: bool = False
) -> DataFrame:
    """Build the model dataset from complete rows only.

    Champion and role are strings if ``categorical`` is set, and numeric otherwise.
    """
    timelines = PlayerTimelines(history)
    participants = materialize_to_parquet(
        timelines.complete_seats(categorical=categorical), "complete-seats"
    )
    return finalize_dataset(
        timelines,
        participants,
        rate_lookup(champion_rates(participants)),
        assign_match_split(),
    )


def finalize_dataset(
    timelines: PlayerTimelines, participants: DataFrame, rates: Bounded, split: Column
) -> DataFrame:
    """Add champion win rate, team comparison features, split and label to enriched participants."""
    dataset = timelines.compare_sides(
        with_champion_rate(participants, rates), ALL_STRENGTHS
    )
    dataset = dataset.withColumns(
        {"split": split, "label": outcome_label(F.col("win") == 1)}
    )
    return dataset.selectExpr(*ROW_KEY, "team_id", "split", *FEATURES, "label")
