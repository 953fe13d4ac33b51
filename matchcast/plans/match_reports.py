"""Reports on pre-game team imbalance in stored matches and how well it predicts the outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import WIN, encode_rank
from matchcast.game import BLUE
from matchcast.operators.sides import (
    ALL_STRENGTHS,
    ROUNDING_TOLERANCE,
    PLAYER_STRENGTHS,
    RANK,
    blue_win_label,
    rounded_difference,
    aggregate_side_means,
)
from matchcast.plans import model_data
from matchcast.plans.features import PlayerTimelines
from matchcast.sources.dataset import HistoryTables

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The quantile sketch's rank error is at most 1 / accuracy of the match count.
_QUANTILE_ACCURACY = 2_000


def compute_team_means(history: HistoryTables) -> DataFrame:
    """Compute team size and mean league points, rank and recent win rate per match and team."""
    return (
        PlayerTimelines(history)
        .rated_seats()
        .groupBy("match_id", "team_id")
        .agg(
            F.count("*").alias("n_players"),
            F.count("rank").alias("n_ranked"),
            F.avg("league_points").alias("avg_points"),
            F.avg("rank").alias("avg_rank"),
            F.avg("winrate").alias("avg_winrate"),
        )
    )


def compute_match_side_means(history: HistoryTables) -> DataFrame:
    """Return one row per match with each team's four mean strength metrics and ``blue_win``."""
    rates = model_data.rate_lookup(model_data.champion_rates(history.participants))
    participants = model_data.with_champion_rate(
        PlayerTimelines(history).rated_seats(), rates
    )
    return aggregate_side_means(
        participants, "match_id", ALL_STRENGTHS, blue_win_label().alias("blue_win")
    )


def compute_baseline_accuracy(dataset: DataFrame) -> DataFrame:
    """Compute the accuracy of each single-feature baseline rule per split of a model dataset."""
    rules = {
        name: f"({name} > {ROUNDING_TOLERANCE}D) <=> true"
        for _, _, name in ALL_STRENGTHS
    }
    rules["blue_side"] = f"team_id = {BLUE}"
    is_win = f"label = '{WIN}'"
    correct_counts = [
        F.expr(f"count_if(({rule}) = ({is_win})) AS {name}")
        for name, rule in rules.items()
    ]
    return (
        dataset.groupBy("split")
        .agg(F.count("*").alias("n_rows"), *correct_counts)
        .unpivot(["split", "n_rows"], list(rules), "rule", "n_correct")
        .selectExpr(
            "rule", "split", "n_rows", "n_correct", "n_correct / n_rows AS accuracy"
        )
    )


def compute_win_rate_by_rank_gap(history: HistoryTables) -> DataFrame:
    """Compute the blue team's win rate by its lead in mean rank, floored to whole divisions."""
    participants = (
        PlayerTimelines(history).ranked_seats().withColumn("rank", encode_rank())
    )
    return (
        aggregate_side_means(
            participants, "match_id", [RANK], blue_win_label().alias("blue_win")
        )
        .selectExpr("int(floor(blue_rank - red_rank + 1e-9)) AS gap_bucket", "blue_win")
        .dropna()
        .groupBy("gap_bucket")
        .agg(
            F.expr("count(*) AS n_matches"),
            F.expr("count_if(blue_win = 1) AS n_blue_wins"),
        )
        .selectExpr("*", "n_blue_wins / n_matches AS blue_win_rate")
    )


def estimate_side_gap_quantiles(
    history: HistoryTables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate per-patch percentiles of the absolute team gap in points, rank and win rate."""
    gaps = {
        name: F.abs(rounded_difference(f"blue_{suffix}", f"red_{suffix}"))
        for _, suffix, name in PLAYER_STRENGTHS
    }
    estimates = F.percentile_approx(
        "gap", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        aggregate_side_means(
            PlayerTimelines(history).rated_seats(), "match_id", PLAYER_STRENGTHS
        )
        .join(history.matches, "match_id")
        .withColumns(gaps)
        .unpivot("game_version", list(gaps), "feature", "gap")
        .dropna(subset="gap")
        .groupBy("game_version", "feature")
        .agg(F.count("*").alias("n_matches"), estimates.alias("value"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "game_version",
            "feature",
            "n_matches",
            F.inline(F.arrays_zip("pct", "value")),
        )
        .select("game_version", "feature", "pct", "n_matches", "value")
    )
