"""Features that compare the two sides of a game, shared by training and serving."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.game import BLUE, RED
from matchcast.operators.joins import join_lookup
from matchcast.sources.scratch import materialize_to_parquet

# Equal means can differ by floating-point error; differences below this are treated as zero.
ROUNDING_TOLERANCE = 1e-12


class StrengthFeature(NamedTuple):
    """A per-player column, the suffix of its side means and the name of their difference."""

    column: str
    suffix: str
    difference: str


POINTS = StrengthFeature("league_points", "points", "lp_diff")
RANK = StrengthFeature("rank", "rank", "rank_diff")
FORM = StrengthFeature("winrate", "wr", "winrate_diff")
CHAMPION = StrengthFeature("champ_wr", "cwr", "champ_wr_diff")

PLAYER_STRENGTHS = (POINTS, RANK, FORM)
ALL_STRENGTHS = (*PLAYER_STRENGTHS, CHAMPION)

SIDES = {"blue": BLUE, "red": RED}


def team_mean(column: str, team_id: int) -> Column:
    """Average a column over one team's participants; null if there are no values."""
    return F.expr(f"avg(if(team_id = {team_id}, `{column}`, NULL))")


def team_mean_probability(team_id: int) -> Column:
    """Average ``prob`` over one team's participants; null if there are no values.

    Summing as decimal is exact, so equally rated sides tie instead of differing by rounding error.
    """
    return F.expr(
        f"double(avg(if(team_id = {team_id}, cast(prob AS decimal(19, 18)), NULL)))"
    )


def blue_win_label() -> Column:
    """Aggregate the blue side's result: 1 if any participant won, else 0; null if it has none."""
    return F.expr(f"max(if(team_id = {BLUE}, win, NULL))")


def rounded_difference(left: str, right: str) -> Column:
    """Return ``left - right``, treating differences within ``ROUNDING_TOLERANCE`` as zero."""
    return F.expr(
        f"if(abs({left} - {right}) < {ROUNDING_TOLERANCE}D, 0D, {left} - {right})"
    )


def side_mean_columns(features: Sequence[StrengthFeature]) -> list[Column]:
    """Return the ``blue_<suffix>`` and ``red_<suffix>`` aggregates for each feature."""
    return [mean.alias(name) for name, mean in _side_mean_exprs(features).items()]


def aggregate_side_means(
    participants: DataFrame,
    game_col: str,
    features: Sequence[StrengthFeature],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per game with ``blue_<suffix>``, ``red_<suffix>`` and any extra aggregates."""
    return participants.groupBy(game_col).agg(*side_mean_columns(features), *extra_aggs)


def compare_sides(
    participants: DataFrame,
    game_col: str,
    order_col: str,
    features: Sequence[StrengthFeature],
    is_skewed: bool = False,
) -> DataFrame:
    """Add ``team_avg_<suffix>``, ``enemy_avg_<suffix>`` and their difference to every participant.

    A participant is included in its own team's mean. Participants on neither team are excluded
    from both means and get the red side's values. The means need one shuffle and are summed in
    ``order_col`` order, so they are bitwise reproducible. Set ``is_skewed`` if a game is too large
    for one task; the means are then aggregated and joined back.
    """
    means = _side_mean_exprs(features)
    if is_skewed:
        participants = materialize_to_parquet(participants, "seats")
        participants = join_lookup(
            participants,
            aggregate_side_means(participants, game_col, features),
            [game_col],
        )
    else:
        # Lead with a hash: Spark sorts fastest on distinct 8-byte prefixes, which game ids lack.
        game_window = (
            Window.partitionBy(F.xxhash64(game_col), game_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        # Repartition first, or the window's shuffle would include a copy of each feature per side.
        participants = participants.repartition(game_col)
        participants = participants.withColumns(
            {name: mean.over(game_window) for name, mean in means.items()}
        )
    avg_exprs, differences = [], {}
    for _, suffix, diff_col in features:
        avg_exprs.append(
            f"if(team_id = {BLUE}, blue_{suffix}, red_{suffix}) AS team_avg_{suffix}"
        )
        avg_exprs.append(
            f"if(team_id = {BLUE}, red_{suffix}, blue_{suffix}) AS enemy_avg_{suffix}"
        )
        differences[diff_col] = rounded_difference(
            f"team_avg_{suffix}", f"enemy_avg_{suffix}"
        )
    return (
        participants.selectExpr("*", *avg_exprs).withColumns(differences).drop(*means)
    )


def _side_mean_exprs(features: Sequence[StrengthFeature]) -> dict[str, Column]:
    return {
        f"{side}_{feature.suffix}": team_mean(feature.column, team_id)
        for feature in features
        for side, team_id in SIDES.items()
    }
