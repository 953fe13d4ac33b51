"""Data quality checks for issues in the stored data that would distort the features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import join_lookup
from matchcast.operators.sides import SIDES
from matchcast.plans.features import PlayerTimelines
from matchcast.plans.ranks import get_latest_snapshots
from matchcast.sources.dataset import HistoryTables

_HAS_BOTH_SIDES = "n_blue > 0 AND n_red > 0"
_MATCH_INTEGRITY_CHECKS = {
    "no_match_row": "stored IS NULL",
    "no_participants": "n_seats IS NULL",
    "missing_side": f"NOT ({_HAS_BOTH_SIDES})",
    "uneven_sides": f"{_HAS_BOTH_SIDES} AND n_blue != n_red",
    "odd_team": "n_seats > n_blue + n_red",
    "unclear_winner": f"""{_HAS_BOTH_SIDES} AND NOT (
        blue_wins = n_blue AND red_losses = n_red OR red_wins = n_red AND blue_losses = n_blue)""",
}


def audit_store_integrity(players: DataFrame, history: HistoryTables) -> DataFrame:
    """Report orphans and malformed matches that pass key constraints, per problem and item."""
    count_exprs = [F.expr("count(*) AS n_seats")]
    for side, team_id in SIDES.items():
        count_exprs += [
            F.expr(f"count_if(team_id = {team_id}) AS n_{side}"),
            F.expr(f"count_if(team_id = {team_id} AND win = 1) AS {side}_wins"),
            F.expr(f"count_if(team_id = {team_id} AND win = 0) AS {side}_losses"),
        ]
    problems = [
        F.when(F.expr(check), name) for name, check in _MATCH_INTEGRITY_CHECKS.items()
    ]
    match_problems = (
        history.participants.groupBy("match_id")
        .agg(*count_exprs)
        .join(
            history.matches.selectExpr("match_id", "true AS stored"), "match_id", "full"
        )
        .select(
            F.explode(F.array(*problems)).alias("problem"),
            F.col("match_id").alias("item_id"),
        )
        .dropna(subset="problem")
    )
    player_problems = (
        history.participants.select("puuid")
        .union(history.ranks.select("puuid"))
        .distinct()
        .join(players, "puuid", "left_anti")
        .selectExpr("'unknown_player' AS problem", "puuid AS item_id")
    )
    return match_problems.unionByName(player_problems)


def audit_rank_leakage(history: HistoryTables) -> DataFrame:
    """Compare, per patch, the rank at game time with the latest rank, which may leak future data.

    Participants are pre-aggregated to one row per player, patch and rank, with the ``last``
    snapshot showing that rank, so even the most active player contributes few rows to the join.
    """
    group_cols = ["puuid", "game_version", "tier", "division"]
    rank_counts = (
        PlayerTimelines(history)
        .ranked_seats()
        .filter("game_creation IS NOT NULL")
        .groupBy(*group_cols, "snapshot_ts")
        .agg(F.expr("count(*) AS n"))
        .groupBy(*group_cols, F.expr("snapshot_ts IS NOT NULL AS ranked"))
        .agg(F.expr("sum(n) AS n"), F.expr("max(struct(snapshot_ts, n)) AS last"))
    )
    latest_ranks = get_latest_snapshots(
        history.ranks.select("puuid", "snapshot_ts", "tier", "division")
    )
    n_same = "if(last.snapshot_ts = newest.snapshot_ts, last.n, 0)"
    is_rank_unchanged = "tier <=> newest.tier AND division <=> newest.division"
    counts = {
        "n_rows": "n",
        "n_unranked": "if(newest IS NULL, n, 0)",
        "n_only_later": "if(newest IS NOT NULL AND NOT ranked, n, 0)",
        "n_same": n_same,
        "n_superseded": f"if(ranked, n - {n_same}, 0)",
        "n_rank_changed": f"if(ranked AND NOT ({is_rank_unchanged}), n, 0)",
    }
    return (
        join_lookup(
            rank_counts,
            latest_ranks.selectExpr("puuid", "struct(*) AS newest"),
            ["puuid"],
        )
        .groupBy("game_version")
        .agg(*[F.expr(f"sum({count}) AS {name}") for name, count in counts.items()])
    )


def summarize_incomplete_rows(df: DataFrame) -> DataFrame:
    """Count null rows, rows with no other null, and affected matches, per column and ``any``."""
    null_checks = {name: f"{name} IS NULL" for name in df.columns}
    n_nulls = " + ".join(f"int({check})" for check in null_checks.values())
    null_checks["any"] = "n_nulls > 0"
    # Complete rows are only counted, so they share one group that is aggregated before the shuffle.
    per_match = (
        df.selectExpr("*", f"{n_nulls} AS n_nulls")
        .groupBy(F.expr("if(n_nulls > 0, match_id, NULL)"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *[
                F.expr(f"count_if({check}) AS null_{name}")
                for name, check in null_checks.items()
            ],
            *[
                F.expr(f"count_if({check} AND n_nulls = 1) AS only_{name}")
                for name, check in null_checks.items()
            ],
        )
    )
    summary_exprs = [f"""struct(
            '{name}' AS column_name,
            zeroifnull(sum(n_rows)) AS n_rows,
            zeroifnull(sum(null_{name})) AS n_null,
            zeroifnull(sum(only_{name})) AS n_only,
            count_if(null_{name} > 0) AS n_matches
        )""" for name in null_checks]
    return per_match.selectExpr(
        f"array({', '.join(summary_exprs)}) AS lines"
    ).selectExpr("inline(lines)")


def compute_feature_drift(
    training_df: DataFrame, serving_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each numeric feature's null rate and mean between training and serving data.

    ``shift`` is the difference of the means in training standard deviations. Serving imputes
    missing ranks and includes every queue, so some shift is expected; a large one indicates a bug.
    """

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        summary_exprs = [f"""struct(
                '{name}' AS feature,
                avg(int({name} IS NULL)) AS {prefix}_null_share,
                avg({name}) AS {prefix}_mean,
                stddev_pop({name}) AS {prefix}_stddev
            )""" for name in features]
        stats = df.selectExpr(
            f"array({', '.join(summary_exprs)}) AS lines", "count(*) AS n_rows"
        )
        return stats.filter("n_rows > 0").selectExpr("inline(lines)")

    joined = summarize(training_df, "train").join(
        summarize(serving_df, "serve"), "feature", "full"
    )
    return joined.selectExpr(
        "*", "try_divide(serve_mean - train_mean, train_stddev) AS shift"
    )
