"""Win rates for champion pairs as allies, enemies and lane opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.game import BLUE, POSITIONS, RED
from matchcast.operators.joins import join_lookup
from matchcast.operators.sides import rounded_difference


def compute_champion_matchups(participants: DataFrame) -> DataFrame:
    """Compute win statistics per champion pair and relation (``ally``, ``enemy`` or ``lane``).

    Every ordered pair of blue or red participants in a match is counted. ``lift`` is the matchup
    win rate minus the champion's overall win rate. Participants are pre-aggregated by team,
    champion and lane, and pair counts are products of the group sizes, so the cost per match is
    bounded by the number of champions rather than the number of participants.
    """
    valid_participants = participants.filter(F.col("team_id").isin(BLUE, RED))
    lane = F.when(
        F.col("team_position").isin(*POSITIONS), F.col("team_position")
    ).alias("lane")
    count_aggs = F.count("*").alias("n"), F.count_if(F.col("win") == 1).alias("wins")
    group_counts = valid_participants.groupBy(
        "match_id", "team_id", "champion_id", lane
    ).agg(*count_aggs)
    group_struct = F.struct("team_id", "champion_id", "lane", "n", "wins")
    pairs = (
        group_counts.groupBy("match_id")
        .agg(F.collect_list(group_struct).alias("kinds"))
        .selectExpr("kinds", "posexplode(kinds) AS (place, one)")
        .selectExpr("place", "one", "posexplode(kinds) AS (other_place, other)")
        .withColumn("n_others", F.expr("other.n - int(place = other_place)"))
        .filter("n_others > 0")
        .groupBy(
            F.expr("one.team_id = other.team_id AS allied"),
            F.expr("(one.lane = other.lane) IS TRUE AS same_lane"),
            F.expr("one.champion_id AS champion_id"),
            F.expr("other.champion_id AS other_champion_id"),
        )
        .agg(
            F.expr("sum(one.n * n_others) AS n"),
            F.expr("sum(one.wins * n_others) AS wins"),
        )
    )
    relations = "if(allied, array('ally'), if(same_lane, array('enemy', 'lane'), array('enemy')))"
    matchups = (
        pairs.withColumn("relation", F.explode(F.expr(relations)))
        .groupBy("relation", "champion_id", "other_champion_id")
        .agg(F.sum("n").alias("n_meetings"), F.sum("wins").alias("n_wins"))
        .withColumn("winrate", F.expr("n_wins / n_meetings"))
    )
    overall_rates = valid_participants.groupBy("champion_id").agg(
        F.expr("count_if(win = 1) / count(*) AS overall")
    )
    lift = rounded_difference("winrate", "overall").alias("lift")
    return join_lookup(matchups, overall_rates, ["champion_id"], "inner").select(
        *matchups.columns, lift
    )
