"""Find unstored matches that no crawl can reach and propose seed players that would reach them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.components import connected_components
from matchcast.operators.joins import join_lookup
from matchcast.plans import documents
from matchcast.plans.accounts import resolve_names
from matchcast.schemas import LONG, STRING, record
from matchcast.sources.scratch import materialize_to_parquet
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table

PROPOSALS = TableSpec(
    record(
        puuid=STRING,
        n_open=LONG,
        group_id=STRING,
        group_players=LONG,
        group_matches=LONG,
    ),
    ("puuid",),
)


def propose_crawl_starts(
    starts: DataFrame,
    accounts: DataFrame,
    payloads: DataFrame,
    stored_matches: DataFrame,
    table_dir: str,
) -> DataFrame:
    """Return the :func:`player_groups`, and write the proposed seed players to ``table_dir``."""
    players = materialize_to_parquet(
        player_groups(starts, accounts, payloads, stored_matches), "player-groups"
    )
    Table(starts.sparkSession, table_dir, PROPOSALS).replace(players.filter("proposed"))
    return players


def player_groups(
    starts: DataFrame,
    accounts: DataFrame,
    payloads: DataFrame,
    stored_matches: DataFrame,
) -> DataFrame:
    """Assign every player of an open match to a connected component of the open-match graph.

    A match is open if it is ranked, complete and not in ``stored_matches``. A component's
    ``group_id`` is its minimum ``puuid``. In each component without a seed player, the player with
    the most open matches is ``proposed``, with ties broken by lowest ``puuid``.
    """
    matches = documents.get_first_readable_fetch(
        payloads, "puuids", f"{documents.IS_STORABLE} AS storable"
    )
    open_matches = matches.filter("storable").join(
        stored_matches, "match_id", "left_anti"
    )
    participants = open_matches.selectExpr(
        "explode(array_distinct(puuids)) AS puuid", "array_min(puuids) AS head"
    )
    edges = materialize_to_parquet(
        participants.groupBy("puuid", "head").agg(F.count("*").alias("n")), "open-seats"
    )
    components = connected_components(edges.select("puuid", "head")).toDF(
        "puuid", "least"
    )
    seed_players = (
        resolve_names(starts, accounts)
        .selectExpr("puuid", "true AS is_start")
        .distinct()
    )

    # Attribute each match to its minimum puuid so that it is counted once per component.
    counts = F.sum("n").alias("n_open"), F.expr(
        "sum(if(puuid = head, n, 0)) AS n_headed"
    )
    players = edges.groupBy("puuid").agg(*counts).join(components, "puuid", "left")
    players = players.withColumn("group_id", F.coalesce("least", "puuid"))
    players = materialize_to_parquet(
        players.join(seed_players, "puuid", "left"), "grouped-players"
    )
    component_stats = players.groupBy("group_id").agg(
        F.count("*").alias("group_players"),
        F.sum("n_headed").alias("group_matches"),
        F.expr("count(is_start) > 0 AS has_start"),
        F.expr("min(struct(-n_open, puuid)).puuid AS busiest"),
    )
    return join_lookup(players, component_stats, ["group_id"], "inner").selectExpr(
        *PROPOSALS.schema.names,
        "has_start",
        "NOT has_start AND puuid = busiest AS proposed",
    )
