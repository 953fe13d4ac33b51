"""Read-only reports on which raw match payloads ingestion stores and which it skips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.times import utc_date
from matchcast.operators.joins import join_lookup
from matchcast.plans import documents
from matchcast.schemas import FETCH_ORDER

# 2^15 registers per sketch: a standard error of about 0.6% in at most 32 KiB.
_SKETCH_BITS = 15


def classify_ingest_outcomes(payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """Classify each fetch as filtered out, rejected, already known, incomplete or new."""
    fetch_order = "struct(fetched_ts, fetch_id)"
    before_any_fetch = "struct(bigint(NULL) AS fetched_ts, bigint(NULL) AS fetch_id)"
    known_since = (
        documents.accepted(payloads)
        .filter(documents.IS_COMPLETE)
        .selectExpr("match_id", f"{fetch_order} AS since")
        .unionByName(matches.selectExpr("match_id", f"{before_any_fetch} AS since"))
        .groupBy("match_id")
        .agg(F.min("since").alias("since"))
    )
    outcome = f"""CASE
        WHEN NOT {documents.HAS_ID} THEN 'no_id'
        WHEN NOT {documents.IS_RANKED} THEN 'other_queue'
        WHEN nameless THEN 'rejected'
        WHEN since < {fetch_order} THEN 'known'
        WHEN NOT complete THEN 'incomplete'
        ELSE 'new' END"""
    fetches = documents.flatten(payloads).selectExpr(
        *FETCH_ORDER,
        "match_id",
        "queue_id",
        f"{documents.HAS_NULL_PUUID} AS nameless",
        f"{documents.IS_COMPLETE} AS complete",
    )
    return join_lookup(fetches.distinct(), known_since, ["match_id"]).selectExpr(
        "fetch_id", "match_id", f"{outcome} AS outcome"
    )


def find_missing_required_fields(payloads: DataFrame) -> DataFrame:
    """List the null required fields in ranked match documents and what ingestion skips for each."""

    def build_null_checks(struct_col: str, skip_scopes: dict[str, str]) -> str:
        checks = [
            f"struct('{field}' AS field, '{scope}' AS skips, {struct_col}.{field} IS NULL AS missing)"
            for field, scope in skip_scopes.items()
        ]
        return f"inline(array({', '.join(checks)}))"

    header_fields = {
        documents.HEADER_FIELDS[name]: "match"
        for name in documents.REQUIRED_MATCH_FIELDS
    }
    participant_fields = {
        documents.SEAT_FIELDS[name]: "participant"
        for name in documents.REQUIRED_PARTICIPANT_FIELDS
    }
    ranked = documents.flatten(payloads).filter(
        f"{documents.HAS_ID} AND {documents.IS_RANKED}"
    )
    header_checks = ranked.selectExpr(
        "fetch_id", "match_id", "0 AS seat", build_null_checks("info", header_fields)
    )
    participant_checks = ranked.selectExpr(
        "fetch_id", "match_id", "posexplode(info.participants) AS (pos, listing)"
    ).selectExpr(
        "fetch_id",
        "match_id",
        "pos + 1 AS seat",
        build_null_checks("listing", {"puuid": "document", **participant_fields}),
    )
    return (
        header_checks.unionByName(participant_checks)
        .filter("missing")
        .select("fetch_id", "seat", "field", "match_id", "skips")
        .distinct()
    )


def select_new_match_documents(
    payloads: DataFrame, matches: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from the documents that would insert a new row into ``matches``."""
    return documents.get_first_storable_fetch(payloads, *columns).join(
        matches, "match_id", "left_anti"
    )


def compute_daily_ingest_counts(payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """Count fetched, accepted and new documents per UTC day, with a running total of new ones."""
    fetched = (
        documents.flatten(payloads)
        .selectExpr(*FETCH_ORDER, f"{documents.IS_ACCEPTED} AS accepted")
        .distinct()
    )
    new_matches = select_new_match_documents(payloads, matches).selectExpr(
        "fetched_ts", "true AS new"
    )
    daily_counts = (
        fetched.unionByName(new_matches, allowMissingColumns=True)
        .groupBy(utc_date("fetched_ts").alias("fetch_day"))
        .agg(
            F.count("fetch_id").alias("n_fetched"),
            F.count_if("accepted").alias("n_accepted"),
            F.count_if("new").alias("n_new"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    return daily_counts.withColumn(
        "total_new", F.sum("n_new").over(Window.orderBy("fetch_day"))
    )


def find_next_frontier(
    payloads: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the next crawl frontier: players in new matches who are not yet stored."""
    return (
        select_new_match_documents(payloads, matches, "puuids")
        .withColumn("puuid", F.explode(F.array_distinct("puuids")))
        .groupBy("puuid")
        .agg(
            F.count("*").alias("n_new_matches"),
            F.min_by("match_id", F.struct(*FETCH_ORDER)).alias("first_match_id"),
        )
        .join(players, "puuid", "left_anti")
    )


def estimate_coverage(payloads: DataFrame) -> DataFrame:
    """Estimate distinct matches, distinct players and cumulative players per region and day.

    HyperLogLog sketches are built map-side and then merged, so no IDs are shuffled and the
    cumulative count is a union of one sketch per day.
    """

    def build_sketch_expr(column: str) -> str:
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hashed}, {_SKETCH_BITS})"

    daily_sketches = (
        documents.accepted(payloads)
        .withColumn("puuid", F.explode_outer("puuids"))
        .groupBy("region", utc_date("fetched_ts").alias("fetch_day"))
        .agg(
            F.max("fetched_ts").alias("last_fetched_ts"),
            F.expr(f"{build_sketch_expr('match_id')} AS matches"),
            F.expr(f"{build_sketch_expr('puuid')} AS players"),
        )
    )
    cumulative_sketch = F.hll_union_agg("players").over(
        Window.partitionBy("region").orderBy("fetch_day")
    )
    return daily_sketches.select(
        "region",
        "fetch_day",
        "last_fetched_ts",
        F.hll_sketch_estimate("matches").alias("n_matches"),
        F.hll_sketch_estimate("players").alias("n_players"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_players"),
    )
