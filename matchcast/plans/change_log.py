"""Daily ingestion with a change log of every insert and update for downstream consumers."""

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast.functions.times import utc_date
from matchcast.plans import documents, ingest
from matchcast.schemas import DATE, LONG, STRING, record
from matchcast.session import run_concurrently
from matchcast.sources.scratch import iter_period_partitions, materialize_to_parquet
from matchcast.sources.spec import TableSpec
from matchcast.sources.store import ORIGIN_COLUMN, Store, aggregate_sightings
from matchcast.sources.table import Table

# With late-arriving documents, a player's entry keeps the day's earliest old value and latest new value.
CHANGE_LOG = TableSpec(
    record(
        record(fetch_day=DATE, table_name=STRING, match_id=STRING, puuid=STRING),
        record(change=STRING, old_last_seen_ts=LONG, last_seen_ts=LONG),
    ),
    ("fetch_day", "table_name", "match_id", "puuid"),
    prefer="old_last_seen_ts NULLS FIRST",
    totals={"last_seen_ts": "max"},
)


def change_log(spark: SparkSession, store_dir: str) -> Table:
    """Return the store's change log, which has one entry per inserted or updated row per day."""
    return Table(spark, f"{store_dir}/change_log", CHANGE_LOG)


def ingest_daily(payloads: DataFrame, store_dir: str) -> DataFrame:
    """Ingest match documents in order of UTC fetch date and return the change log."""
    store = Store(payloads.sparkSession, store_dir)
    _apply_daily_changes(payloads, store)
    return change_log(store.spark, store_dir).read()


def ingest_day(payloads: DataFrame, store_dir: str) -> None:
    """Ingest a single day's match documents as ``ingest_matches`` would, and log the changes."""
    fetch_days = payloads.select(utc_date("fetched_ts")).distinct().limit(2).collect()
    if len(fetch_days) > 1:
        raise ValueError("the documents were fetched on more than one day")
    store = Store(payloads.sparkSession, store_dir)
    if fetch_days:
        _apply_daily_changes(payloads, store)


def _apply_daily_changes(payloads: DataFrame, store: Store) -> None:
    """Diff the documents against the store once, then write the changes one day at a time.

    Each day's log entries are written first, because a change cannot be detected once it is applied.
    """
    match_ids = documents.select_match_ids(payloads)
    log_table = change_log(store.spark, store.folder)

    def find_new_rows_by_day(
        table: Table, df: DataFrame
    ) -> dict[datetime.date, DataFrame]:
        dated_df = df.withColumn(
            "fetch_day", utc_date(f"{ORIGIN_COLUMN}.fetched_ts")
        ).drop(ORIGIN_COLUMN)
        return _split_by_day(table.absent(dated_df, among=match_ids))

    diff_jobs = {
        "ranked_matches": partial(
            find_new_rows_by_day,
            store.ranked_matches,
            ingest.extract_match_rows(payloads),
        ),
        "participants": partial(
            find_new_rows_by_day,
            store.participants,
            ingest.extract_participant_rows(payloads),
        ),
        "players": lambda: _split_by_day(
            _daily_player_changes(payloads, store.players)
        ),
    }
    changes = dict(
        zip(diff_jobs, run_concurrently(store.spark, diff_jobs.values()), strict=True)
    )
    for day in sorted(set().union(*changes.values())):
        day_changes = {
            name: by_day[day] for name, by_day in changes.items() if day in by_day
        }
        log_table.offer(
            reduce(
                DataFrame.unionByName,
                map(_build_log_entries, day_changes, day_changes.values()),
            )
        )
        run_concurrently(
            store.spark,
            [partial(_write_changes, store, *change) for change in day_changes.items()],
        )
    store.rejected_documents.insert(ingest.extract_rejected_rows(payloads))


def _split_by_day(changes: DataFrame) -> dict[datetime.date, DataFrame]:
    return dict(
        iter_period_partitions(
            changes.hint("rebalance", "fetch_day"), F.col("fetch_day")
        )
    )


def _daily_player_changes(payloads: DataFrame, players: Table) -> DataFrame:
    """Return each player's row after every day that changes it, with the prior ``old_last_seen_ts``."""
    updates = ingest.extract_player_updates(payloads).withColumn(
        "fetch_day", utc_date("last_seen_ts")
    )
    daily_updates = materialize_to_parquet(
        aggregate_sightings(updates, ("puuid", "fetch_day")), "daily-sightings"
    )
    changed = ingest.compute_player_changes(
        aggregate_sightings(daily_updates), players
    ).drop("last_seen_ts")
    prev_last_seen = F.lag("last_seen_ts").over(
        Window.partitionBy("puuid").orderBy("fetch_day")
    )
    return (
        changed.join(
            daily_updates.select("puuid", "fetch_day", "last_seen_ts"), "puuid"
        )
        .withColumn("old_last_seen_ts", F.greatest("_old.last_seen_ts", prev_last_seen))
        .filter("old_last_seen_ts IS NULL OR last_seen_ts > old_last_seen_ts")
        .drop("_old")
    )


def _build_log_entries(table_name: str, changes: DataFrame) -> DataFrame:
    defaults = {"match_id": "''", "puuid": "''"}
    defaults |= dict.fromkeys(["old_last_seen_ts", "last_seen_ts"], "bigint(NULL)")
    exprs = [
        name if name in changes.columns else f"{defaults[name]} AS {name}"
        for name in defaults
    ]
    entries = changes.selectExpr("fetch_day", f"'{table_name}' AS table_name", *exprs)
    return entries.withColumn(
        "change", F.expr("if(old_last_seen_ts IS NULL, 'insert', 'update')")
    )


def _write_changes(store: Store, table_name: str, changes: DataFrame) -> None:
    table = store.tables[table_name]
    (table.offer if table is store.players else table.append)(changes)
