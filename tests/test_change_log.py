"""Tests that daily ingestion logs each change once and yields the same tables as a single batch."""

import datetime

import pytest

from matchcast.plans import ingest
from matchcast.plans.change_log import change_log, ingest_daily, ingest_day
from matchcast.queries import store_sql
from matchcast.queries.store import denormalize_participants
from matchcast.schemas import MATCH_PAYLOADS
from matchcast.sources.dataset import Dataset
from matchcast.sources.store import MATCH_TABLES, Store
from matchcast.sources.table import Table
from tests.support import (
    assert_rows_equal,
    create_df,
    count_rows_on_disk,
    run_duckdb_query,
    stopped_at,
)
from tests.worlds import document, seat, write_dataset

SECONDS_PER_DAY = 86_400
DOCUMENTS = [
    document(
        1,
        SECONDS_PER_DAY - 1,
        "m",
        [seat("a"), seat("b", teamId=None)],
        gameVersion=None,
    ),
    document(2, SECONDS_PER_DAY, "m", [seat("a"), seat("b")]),
    document(3, SECONDS_PER_DAY + 5, "m", [seat("a"), seat("c")]),
    document(4, SECONDS_PER_DAY + 6, "spoilt", [seat("a"), seat(None)]),
]


def test_daily_ingest_is_idempotent_across_failures_and_retries(spark, tmp_path):
    dataset = Dataset(spark, write_dataset({"match_payloads": DOCUMENTS}, tmp_path))
    daily_store = Store.trial(dataset)
    batch_store = Store.trial(dataset)
    for table_name in ("change_log", "participants", "ranked_matches"):
        with stopped_at(table_name):
            ingest_daily(dataset.match_payloads, daily_store.folder)
    log_df = ingest_daily(dataset.match_payloads, daily_store.folder)
    assert_rows_equal(log_df, run_duckdb_query(dataset, store_sql.INGEST_CHANGE_LOG))
    assert (
        sum(count_rows_on_disk(daily_store.tables[name]) for name in MATCH_TABLES)
        == log_df.count() + 2
    )
    assert daily_store.rejected_documents.read().count() == 1
    ingest.ingest_matches(dataset.match_payloads, batch_store.folder)
    assert_rows_equal(
        denormalize_participants(daily_store), denormalize_participants(batch_store)
    )


def test_same_day_batches_produce_one_log_entry_per_row(spark, tmp_path):
    for payload in DOCUMENTS[1:3]:
        ingest_day(create_df(spark, MATCH_PAYLOADS, [payload]), tmp_path)
    entries = (
        change_log(spark, tmp_path)
        .read()
        .filter("puuid = 'a' AND match_id = ''")
        .collect()
    )
    assert entries == [
        (
            datetime.date(1970, 1, 2),
            "players",
            "",
            "a",
            "insert",
            None,
            SECONDS_PER_DAY + 5,
        )
    ]
    with pytest.raises(ValueError, match="more than one day"):
        ingest_day(create_df(spark, MATCH_PAYLOADS, DOCUMENTS), tmp_path)


def test_each_table_is_diffed_once_and_committed_daily(spark, tmp_path, monkeypatch):
    diffed_tables = []

    def spy_on(method):
        def wrapper(table, *args, **kwargs):
            diffed_tables.append(table.folder.rpartition("/")[2])
            return method(table, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(Table, "absent", spy_on(Table.absent))
    monkeypatch.setattr(Table, "changes", spy_on(Table.changes))
    daily_payloads = [
        document(n, n * SECONDS_PER_DAY, f"m{n}", [seat("a"), seat(f"p{n}")])
        for n in (1, 2, 3)
    ]
    store = Store(spark, tmp_path)
    initial_versions = {name: store.tables[name].version for name in MATCH_TABLES}
    log_df = ingest_daily(
        create_df(spark, MATCH_PAYLOADS, daily_payloads), store.folder
    )
    assert [diffed_tables.count(name) for name in MATCH_TABLES] == [1, 1, 1]
    assert [
        store.tables[name].version - initial_versions[name] for name in MATCH_TABLES
    ] == [3, 3, 3]
    entries = (
        log_df.filter("puuid = 'a' AND match_id = ''").orderBy("fetch_day").collect()
    )
    last_seen_changes = [
        (entry.old_last_seen_ts, entry.last_seen_ts) for entry in entries
    ]
    assert last_seen_changes == [
        (None, SECONDS_PER_DAY),
        (SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
        (2 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
    ]
