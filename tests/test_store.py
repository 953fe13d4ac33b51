"""The store accepts any input file layout, and the cost of a batch scales with the rows changed."""

import re
import shutil
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from matchcast.operators.joins import BROADCAST_ROWS
from matchcast.plans import ingest
from matchcast.plans.documents import select_match_ids
from matchcast.queries import store as queries
from matchcast.queries import store_sql
from matchcast.schemas import MATCH_PAYLOADS
from matchcast.sources.buckets import MOST_PUSHED_KEYS, SCAN_ROW_GROUP_ROWS
from matchcast.sources.dataset import Dataset
from matchcast.sources.store import Store, aggregate_sightings
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    count_rows_on_disk,
    settings,
    run_duckdb_query,
    get_table_scan_stats,
)
from tests.worlds import document, seat

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 10_000}


def by_region(players, folder):
    pq.write_to_dataset(players, folder, partition_cols=["region"])


def with_odd_names(players, folder):
    folder.mkdir()
    pq.write_table(players[:50], folder / "part 0.parquet")
    pq.write_table(players[50:], folder / "100%20+1%.parquet")


def rewrite_dataset(data, write_players, folder):
    shutil.copytree(
        data.folder, folder, ignore=shutil.ignore_patterns("players.parquet")
    )
    write_players(pq.read_table(data.path("players")), folder / "players.parquet")
    return Dataset(data.spark, folder)


@pytest.mark.parametrize("write", [by_region, with_odd_names])
def test_upsert_accepts_any_layout_without_modifying_input_files(odd, tmp_path, write):
    data = rewrite_dataset(odd, write, tmp_path / "my tables")
    before = {file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()}
    expected = run_duckdb_query(odd, store_sql.UPSERT_PLAYERS)
    assert_rows_equal(queries.upsert_players(odd.spark, data.folder), expected)
    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    } == before


def test_partition_pruning_applies_to_input_and_stored_tables(spark, odd, tmp_path):
    players_df = Store.trial(
        rewrite_dataset(odd, by_region, tmp_path / "tables")
    ).players.read()
    participants = Store.trial(odd).participants
    version = participants.version
    inserted_df = ingest.insert_participants(odd.match_payloads, participants)
    with settings(spark, FULL_PLAN_CONF):
        assert "PartitionFilters: [isnotnull(region" in get_final_plan(
            players_df.filter("region = 'west'")
        )
        assert "PartitionFilters: [isnotnull(part_id" in get_final_plan(
            participants.written_since(version)
        )
    assert get_table_scan_stats(participants.written_since(version)) == [
        (inserted_df.count(), False)
    ]


@pytest.mark.parametrize(
    "most_broadcast", [BROADCAST_ROWS, 0], ids=["small", "too large"]
)
def test_batch_never_shuffles_stored_tables(
    spark, odd, as_if_huge, monkeypatch, most_broadcast
):
    store = Store.trial(odd)
    payloads = odd.match_payloads
    for table in store.tables.values() if most_broadcast else ():
        table.bucket_adopted_rows()
    monkeypatch.setattr("matchcast.operators.joins.BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr("matchcast.sources.buckets.MOST_PUSHED_KEYS", 0)
    updates_df = aggregate_sightings(ingest.extract_player_updates(payloads))
    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        change_dfs = [
            store.participants.absent(
                ingest.extract_participant_rows(payloads),
                among=select_match_ids(payloads),
            ),
            store.ranked_matches.absent(
                ingest.extract_match_rows(payloads), among=select_match_ids(payloads)
            ),
            ingest.compute_player_changes(updates_df, store.players),
        ]
        for df in change_dfs:
            assert [shuffled for _, shuffled in get_table_scan_stats(df)] == [False]
            assert ("BroadcastHashJoin" in get_final_plan(df)) == bool(most_broadcast)


@pytest.mark.parametrize(
    ("most_pushed", "narrowing"),
    [
        (0, r"BroadcastHashJoin .*match_id#\d+\], LeftSemi"),
        (MOST_PUSHED_KEYS, r"PushedFilters: \[In\(match_id"),
    ],
    ids=["broadcast", "pushed"],
)
def test_small_batch_does_not_copy_or_shuffle_base_rows(
    spark, sample, monkeypatch, most_pushed, narrowing
):
    monkeypatch.setattr("matchcast.sources.buckets.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("matchcast.sources.buckets.MOST_PUSHED_KEYS", most_pushed)
    payloads = sample.match_payloads
    participants = Store.trial(sample).participants
    new_df = participants.absent(
        ingest.extract_participant_rows(payloads), among=select_match_ids(payloads)
    )
    assert re.search(narrowing, get_final_plan(new_df))
    assert count_rows_on_disk(participants) == 0


def test_small_upsert_avoids_full_scan_and_rewrite_of_player_table(spark, tmp_path):
    players = Store(spark, tmp_path).players
    player_exprs = (
        "md5(string(id)) AS puuid",
        "'west' AS region",
        "1 first_seen_ts",
        "1 last_seen_ts",
    )
    players.append(spark.range(1_000_000).selectExpr(*player_exprs))
    existing_players = [
        seat(puuid) for (puuid,) in spark.range(9).selectExpr(player_exprs[0]).collect()
    ]
    batch_df = create_df(
        spark, MATCH_PAYLOADS, [document(1, 5, "m", [*existing_players, seat("new")])]
    )
    updates_df = ingest.extract_player_updates(batch_df)
    ((n_read, _),) = get_table_scan_stats(
        ingest.compute_player_changes(aggregate_sightings(updates_df), players)
    )
    assert n_read < 20_000
    assert ingest.upsert_players(updates_df, players).count() == 10
    assert count_rows_on_disk(players) == 1_000_010
    assert "Exchange" not in get_final_plan(players.read().filter("last_seen_ts = 5"))


def test_small_batch_reads_only_matching_participant_row_groups(spark, tmp_path):
    participants = Store(spark, tmp_path).participants
    key_exprs = {"match_id": "concat('m', id div 2)", "puuid": "md5(string(id))"}
    select_exprs = [
        f"{key_exprs.get(name, 1)} AS {name}" for name in participants.columns
    ]
    participants.append(spark.range(2_000_000).selectExpr(*select_exprs))

    def count_rows_read(documents):
        batch_df = create_df(spark, MATCH_PAYLOADS, documents)
        new_df = participants.absent(
            ingest.extract_participant_rows(batch_df), among=select_match_ids(batch_df)
        )
        ((n_read, shuffled),) = get_table_scan_stats(new_df)
        assert not shuffled
        return n_read

    new_matches = [document(n, 5, f"m{n * 997}+", [seat("new")]) for n in range(1, 101)]
    existing_match = document(
        0, 5, "m0", [seat(md5(b"0").hexdigest()), seat("latecomer")]
    )
    assert count_rows_read(new_matches) == 0
    assert (
        0 < count_rows_read([existing_match, *new_matches]) <= 2 * SCAN_ROW_GROUP_ROWS
    )
    ingest.insert_participants(
        create_df(spark, MATCH_PAYLOADS, [existing_match, *new_matches]), participants
    )
    assert count_rows_on_disk(participants) == 2_000_000 + 101


def test_large_batch_of_mostly_new_matches_does_not_copy_base_rows(
    spark, sample, monkeypatch
):
    payloads = sample.match_payloads
    participants = Store.trial(sample).participants
    n_ids = select_match_ids(payloads).distinct().count()
    monkeypatch.setattr("matchcast.sources.buckets.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("matchcast.operators.joins.BROADCAST_ROWS", n_ids // 2)
    inserted_df = ingest.insert_participants(payloads, participants)
    expected_df = ingest.extract_participant_rows(payloads).join(
        sample.participants, participants.key, "left_anti"
    )
    assert_rows_equal(inserted_df, expected_df.select(inserted_df.columns))
    assert count_rows_on_disk(participants) == inserted_df.count()
