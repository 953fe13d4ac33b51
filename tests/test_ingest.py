"""Tests for ingestion rules on synthetic documents and for reruns of jobs that write to the store."""

import pytest

from matchcast.plans import features, ingest, ranks, refresh
from matchcast.queries import features_sql
from matchcast.queries.features import refresh_training_features
from matchcast.queries.store import denormalize_participants
from matchcast.schemas import MATCH_PAYLOADS, RANK_PAYLOADS
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.store import Store
from tests.support import assert_rows_equal, create_df, run_duckdb_query
from tests.worlds import SOLO_QUEUE, document, make_rank_response, seat


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def run(store, *documents):
    return ingest.ingest_matches(
        create_df(store.spark, MATCH_PAYLOADS, documents), store.folder
    )


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def versions(store):
    return {name: table.version for name, table in store.tables.items()}


def test_filtered_and_rejected_documents_are_not_ingested(store):
    initial_versions = versions(store)
    run(
        store,
        document(1, 1, "casual", [seat("a")], queueId=450),
        document(2, 1, "", [seat("a")]),
        document(3, 1, None, [seat("a")]) | {"metadata": None},
        document(4, 1, "nameless", [seat("a"), seat(None)]),
    )
    assert versions(store) == initial_versions
    assert values(store.rejected_documents.read(), "metadata.matchId") == [
        ("nameless",)
    ]


def test_each_table_skips_only_its_own_incomplete_rows(store):
    run(
        store,
        document(
            1, 1, "m", [seat("a", teamId=None), seat("b", win=None)], gameVersion=None
        ),
    )
    assert store.ranked_matches.read().isEmpty()
    assert values(store.participants.read(), "puuid", "win") == [("b", 0)]
    assert values(store.players.read(), "puuid") == [("a",), ("b",)]


def test_deduplication_keeps_earliest_fetch_within_run_and_existing_rows_across_runs(
    store,
):
    timestamps = (20, 10, 5, 30)
    payloads = [
        document(ts, ts, "m", [seat("a", kills=ts)], region=f"r{ts}")
        for ts in timestamps
    ]
    assert run(store, *payloads[:2]).matches.count() == 1
    assert run(store, *payloads[2:]).matches.count() == 0
    columns = ("kills", "region", "first_seen_ts", "last_seen_ts")
    assert values(denormalize_participants(store), *columns) == [(10, "r10", 10, 30)]


def test_backfill_uses_latest_response_and_preserves_existing_ranks(spark, store):
    run(
        store,
        document(
            1, 1, "m", [seat(puuid) for puuid in ("solo", "flex", "lost", "unasked")]
        ),
    )
    responses = [
        make_rank_response(
            1, 5, "solo", ("FLEX", "IRON"), (SOLO_QUEUE, "GOLD"), (SOLO_QUEUE, "MASTER")
        ),
        make_rank_response(2, 5, "flex", ("FLEX", "IRON")),
        make_rank_response(3, 5, "lost", (SOLO_QUEUE, "GOLD")),
        make_rank_response(4, 6, "lost", (SOLO_QUEUE, "GOLD"), status=503),
        make_rank_response(5, 6, "stranger", (SOLO_QUEUE, "GOLD")),
    ]
    report = ranks.backfill_ranks(
        create_df(spark, RANK_PAYLOADS, responses), store.folder
    )
    assert (report.processed, report.ranked, report.unranked, report.failed) == (
        4,
        1,
        1,
        2,
    )
    later_responses = [
        make_rank_response(n, 9, puuid, (SOLO_QUEUE, "IRON"))
        for n, puuid in [(6, "solo"), (7, "flex")]
    ]
    ranks.backfill_ranks(create_df(spark, RANK_PAYLOADS, later_responses), store.folder)
    stored_ranks = values(store.player_ranks.read(), "puuid", "tier", "snapshot_ts")
    assert stored_ranks == [("flex", "IRON", 9), ("solo", "GOLD", 5)]


def test_incremental_refresh_of_affected_players_matches_full_rebuild(
    spark, odd, as_if_huge
):
    expected = run_duckdb_query(odd, features_sql.REFRESH_TRAINING_FEATURES)
    assert_rows_equal(refresh_training_features(spark, odd.folder), expected)


def test_refresh_writes_only_rows_changed_by_late_match_or_new_rank(
    spark, store, tmp_path
):
    def make_match(match_number, won):
        participants = [
            seat("regular", win=won),
            seat(f"guest{match_number}", teamId=200, win=not won),
        ]
        return document(
            match_number,
            1,
            f"m{match_number:02}",
            participants,
            gameCreation=1000 * match_number,
        )

    def refresh_and_get_match_numbers():
        written_df = refresh.refresh_features(
            spark, store.folder, str(tmp_path / "features")
        )
        return [
            int(match_id[1:]) for (match_id,) in values(written_df, "match_id")[::2]
        ]

    run(store, *[make_match(n, True) for n in range(30) if n != 4])
    assert len(refresh_and_get_match_numbers()) == 29
    run(store, make_match(4, False))
    assert refresh_and_get_match_numbers() == list(range(4, 15))
    promotion_df = create_df(
        spark,
        RANK_PAYLOADS,
        [make_rank_response(1, 28, "regular", (SOLO_QUEUE, "GOLD"))],
    )
    ranks.append_snapshots(promotion_df, store.player_ranks)
    assert refresh_and_get_match_numbers() == [28, 29]
    store.participants.compact()
    assert refresh_and_get_match_numbers() == refresh_and_get_match_numbers() == []
    table = refresh.open_feature_table(spark, str(tmp_path / "features"))
    assert_rows_equal(table.read(), features.training_features(store.history()))


def test_recent_late_match_reprocesses_only_tail_of_player_history(
    spark, store, tmp_path
):
    games = [
        document(n, 1, f"m{n}", [seat("hidden")], gameCreation=1000 * n)
        for n in range(200)
    ]
    rank_responses = [
        make_rank_response(n, 20 * n, "hidden", (SOLO_QUEUE, "GOLD")) for n in range(11)
    ]
    run(store, *games[:195], *games[196:])
    ranks.append_snapshots(
        create_df(spark, RANK_PAYLOADS, rank_responses), store.player_ranks
    )
    features_df = refresh.refresh_features(
        spark, store.folder, str(tmp_path / "features")
    )
    late_batch = run(store, games[195])
    changes = HistoryTables(
        late_batch.participants,
        late_batch.matches,
        store.player_ranks.read().filter("false"),
    )
    history_tails, _ = refresh.career_tails(changes, store.history(), features_df)
    assert values(history_tails.participants, "match_id") == [
        (f"m{n}",) for n in range(185, 200)
    ]
    assert values(history_tails.ranks, "snapshot_ts") == [(180,), (200,)]
