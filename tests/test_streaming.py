"""Streaming results match batch results regardless of arrival order or restarts."""

import json
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from matchcast.plans import ingest, live, model_data
from matchcast.queries import streams_sql
from matchcast.queries.store import denormalize_participants
from matchcast.schemas import MATCH_PAYLOADS
from matchcast.sources.json_lines import MATCH_FEED, QUARANTINE_SPEC
from matchcast.sources.store import Store
from matchcast.sources.table import Table
from matchcast.streaming import serving, store_updates, views
from matchcast.streaming.fresh_scores import PollPredictions
from matchcast.streaming.runner import StreamConfig, read_lines_stream
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    read_input_rows,
    collect_dicts,
    count_rows_on_disk,
    run_duckdb_query,
    get_table_scan_stats,
)
from tests.worlds import document, seat


def test_ingest(odd, roughly, schedule):
    store = Store.trial(odd)
    start_query = partial(
        store_updates.stream_ingest, store_dir=store.folder, schedule=schedule
    )
    roughly("match_payloads", start_query, "players")
    assert_rows_equal(
        denormalize_participants(store),
        run_duckdb_query(odd, streams_sql.STREAM_INGEST),
    )
    assert not store.rejected_documents.read().isEmpty()
    for table in store.tables.values():
        assert "Exchange" not in get_final_plan(table.read())
    store.participants.compact()
    plan = get_final_plan(store.participants.read().select("puuid", "win"))
    assert "Exchange" not in plan and "ReadSchema: struct<puuid:string,win:int>" in plan


def test_micro_batches_deduplicate_participants_without_reading_store(
    spark, deliver, schedule, tmp_path
):
    store = Store(spark, tmp_path / "store")

    def run_ingest(*documents):
        query = store_updates.stream_ingest(
            deliver("match_payloads", documents), store.folder, schedule
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    state_metrics = run_ingest(document(1, 50, "m", [seat("a", kills=1), seat("b")]))
    assert any(name.startswith("rocksdb") for name in state_metrics["customMetrics"])
    original_files = {
        file: file.read_bytes() for file in (tmp_path / "store").rglob("*.parquet")
    }
    for file in original_files:
        file.write_text("deliberately corrupted for the test")
    run_ingest(
        document(2, 60, "m", [seat("a", kills=2), seat("b")]),
        document(3, 60, "n", [seat("a")]),
    )
    run_ingest(document(4, 40, "m", [seat("a", kills=4), seat("b")]))
    run_ingest(document(5, 70, "m", [seat("a", kills=5), seat("newcomer", kills=5)]))
    for file, content in original_files.items():
        file.write_bytes(content)

    assert count_rows_on_disk(store.participants) == 2 + 1 + 2 + 2
    participants_df = store.participants.read().filter(
        "match_id = 'm' AND puuid != 'b'"
    )
    assert dict(participants_df.select("puuid", "kills").collect()) == {
        "a": 4,
        "newcomer": 5,
    }


def test_state_expires_and_clock_rollback_loses_no_data(
    spark, deliver, schedule, tmp_path, monkeypatch
):
    # Mock the arrival time: game_duration holds the day on which the batch runs.
    arrival_time = F.timestamp_seconds(F.col("game_duration") * 86_400)
    monkeypatch.setattr(store_updates, "_arrival_time", lambda: arrival_time)
    store = Store(spark, tmp_path / "store")

    def ingest_and_count_state_rows(day, *fetches):
        documents = [
            document(ts, ts, match_id, [seat("a", kills=ts)], gameDuration=day)
            for match_id, ts in fetches
        ]
        query = store_updates.stream_ingest(
            deliver("match_payloads", documents),
            store.folder,
            schedule,
            memory="10 days",
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert ingest_and_count_state_rows(1, ("m", 50), ("n", 51), ("o", 52)) == 3
    ingest_and_count_state_rows(25, ("m", 60))
    assert ingest_and_count_state_rows(26, ("m", 70)) == 1
    assert ingest_and_count_state_rows(2, ("n", 40), ("p", 80)) == 1
    assert count_rows_on_disk(store.participants) == 3 + 1 + 0 + 2
    kills = dict(store.participants.read().select("match_id", "kills").collect())
    assert kills == {"m": 50, "n": 40, "o": 52, "p": 80}


def test_poll_predictions_scan_small_fraction_of_stored_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchcast.sources.buckets.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(
        live, "seats_as_of", lambda polls_df, ranks_df, games_df: (ranks_df, games_df)
    )
    predictions = PollPredictions(spark, tmp_path)
    fetch_exprs = (
        "id AS fetch_id",
        "id % 40 AS fetched_ts",
        "concat('p', id div 40) AS puuid",
    )
    game_exprs = (
        "string(id) AS match_id",
        "id AS game_creation",
        "true AS won",
        "true AS counts",
    )
    predictions.answers.append(
        spark.range(400_000).selectExpr(*fetch_exprs, "NULL AS standing")
    )
    predictions.played.append(
        spark.range(400_000).selectExpr(*fetch_exprs, *game_exprs)
    )
    poll = {
        "fetch_id": 1,
        "fetched_ts": 34,
        "match_id": "1",
        "participants": [seat("p7")],
    }
    ranks_df, games_df = predictions._seats_as_known(
        create_df(spark, predictions.polls.spec.schema, [poll])
    )
    for events_df, n_earlier in [(ranks_df, 1), (games_df, 10)]:
        scans = get_table_scan_stats(events_df)
        assert scans and all(0 < n_read < 0.05 * 400_000 for n_read, _ in scans)
        assert not any(shuffled for _, shuffled in scans)
        assert len(events_df.collect()) == n_earlier + 5


def test_interleaved_stream_and_batch_upserts_preserve_players(
    spark, deliver, schedule, tmp_path
):
    store = Store(spark, tmp_path / "store")
    first_doc = document(1, 50, "m", [seat("streamed")], region="first")
    participants = [seat("streamed"), seat("batched")]
    older_doc, newer_doc = (
        document(ts, ts, "n", participants, region="batch") for ts in (20, 90)
    )
    for stream_doc in (
        first_doc,
        document(2, 10, "o", participants[1:], region="late"),
    ):
        payloads = deliver("match_payloads", [stream_doc])
        store_updates.stream_players(
            payloads, store.folder, schedule
        ).awaitTermination()
        ingest.ingest_matches(
            create_df(spark, MATCH_PAYLOADS, [older_doc, newer_doc]), store.folder
        )
    players = sorted(store.players.read().collect())
    assert players == [("batched", "batch", 20, 90), ("streamed", "first", 50, 90)]


def test_rank_snapshots(odd, roughly, schedule):
    store = Store.trial(odd)
    start_query = partial(
        store_updates.stream_ranks, store_dir=store.folder, schedule=schedule
    )
    roughly("rank_payloads", start_query, "player_ranks")
    assert_rows_equal(
        store.player_ranks.read(),
        run_duckdb_query(odd, streams_sql.STREAM_RANK_SNAPSHOTS),
    )


@pytest.mark.parametrize(
    ("kind", "source", "stop_at", "statement"),
    [
        (views.CurrentRanks, "rank_payloads", "view", streams_sql.STREAM_CURRENT_RANK),
        (
            views.RecentForm,
            "match_payloads",
            "games",
            streams_sql.STREAM_RECENT_WINRATE,
        ),
        (
            views.ChampionWinRates,
            "participants",
            "view",
            streams_sql.STREAM_CHAMPION_WINRATE,
        ),
    ],
    ids=["current ranks", "recent form", "champion rates"],
)
def test_views(
    spark, odd, roughly, schedule, tmp_path, kind, source, stop_at, statement
):
    view = kind(spark, tmp_path / "view")
    roughly(source, lambda df: view.follow(df, schedule), stop_at)
    assert_rows_equal(view.read(), run_duckdb_query(odd, statement))


def test_new_match_counts(spark, odd, roughly, schedule, tmp_path):
    view = views.NewMatchCounts(spark, tmp_path / "view")
    roughly(
        "match_payloads",
        lambda df: view.follow(df, odd.ranked_matches, schedule),
        "found",
    )
    assert_rows_equal(
        view.read(), run_duckdb_query(odd, streams_sql.STREAM_NEW_MATCH_COUNT)
    )


def test_live_results_handles_results_arriving_before_polls(
    spark, odd, roughly, deliver, schedule, tmp_path
):
    view = views.LiveResults(spark, tmp_path / "view")
    payloads = deliver("match_payloads", read_input_rows(odd, "match_payloads"))
    roughly(
        "live_games", lambda polls_df: view.follow(polls_df, payloads, schedule), "view"
    )
    assert_rows_equal(
        view.read(), run_duckdb_query(odd, streams_sql.STREAM_LIVE_RESULTS)
    )


def test_feature_log(spark, odd, roughly, schedule, tmp_path):
    log = serving.FeatureLog(spark, tmp_path / "log")
    profiles = live.build_player_profiles(odd.rank_payloads, odd.match_payloads)
    rates = model_data.rate_lookup(model_data.champion_rates(odd.participants))
    roughly(
        "live_games",
        lambda polls_df: log.follow(polls_df, profiles, rates, schedule),
        "log",
    )
    assert_rows_equal(
        log.read(), run_duckdb_query(odd, streams_sql.STREAM_SERVING_FEATURES)
    )


@pytest.mark.parametrize("reserve", [0, 1])
def test_late_arriving_earliest_fetch_retracts_game(
    spark, deliver, schedule, tmp_path, reserve
):
    view = views.RecentForm(spark, tmp_path / "view", reserve)
    view.games.after = lookup_spy = Mock(wraps=view.games.after)
    games = [
        document(n, 9, f"m{n}", [seat("a", win=n == 0)], gameCreation=n)
        for n in range(10)
    ]
    superseded_doc = document(10, 9, "newest", [seat("a", win=False), seat("ghost")])
    view.follow(
        deliver("match_payloads", [*games, superseded_doc]), schedule
    ).awaitTermination()
    assert {row["puuid"]: row["winrate"] for row in collect_dicts(view.read())} == {
        "a": 0,
        "ghost": 1,
    }
    late_doc = document(11, 1, "newest", [seat("b")])
    view.follow(deliver("match_payloads", [late_doc]), schedule).awaitTermination()
    assert {row["puuid"]: row["winrate"] for row in collect_dicts(view.read())} == {
        "a": 0.1,
        "b": 1,
    }
    assert lookup_spy.call_count == (0 if reserve else 1)


def test_running_stream_ingests_json_lines_and_quarantines_malformed_records(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing" / "match"
    store = Store(spark, tmp_path / "store")
    landing_dir.mkdir(parents=True)
    lines_df = read_lines_stream(spark, MATCH_FEED, landing_dir.parent)
    config = StreamConfig(tmp_path / "progress", every="200 milliseconds")
    query = store_updates.stream_ingest_lines(lines_df, store.folder, config)
    try:
        for i in range(2):
            # The second line is synthetic, deliberately malformed JSON.
            text = json.dumps(document(i, 1, f"m{i}", [seat("a")])) + '\n{"fetch_id": '
            (tmp_path / "draft").write_text(text)
            (tmp_path / "draft").rename(landing_dir / f"{i}.jsonl")
            query.processAllAvailable()
            assert store.ranked_matches.read().count() == i + 1
    finally:
        query.stop()
    assert (
        Table(spark, f"{store.folder}/quarantine/match", QUARANTINE_SPEC).read().count()
        == 1
    )
