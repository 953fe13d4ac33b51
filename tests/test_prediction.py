"""Tests that batch and streaming predictions match the same model's scores on reference SQL features."""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest

from matchcast.models.bundle import load_bundle, save_bundle
from matchcast.models.settings import BoostingConfig
from matchcast.plans.model_data import model_dataset
from matchcast.queries import (
    features_sql,
    models,
    serving_sql,
    store_sql,
    streams,
    streams_sql,
)
from matchcast.queries.shared_sql import SPLIT
from matchcast.streaming.fresh_scores import PollPredictions
from matchcast.streaming.serving import PredictionResponses, FeatureLog, LivePredictions
from tests.support import (
    assert_rows_equal,
    create_df,
    select_columns,
    collect_dicts,
    run_queries_concurrently,
    run_duckdb_query,
    stopped_at,
)
from tests.worlds import SOLO_QUEUE, document, make_rank_response, seat

SMALL_BOOSTING = BoostingConfig(max_rounds=2, depth=5, min_leaf_rows=5)


@pytest.fixture(scope="module")
def bundle(odd):
    return models.train_bundle(odd, SMALL_BOOSTING)[1].bundle


@pytest.fixture(scope="module")
def rows_of(odd):
    queries = [
        models.predict_live,
        models.backtest_live_predictions,
        models.landing_to_predictions,
        streams.stream_predict_requests,
        streams.stream_score,
        streams.stream_score_fresh,
        models.predict_from_landed_files,
    ]
    return run_queries_concurrently(queries, odd, SMALL_BOOSTING)


def compute_expected_side_scores(data, bundle, query):
    """Score the participants returned by a query, then average per match and team in plain Python."""
    participants_df = create_df(
        data.spark, FeatureLog.SPEC.schema, run_duckdb_query(data, query)
    )
    rows_by_match = defaultdict(list)
    for row in collect_dicts(bundle.model.score(participants_df)):
        rows_by_match[row["match_id"]].append(row)

    def compute_team_mean(rows, team_id):
        scores = [row["prob"] for row in rows if row["team_id"] == team_id]
        return mean(scores) if scores else None

    return {
        match_id: {
            "n_seats": len(rows),
            "blue_team": compute_team_mean(rows, 100),
            "red_team": compute_team_mean(rows, 200),
        }
        for match_id, rows in rows_by_match.items()
    }


@pytest.fixture(scope="module")
def games(odd, bundle):
    return compute_expected_side_scores(odd, bundle, serving_sql.SERVING_FEATURES)


@pytest.fixture(scope="module")
def answers(odd, games):
    null_scores = {"blue_team": None, "red_team": None}
    resolved = run_duckdb_query(odd, serving_sql.RESOLVE_LIVE_GAME)
    rows = [row | games.get(row["match_id"], null_scores) for row in resolved]
    assert len({row["error"] for row in rows}) == 3
    return select_columns(
        rows, "request_id", "match_id", "blue_team", "red_team", "error"
    )


def test_predict_live(rows_of, answers):
    assert_rows_equal(
        select_columns(rows_of(models.predict_live), *answers[0]), answers
    )


def test_streaming_responses_match_batch_responses(rows_of, answers):
    assert_rows_equal(rows_of(streams.stream_predict_requests), answers)


def test_final_streaming_roster_scores_match_batch_scores(rows_of, games):
    expected = [{"match_id": match_id} | game for match_id, game in games.items()]
    assert_rows_equal(
        select_columns(rows_of(streams.stream_score), *expected[0]), expected
    )


def test_backtest_scores_replayed_rosters_of_completed_games(rows_of, odd, bundle):
    replayed_scores = compute_expected_side_scores(
        odd, bundle, serving_sql.REPLAYED_FEATURES
    )
    expected = [
        {"match_id": str(row["game_id"])}
        | row
        | replayed_scores.get(str(row["game_id"]), {})
        for row in run_duckdb_query(odd, streams_sql.STREAM_LIVE_RESULTS)
    ]
    columns = ("match_id", "blue_won", "blue_team", "red_team")
    expected = [
        row for row in expected if all(row.get(name) is not None for name in columns)
    ]
    rows = rows_of(models.backtest_live_predictions)
    assert_rows_equal(
        select_columns(rows, *columns), select_columns(expected, *columns)
    )
    assert {row["correct"] for row in rows} == {True, False}
    for row in rows:
        assert row["correct"] == (
            (row["blue_team"] > row["red_team"]) == row["blue_won"]
        )


def test_new_matches_are_scored_with_training_champion_winrates(spark, sample):
    scored = collect_dicts(
        models.score_new_matches(spark, sample.folder, SMALL_BOOSTING)
    )
    new_rows = run_duckdb_query(
        sample,
        f"""SELECT match_id, puuid, rank_diff, if(win = 1, 'Win', 'Loss') AS label,
            coalesce(champ_wr, 0.5) AS champ_wr
        FROM ({store_sql.INSERT_PARTICIPANTS}) seat
        JOIN ({features_sql.REFRESH_TRAINING_FEATURES}) USING (match_id, puuid)
        LEFT JOIN ({features_sql.CHAMPION_WINRATE}) r ON r.champion_id::INT = seat.champion_id""",
    )
    columns = ("match_id", "puuid", "label", "champ_wr")
    assert_rows_equal(
        select_columns(scored, *columns), select_columns(new_rows, *columns)
    )
    baseline_accuracy = mean(
        ((row["rank_diff"] or 0) > 0) == (row["label"] == "Win") for row in new_rows
    )
    tolerance = 2 / math.sqrt(len({row["match_id"] for row in new_rows}))
    assert (
        mean(row["prediction"] == row["label"] for row in scored)
        >= baseline_accuracy - tolerance
    )


def test_landing_to_predictions_trains_on_updated_store(rows_of, odd, answers):
    rows = rows_of(models.landing_to_predictions)
    n_train = len(
        run_duckdb_query(
            odd, f"FROM {store_sql.ALL_PARTICIPANTS} WHERE {SPLIT} = 'train'"
        )
    )
    assert {row.pop("n_train_rows") for row in rows} == {n_train}

    def mask_probabilities(row):
        return {
            name: 0 <= v <= 1 if isinstance(v, float) else v for name, v in row.items()
        }

    assert_rows_equal(
        list(map(mask_probabilities, rows)), list(map(mask_probabilities, answers))
    )


def test_late_data_updates_only_subsequent_polls(
    spark, bundle, deliver, schedule, tmp_path
):
    save_bundle(bundle, str(tmp_path / "bundle"))
    predictions = PollPredictions(spark, tmp_path / "fresh")

    def process_batch(polls=(), ranks=(), matches=()):
        feed_batches = zip(
            ("live_games", "rank_payloads", "match_payloads"), (polls, ranks, matches)
        )
        feeds = [deliver(name, list(rows)) for name, rows in feed_batches]
        predictions.follow(
            *feeds, str(tmp_path / "bundle"), schedule
        ).awaitTermination()
        return sorted(
            predictions.read().select("fetched_ts", "blue_rank", "blue_wr").collect()
        )

    roster = {"game_id": 1, "participants": [seat("a")]}
    polls = [roster | {"fetch_id": ts, "fetched_ts": ts} for ts in (10, 30)]
    won_match = document(1, 20, "m", [seat("a")])
    assert process_batch(polls, matches=[won_match]) == [
        (10, 15.0, 0.5),
        (30, 15.0, 1.0),
    ]
    promotion = make_rank_response(2, 20, "a", (SOLO_QUEUE, "MASTER"))
    earliest_fetch = document(3, 5, "m", [seat("somebody else")])
    with stopped_at("answers"):
        process_batch(ranks=[promotion], matches=[earliest_fetch])
    assert process_batch() == [(10, 15.0, 0.5), (30, 28.0, 0.5)]


def test_save_bundle_overwrites_existing_bundle(spark, bundle, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, str(tmp_path))
    for max_rounds in (7, 9):
        model = replace(
            bundle.model, settings=replace(SMALL_BOOSTING, max_rounds=max_rounds)
        )
        save_bundle(replace(bundle, model=model), str(tmp_path))
    loaded = load_bundle(spark, str(tmp_path))
    assert (loaded.max_rounds, loaded.model.binning) == (9, bundle.model.binning)
