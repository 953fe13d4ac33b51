"""Tests for features and prediction responses on small synthetic tables with manually computed results."""

import pytest

from matchcast import schemas
from matchcast.plans import features, form, live, model_data
from matchcast.schemas import DOUBLE, INT, STRING, record
from matchcast.sources.dataset import HistoryTables
from tests.support import create_df, collect_dicts
from tests.worlds import document, make_rank_response, seat

# With seed 42, these IDs hash to the train and test splits respectively.
TRAINING_MATCHES = ("m0", "m1", "m3")
TEST_MATCH = "m2"


def played(match_id, puuid="a", win=1, team_id=100, **overrides):
    participant = {"match_id": match_id, "puuid": puuid, "win": win, "team_id": team_id}
    return participant | {"champion_id": 7, "team_position": "TOP"} | overrides


def snapshot(puuid, snapshot_ts, points):
    rank_fields = {
        "tier": "GOLD",
        "division": "I",
        "league_points": points,
        "wins": 1,
        "losses": 1,
    }
    return {"puuid": puuid, "snapshot_ts": snapshot_ts} | rank_fields


@pytest.fixture
def history(spark):
    def build_history(participants, creation_times, snapshots=()):
        matches = [
            {"match_id": match_id, "game_creation": ts}
            for match_id, ts in creation_times.items()
        ]
        return HistoryTables(
            create_df(spark, schemas.PARTICIPANTS, participants),
            create_df(spark, schemas.RANKED_MATCHES, matches),
            create_df(spark, schemas.PLAYER_RANKS, snapshots),
        )

    return build_history


def collect_by_key(key_column, df, *columns):
    rows = (
        tuple(row[name] for name in (key_column, *columns)) for row in collect_dicts(df)
    )
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def test_rolling_winrate_averages_up_to_ten_previous_games(history):
    participants = [played(f"a{n}", "a", win) for n, win in enumerate([1, 0, 1, 1])]
    participants += [played(f"b{n}", "b", int(n == 1)) for n in range(1, 13)]
    creation_times = {row["match_id"]: ts for ts, row in enumerate(participants)} | {
        "loss": 5
    }
    tables = history(
        participants + [played("timeless win", "c", 1), played("loss", "c", 0)],
        creation_times,
    )
    winrate = collect_by_key(
        "match_id", features.rolling_winrate(*tables[:2]), "winrate"
    )
    assert [winrate[f"a{n}"] for n in range(4)] == [0.5, 1.0, 0.5, 2 / 3]
    assert (winrate["b11"], winrate["b12"]) == (0.1, 0.0)
    assert (winrate["loss"], winrate["timeless win"]) == (0.5, 0.0)


def test_as_of_join_uses_entire_latest_snapshot_at_or_before_game(history):
    creation_times = {
        "m1": 99_999,
        "m2": 100_000,
        "m3": 199_999,
        "m4": 250_000,
        "n": 250_000,
    }
    participants = [played(f"m{n}") for n in range(1, 6)] + [played("n", "b")]
    ranks = [snapshot("a", 100, 1), snapshot("a", 200, 2)]
    tables = history(
        participants,
        creation_times,
        ranks + [snapshot("b", 100, 40), snapshot("b", 200, None)],
    )
    as_of_points = collect_by_key(
        "match_id", features.build_training_table(tables), "league_points"
    )
    assert as_of_points == {
        "m1": None,
        "m2": 1,
        "m3": 1,
        "m4": 2,
        "m5": None,
        "n": None,
    }
    latest_rank_df = features.build_training_table(tables._replace(latest_rank=True))
    assert collect_by_key("match_id", latest_rank_df, "league_points") == dict(
        m1=2, m2=2, m3=2, m4=2, m5=None, n=None
    )


def test_team_features_compare_own_team_with_enemy_team(history):
    participants = [played("m", puuid) for puuid in "abc"] + [
        played("m", puuid, 0, 200) for puuid in "de"
    ]
    ranks = [
        snapshot(puuid, 0, points)
        for puuid, points in zip("abdef", (10, 30, 50, 70, 5))
    ]
    tables = history(
        participants + [played("blue only", "f")], {"m": 1, "blue only": 1}, ranks
    )
    columns = ("team_avg_points", "enemy_avg_points", "lp_diff")
    assert collect_by_key("puuid", features.training_features(tables), *columns) == {
        **dict.fromkeys("abc", (20, 60, -40)),
        **dict.fromkeys("de", (60, 20, 40)),
        "f": (5, None, None),
    }


def test_champion_winrates_use_only_train_split(history):
    participants = [
        played(match_id, "a", win) for match_id, win in zip(TRAINING_MATCHES, (1, 1, 0))
    ]
    participants += [played(TEST_MATCH, "b", 0), played(TEST_MATCH, "c", champion_id=8)]
    rows = collect_by_key(
        "puuid",
        model_data.model_dataset(history(participants, {})),
        "split",
        "champ_wr",
    )
    assert rows == {"a": ("train", 2 / 3), "b": ("test", 2 / 3), "c": ("test", 0.5)}


def test_complete_rows_dataset_keeps_string_roles_and_ignores_incomplete_rows(history):
    roles, outcomes = ("top", None, ""), (1, 0, 1)
    games = zip(TRAINING_MATCHES, roles, outcomes)
    participants = [
        played(match_id, win=win, team_position=role) for match_id, role, win in games
    ]
    tables = history(
        participants, dict(zip(TRAINING_MATCHES, range(3))), [snapshot("a", 0, 10)]
    )
    dataset_df = model_data.build_complete_rows_dataset(tables, categorical=True)
    rows = collect_by_key(
        "team_position", dataset_df, "champion_id", "winrate", "champ_wr"
    )
    assert rows == {"top": ("7", 0.5, 1.0), "": ("7", 1.0, 1.0)}


def test_recent_winrate_uses_ten_latest_games(spark):
    games = [
        document(n, 1, f"m{n}", [seat("a", win=n < 2)], gameCreation=n)
        for n in range(12)
    ]
    new_player_df = create_df(spark, schemas.PLAYERS, [{"puuid": "new"}])
    winrates_df = form.compute_recent_winrate(
        create_df(spark, schemas.MATCH_PAYLOADS, games), new_player_df
    )
    assert collect_by_key("puuid", winrates_df, "winrate") == {"a": 0.0, "new": 0.5}


def test_unranked_live_player_gets_default_rank_and_role(spark):
    poll = {"fetch_id": 1, "fetched_ts": 1, "game_id": 5, "participants": [seat("a")]}
    profiles = live.build_player_profiles(
        create_df(
            spark,
            schemas.RANK_PAYLOADS,
            [make_rank_response(1, 1, "a", ("FLEX", "IRON"))],
        ),
        create_df(spark, schemas.MATCH_PAYLOADS, []),
    )
    participants_df = live.explode_rosters(
        live.extract_rosters(create_df(spark, schemas.LIVE_GAMES, [poll]))
    )
    columns = (*schemas.STANDING.names, "team_position")
    enriched = collect_by_key(
        "puuid", live.enrich_participants(participants_df, profiles), *columns
    )
    assert enriched == {"a": ("GOLD", "IV", 50, 50, 50, "UTILITY")}


def test_team_probabilities_are_unweighted_means(spark):
    participant_probs = [(100, 0.6), (100, 0.8), (200, 0.5), (200, 0.3)]
    rows = [
        {"match_id": "m", "team_id": team, "prob": prob}
        for team, prob in participant_probs
    ]
    scored_df = create_df(
        spark, record(match_id=STRING, team_id=INT, prob=DOUBLE), rows
    )
    team_probs = collect_by_key(
        "match_id",
        live.aggregate_team_probabilities(scored_df),
        "blue_team",
        "red_team",
    )
    assert team_probs == {"m": (0.7, 0.4)}


def test_resolve_requests_returns_match_id_or_error(spark):
    riot_ids = [
        {"game_name": name, "tag_line": "t"} for name in ("unknown", "idle", "playing")
    ]
    fetch_metadata = {"fetch_id": 1, "fetched_ts": 1}
    accounts = [
        riot_id | fetch_metadata | {"puuid": riot_id["game_name"]}
        for riot_id in riot_ids[1:]
    ]
    poll = fetch_metadata | {"game_id": 5, "participants": [seat("playing")]}
    game_lookup = live.build_live_game_lookup(
        create_df(spark, schemas.ACCOUNTS, accounts),
        create_df(spark, schemas.LIVE_GAMES, [poll]),
    )
    requests = [
        riot_id | {"request_id": request_id}
        for request_id, riot_id in enumerate(riot_ids)
    ]
    resolved_df = live.resolve_requests(
        create_df(spark, schemas.PREDICTION_REQUESTS, requests), game_lookup
    )
    assert collect_by_key("game_name", resolved_df, "match_id", "error") == {
        "unknown": (None, "Account not found"),
        "idle": (None, "Player not in a live game"),
        "playing": ("5", None),
    }
