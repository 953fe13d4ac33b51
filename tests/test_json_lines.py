"""Tests for strict JSON Lines parsing and retention of corrupt records."""

from collections import defaultdict

import pytest

from matchcast.plans import documents
from matchcast.queries import scans, store, store_sql, streams
from matchcast.schemas import STRING, record
from matchcast.sources import json_lines
from matchcast.sources.dataset import Dataset
from matchcast.sources.json_lines import ACCOUNT_FEED, LIVE_FEED, MATCH_FEED, RANK_FEED
from matchcast.sources.table import Table
from tests.by_hand import sort_by_fetch_order, parse_feed
from tests.support import (
    assert_rows_equal,
    create_df,
    read_input_rows,
    run_duckdb_query,
)
from tests.worlds import SOLO_QUEUE, write_dataset


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_rows_match(actual_df, expected_rows):
    """Compare a DataFrame with dict rows, treating missing keys as null and ignoring extra keys."""
    assert_rows_equal(
        actual_df,
        [{name: row.get(name) for name in actual_df.columns} for row in expected_rows],
    )


def test_valid_line_requires_single_object_matching_schema(spark):
    # These lines are synthetic, and most are deliberately corrupted.
    prefix = '{"fetch_id": 1, "fetched_ts": 2, "puuid": "a"'
    valid_lines = [
        prefix + "}",
        f"  {prefix}}}\r",
        prefix + ', "Status": "x", "corrupt": 1, "entries": [null]}',
    ]
    checksums = ['"ab12"', "1.5", "true", "null", "[1]", '{"a": 1}']
    valid_lines += [f'{prefix}, "_checksum": {checksum}}}' for checksum in checksums]
    corrupt_lines = [
        prefix,
        prefix + "}}",
        prefix + "}]}",
        prefix + "} trailing",
        f"{prefix}}}{prefix}}}",
        f"{prefix}}},{prefix}}}",
        f"[{prefix}}}]",
        prefix + '},{"_checksum": 0}]}',
        prefix + ', "status": "200"}',
        prefix + ', "status": 200.5}',
        prefix + ', "entries": "none"}',
        prefix + ', "entries": [{"wins": true}]}',
        prefix + ', "extra": NaN}',
        prefix.replace('"', "'") + "}",
        prefix.replace('"a"', "null") + "}",
        "null",
        "7",
    ]
    raw_df = create_df(
        spark,
        record(value=STRING),
        [{"value": line} for line in [*valid_lines, *corrupt_lines, "", " \t"]],
    )
    parsed_df = json_lines.parse_lines(raw_df, RANK_FEED)
    expected = [{"puuid": "a"}] * len(valid_lines) + [
        {"bad_line": line} for line in corrupt_lines
    ]
    assert_rows_match(parsed_df.select("puuid", "status", "bad_line"), expected)


def test_scan_match_lines(spark, data):
    payloads, corrupt_lines = parse_feed(
        read_input_rows(data, "landed_lines"), MATCH_FEED
    )
    expected = [{"bad_line": line} for line in corrupt_lines]
    for payload in payloads:
        info = payload["info"] or {}
        header = payload | {
            name: info.get(field) for name, field in documents.HEADER_FIELDS.items()
        }
        header["match_id"] = (payload["metadata"] or {}).get("matchId")
        participants = [
            {
                name: (participant or {}).get(field)
                for name, field in documents.SEAT_FIELDS.items()
            }
            | {"seat": index}
            for index, participant in enumerate(info.get("participants") or [], start=1)
        ]
        expected += [header | participant for participant in participants or [{}]]
    assert payloads and corrupt_lines
    assert_rows_match(scans.scan_match_lines(spark, data.folder), expected)


def test_scan_rank_lines(spark, data):
    payloads, corrupt_lines = parse_feed(
        read_input_rows(data, "landed_lines"), RANK_FEED
    )
    expected = [{"bad_line": line} for line in corrupt_lines]
    for payload in payloads:
        entries = payload["entries"] or []
        solo_entry = next(
            (entry for entry in entries if entry and entry["queueType"] == SOLO_QUEUE),
            {},
        )
        renamed = {
            "division": solo_entry.get("rank"),
            "league_points": solo_entry.get("leaguePoints"),
        }
        expected.append(
            payload
            | solo_entry
            | renamed
            | {"n_entries": len(entries), "has_solo": bool(solo_entry)}
        )
    assert_rows_match(scans.scan_rank_lines(spark, data.folder), expected)


def test_scan_live_lines(spark, data):
    payloads, _ = parse_feed(read_input_rows(data, "landed_lines"), LIVE_FEED)
    latest_by_game = {
        payload["gameId"]: payload for payload in sort_by_fetch_order(payloads)
    }
    expected = [
        {
            name: (participant or {}).get(field)
            for name, field in documents.SEAT_FIELDS.items()
        }
        | {"match_id": str(game_id), "seat": index, "fetched_ts": payload["fetched_ts"]}
        for game_id, payload in latest_by_game.items()
        for index, participant in enumerate(payload["participants"] or [], start=1)
    ]
    assert_rows_match(scans.scan_live_lines(spark, data.folder), expected)


def test_scan_account_lines(spark, data):
    payloads, _ = parse_feed(read_input_rows(data, "landed_lines"), ACCOUNT_FEED)
    payloads_by_riot_id = defaultdict(list)
    for payload in sort_by_fetch_order(payloads):
        payloads_by_riot_id[payload["game_name"], payload["tag_line"]].append(payload)
    expected = [
        account_payloads[-1]
        | {"n_fetches": len({payload["fetch_id"] for payload in account_payloads})}
        for account_payloads in payloads_by_riot_id.values()
    ]
    assert_rows_match(scans.scan_account_lines(spark, data.folder), expected)


def test_ingest_landed_files_stores_valid_documents(spark, data, tmp_path):
    lines = read_input_rows(data, "landed_lines")
    tables = {
        "match_payloads": parse_feed(lines, MATCH_FEED)[0],
        "rank_payloads": parse_feed(lines, RANK_FEED)[0],
    }
    ranks_sql = store_sql.backfilled_ranks_sql(f"({store_sql.UPSERT_PLAYERS})")
    query = f"FROM ({store_sql.INGEST_MATCHES}) LEFT JOIN ({ranks_sql}) USING (puuid)"
    parsed_dataset = Dataset(spark, write_dataset(tables, tmp_path))
    assert_rows_match(
        store.ingest_landed_files(spark, data.folder),
        run_duckdb_query(parsed_dataset, query),
    )
    streamed_df = streams.stream_ingest_landed_files(spark, data.folder)
    assert_rows_equal(
        streamed_df, run_duckdb_query(parsed_dataset, store_sql.INGEST_MATCHES)
    )
