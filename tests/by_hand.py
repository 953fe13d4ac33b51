"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
from collections import defaultdict, deque

from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType


def sort_by_fetch_order(rows):
    """Sort responses from earliest to latest fetch."""
    return sorted(rows, key=lambda row: (row["fetched_ts"], row["fetch_id"]))


def parse_feed(lines, feed):
    """Parse one feed and return its valid records and invalid lines."""
    valid_records, invalid_lines = [], []
    for line in lines:
        if line["feed"] != feed.name or not (line["body"] or "").strip():
            continue
        try:
            parsed = _coerce_value(json.loads(line["body"]), feed.schema)
        except ValueError:
            parsed = None
        if parsed and all(parsed[name] is not None for name in feed.required):
            valid_records.append(parsed)
        else:
            invalid_lines.append(line["body"])
    return valid_records, invalid_lines


def _coerce_value(value, data_type):
    if value is None or data_type == StringType():
        return value
    expected_type = {StructType: dict, ArrayType: list, BooleanType: bool}.get(
        type(data_type), int
    )
    if type(value) is not expected_type:
        raise ValueError(f"not {data_type}")
    if isinstance(data_type, StructType):
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(item, data_type.elementType) for item in value]
    return value


def resolve_seed_players(seeds, accounts):
    """Resolve seed player names to PUUIDs, in crawl order."""
    puuid_by_name = {
        (row["game_name"], row["tag_line"]): row["puuid"]
        for row in sort_by_fetch_order(accounts)
    }
    sorted_seeds = sorted(seeds, key=lambda row: row["start_no"])
    puuids = [
        puuid_by_name.get((row["game_name"], row["tag_line"])) for row in sorted_seeds
    ]
    return [puuid for puuid in puuids if puuid is not None]


def get_recent_matches(payloads, limit):
    """Return each player's latest matches, using the earliest valid document per match."""
    games_by_id = {}
    games_by_player = defaultdict(list)
    for row in sort_by_fetch_order(payloads):
        match_id, info = (row["metadata"] or {}).get("matchId"), row["info"] or {}
        puuids = [
            (participant or {}).get("puuid")
            for participant in info.get("participants") or []
        ]
        if match_id and puuids and None not in puuids:
            games_by_id.setdefault(
                match_id, info | {"id": match_id, "players": puuids, "row": row}
            )

    def recency_key(game):
        return game["gameCreation"] is not None, game["gameCreation"] or 0, game["id"]

    for game in sorted(games_by_id.values(), key=recency_key, reverse=True):
        for puuid in set(game["players"]):
            if len(games_by_player[puuid]) < limit:
                games_by_player[puuid].append(game)
    return games_by_player


def crawl(seed_players, games_by_player, known_ids, budget):
    """Crawl breadth-first and return visits and new matches. Updates ``known_ids`` in place."""
    queue = deque((puuid, 0) for puuid in seed_players)
    visits = {}
    new_matches = []
    while queue and len(new_matches) < budget:
        puuid, depth = queue.popleft()
        if puuid in visits:
            continue
        visit = {"visit_no": len(visits) + 1, "depth": depth}
        n_before = len(new_matches)
        for game in games_by_player[puuid]:
            header = [game["gameCreation"], game["gameDuration"], game["gameVersion"]]
            if (
                game["queueId"] == 420
                and None not in header
                and game["id"] not in known_ids
            ):
                known_ids.add(game["id"])
                match_row = {
                    "match_id": game["id"],
                    "game_creation": header[0],
                    "found_by": puuid,
                }
                new_matches.append(
                    visit | match_row | {"found_no": len(new_matches) + 1}
                )
                queue.extend((neighbour, depth + 1) for neighbour in game["players"])
        counts = dict(
            n_listed=len(games_by_player[puuid]),
            n_new=len(new_matches) - n_before,
            total_new=len(new_matches),
        )
        visits[puuid] = visit | {"puuid": puuid} | counts
    return list(visits.values()), new_matches
