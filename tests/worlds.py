"""Input row builders for tests. All players, names and matches are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchcast import schemas

SCHEMAS = {
    "players": schemas.PLAYERS,
    "ranked_matches": schemas.RANKED_MATCHES,
    "participants": schemas.PARTICIPANTS,
    "player_ranks": schemas.PLAYER_RANKS,
    "match_payloads": schemas.MATCH_PAYLOADS,
    "rank_payloads": schemas.RANK_PAYLOADS,
    "live_games": schemas.LIVE_GAMES,
    "accounts": schemas.ACCOUNTS,
    "landed_lines": schemas.LANDED_LINES,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
    "crawl_starts": schemas.CRAWL_STARTS,
}

SOLO_QUEUE = "RANKED_SOLO_5x5"


def seat(puuid, **overrides):
    """Build a valid participant entry for a match payload, with optional field overrides."""
    return {"puuid": puuid, "teamId": 100, "championId": 1, "win": True} | overrides


def document(
    fetch_id, fetched_ts, match_id, participant_rows, region="west", **info_overrides
):
    """Build a valid ranked match payload, with optional overrides for its info fields."""
    defaults = {
        "queueId": 420,
        "gameCreation": 1000,
        "gameDuration": 60,
        "gameVersion": "1.0",
    }
    return {
        "fetch_id": fetch_id,
        "fetched_ts": fetched_ts,
        "region": region,
        "metadata": {"matchId": match_id},
        "info": defaults | {"participants": participant_rows} | info_overrides,
    }


def make_rank_response(fetch_id, fetched_ts, puuid, *entries, status=200):
    """Build a rank response from (queue, tier) entries."""
    rank_entries = [
        {"queueType": queue, "tier": tier, "rank": "I"} for queue, tier in entries
    ]
    fetch_metadata = {"fetch_id": fetch_id, "fetched_ts": fetched_ts}
    return fetch_metadata | {"puuid": puuid, "status": status, "entries": rank_entries}


def write_rows(rows, schema, path):
    """Write dict rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_dataset(tables, output_dir):
    """Write one Parquet file per table; omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        write_rows(tables.get(name, []), schema, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate all tables with low-cardinality IDs and timestamps to cover every kind of tie."""
    rng = _RandomRowGenerator(seed)
    raw_tables = {
        "match_payloads": rng.fetches(330, rng.match_payload),
        "rank_payloads": rng.fetches(260, rng.rank_payload),
        "live_games": rng.fetches(90, rng.live_game),
        "accounts": rng.fetches(
            70, lambda: rng.name() | {"puuid": rng.maybe(rng.player())}
        ),
    }
    requests = [{"request_id": request_id} | rng.name() for request_id in range(60)]
    crawl_starts = [
        {
            "start_no": start_no,
            "game_name": rng.choice(_NAMES),
            "tag_line": rng.choice(_TAGS),
        }
        for start_no in (7, -3, 40, 2, 11)
    ]
    return {
        **rng.store(),
        **raw_tables,
        "landed_lines": rng.lines(raw_tables),
        "prediction_requests": requests + requests[:9],
        "crawl_starts": [
            *crawl_starts,
            {"start_no": 5, "game_name": "nobody", "tag_line": "x"},
        ],
    }


_NAMES = [
    "ann",
    "Ann",
    "ann ",
    "béa",
    "béa",
    "",
    "\U0001f600",
    "cy",
    "di",
    "ed",
    "flo",
]
_TAGS = ["007", "7", "w"]
_ROLES = [
    "TOP",
    "JUNGLE",
    "MIDDLE",
    "BOTTOM",
    "UTILITY",
    "top",
    "",
    " ",
    "TOP,JUNGLE",
    "None",
]
_TIERS = ["IRON", "GOLD", "GOLD", "DIAMOND", "CHALLENGER", "gold", " GOLD", ""]
_DIVISIONS = ["I", "II", "III", "IV", "IV", "V"]
_TEAMS = [100] * 6 + [200] * 6 + [0, 300]


class _RandomRowGenerator(random.Random):
    """Random row generator with key skew: one player has about a third of participant entries."""

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def player(self):
        if self.random() < 0.3:
            return "hidden"
        return self.choice(["", "P1", "p1 ", *(f"p{i}" for i in range(90))])

    def match_id(self):
        return self.choice([" ", "～", "\U0001f600", *(f"m{i}" for i in range(260))])

    def second(self):
        return 1_700_000_000 + 50_000 * self.randrange(24)

    def instant(self):
        return 1000 * self.second() + self.choice([-1, 0, 0, 1])

    def name(self):
        return {
            "game_name": self.maybe(self.choice(_NAMES)),
            "tag_line": self.choice(_TAGS),
        }

    def several(self, factory, limit):
        return self.maybe(
            [self.maybe(factory(), 0.01) for _ in range(self.randrange(limit + 1))],
            0.04,
        )

    def fetches(self, count, factory):
        ids = self.sample(range(10 * count), count)
        rows = [
            {"fetch_id": fetch_id, "fetched_ts": self.second()} | factory()
            for fetch_id in ids
        ]
        return self.sample(rows + rows[:12], count + 12)

    def live_seat(self):
        return {
            "puuid": self.maybe(self.player(), 0.02),
            "teamId": self.maybe(self.choice(_TEAMS)),
            "championId": self.maybe(self.randrange(5, 19)),
            "teamPosition": self.maybe(self.choice(_ROLES)),
        }

    def match_seat(self):
        result = {
            "win": self.maybe(self.random() < 0.5),
            "kills": self.maybe(self.randrange(99)),
        }
        return self.live_seat() | result

    def match_payload(self):
        info = {
            "queueId": self.maybe(self.choice([420] * 5 + [450])),
            "gameCreation": self.maybe(self.instant()),
            "gameDuration": self.maybe(self.choice([0, 1500, 50_000, 400_000])),
            "gameVersion": self.maybe(self.choice(["1.0", ""])),
            "participants": self.several(self.match_seat, 6),
        }
        match_id = self.choice([self.match_id()] * 20 + ["", None])
        return {
            "region": self.choice(["west", "east"]),
            "game_id": self.maybe(self.randrange(90)),
            "metadata": self.maybe({"matchId": match_id}, 0.02),
            "info": self.maybe(info, 0.02),
        }

    def standing(self):
        values = [
            self.choice(_TIERS),
            self.choice(_DIVISIONS),
            *self.sample(range(99), 3),
        ]
        return [self.maybe(value, 0.04) for value in values]

    def rank_entry(self):
        queue = self.maybe(
            self.choice([SOLO_QUEUE, SOLO_QUEUE, SOLO_QUEUE.lower(), "FLEX"])
        )
        return dict(zip(schemas.RANK_ENTRY.names, [queue, *self.standing()]))

    def rank_payload(self):
        status = self.maybe(self.choice([200] * 6 + [404]))
        entries = self.several(self.rank_entry, 3)
        return {"puuid": self.player(), "status": status, "entries": entries}

    def live_game(self):
        participants = self.several(self.live_seat, 10)
        return {"game_id": self.maybe(self.randrange(60)), "participants": participants}

    def store(self):
        def build_deduped_table(name, key_cols, count, factory):
            rows = [dict(zip(SCHEMAS[name].names, factory())) for _ in range(count)]
            return name, list(
                {tuple(row[col] for col in key_cols): row for row in rows}.values()
            )

        match_ids = [self.match_id() for _ in range(150)]

        def make_participant():
            ids = [
                self.choice(match_ids + ["crowd"] * 12),
                self.player(),
                self.choice(_TEAMS),
            ]
            role = self.maybe(self.choice(_ROLES))
            return [*ids, self.randrange(5, 17), None, role, role, self.randrange(2)]

        def make_match():
            match_id = self.choice(match_ids + ["crowd", "bare"])
            return [match_id, 420, self.instant(), 9, self.choice("ab")]

        def make_player():
            return [self.player(), "north", self.second(), self.second()]

        def make_snapshot():
            return [self.player(), *self.standing(), self.second()]

        return dict(
            [
                build_deduped_table("players", ["puuid"], 110, make_player),
                build_deduped_table("ranked_matches", ["match_id"], 240, make_match),
                build_deduped_table(
                    "participants", ["match_id", "puuid"], 1100, make_participant
                ),
                build_deduped_table(
                    "player_ranks", ["puuid", "snapshot_ts"], 200, make_snapshot
                ),
            ]
        )

    def lines(self, raw_tables):
        """Serialize the responses as JSON lines, deliberately corrupting some of them."""
        lines = []
        for feed, name in zip(["match", "rank", "live", "account"], raw_tables):
            for row in raw_tables[name]:
                text = json.dumps(row, ensure_ascii=self.random() < 0.5)
                text = text.replace("game_id", "gameId")
                corrupted = [
                    text[: self.randrange(len(text))],
                    text + self.choice([text, "," + text, " x", "]", "}"]),
                    text.replace("fetched_ts", "Fetched_ts"),
                    text.replace(": 100", ': "100"').replace(": 200", ": 200.0"),
                    text.replace("true", "1").replace('"', self.choice("\"'")),
                    self.choice(
                        [f"[{text}]", f" {text}\r", "null", "<html>", "", " \t", None]
                    ),
                ]
                lines.append(
                    (feed, self.choice(corrupted) if self.random() < 0.25 else text)
                )
        return [
            dict(line_id=i, feed=feed, body=body)
            for i, (feed, body) in enumerate(lines)
        ]
