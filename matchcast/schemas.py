"""Explicit schemas for the stored tables and raw API responses. Schema inference is not used.

Columns ending in ``_ts`` are epoch seconds, game creation times are epoch milliseconds and
durations are seconds. ``puuid`` is the player ID.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct of nullable fields: those of ``bases`` first, followed by ``fields``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


STANDING = record(tier=STRING, division=STRING, league_points=INT, wins=INT, losses=INT)

PLAYERS = record(puuid=STRING, region=STRING, first_seen_ts=LONG, last_seen_ts=LONG)

RANKED_MATCHES = record(
    match_id=STRING,
    queue_id=INT,
    game_creation=LONG,
    game_duration=INT,
    game_version=STRING,
)

PARTICIPANTS = record(
    match_id=STRING,
    puuid=STRING,
    team_id=INT,
    champion_id=INT,
    champion_name=STRING,
    team_position=STRING,
    individual_position=STRING,
    win=INT,
    kills=INT,
    deaths=INT,
    assists=INT,
)

PLAYER_RANKS = record(record(puuid=STRING), STANDING, snapshot_ts=LONG)

# Every raw response identifies its API call. Calls are ordered by timestamp, then by ID.
FETCH = record(fetch_id=LONG, fetched_ts=LONG)
FETCH_ORDER = ("fetched_ts", "fetch_id")

MATCH_PARTICIPANT = record(
    puuid=STRING,
    teamId=INT,
    championId=INT,
    championName=STRING,
    teamPosition=STRING,
    individualPosition=STRING,
    win=BOOLEAN,
    kills=INT,
    deaths=INT,
    assists=INT,
)

MATCH_BODY = record(
    metadata=record(matchId=STRING),
    info=record(
        queueId=INT,
        gameCreation=LONG,
        gameDuration=INT,
        gameVersion=STRING,
        participants=ArrayType(MATCH_PARTICIPANT),
    ),
)

RANK_ENTRY = record(
    queueType=STRING, tier=STRING, rank=STRING, leaguePoints=INT, wins=INT, losses=INT
)

LIVE_PARTICIPANTS = ArrayType(
    record(puuid=STRING, teamId=INT, championId=INT, teamPosition=STRING)
)

PUBLIC_NAME = record(game_name=STRING, tag_line=STRING)

MATCH_PAYLOADS = record(FETCH, record(region=STRING, game_id=LONG), MATCH_BODY)
RANK_PAYLOADS = record(FETCH, puuid=STRING, status=INT, entries=ArrayType(RANK_ENTRY))
LIVE_GAMES = record(FETCH, game_id=LONG, participants=LIVE_PARTICIPANTS)
ACCOUNTS = record(FETCH, PUBLIC_NAME, puuid=STRING)

# In the raw JSON, matches have no game ID and live games use the camelCase name ``gameId``.
MATCH_LINE = record(FETCH, record(region=STRING), MATCH_BODY)
LIVE_LINE = record(FETCH, gameId=LONG, participants=LIVE_PARTICIPANTS)

LANDED_LINES = record(line_id=LONG, feed=STRING, body=STRING)
PREDICTION_REQUESTS = record(record(request_id=LONG), PUBLIC_NAME)
CRAWL_STARTS = record(record(start_no=LONG), PUBLIC_NAME)
