"""Queries that write raw responses to JSON Lines landing files and read them back."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.plans import accounts, documents, live, ranks
from matchcast.sources import json_lines
from matchcast.sources.dataset import Dataset
from matchcast.sources.json_lines import (
    ACCOUNT_FEED,
    LIVE_FEED,
    MATCH_FEED,
    RANK_FEED,
    Feed,
)
from matchcast.sources.scratch import new_scratch_path


def write_landing_files(data: Dataset, *feeds: Feed) -> str:
    """Write the given feeds from ``landed_lines`` to a new landing directory and return its path."""
    landing_dir = new_scratch_path(data.spark, "landing")
    for feed in feeds:
        json_lines.land_lines(data.landed_lines, feed, landing_dir)
    return landing_dir


def _lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return json_lines.read_lines(
        spark, feed, write_landing_files(Dataset(spark, data_dir), feed)
    )


def _read_feed_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing_dir = write_landing_files(Dataset(spark, data_dir), feed)
    return json_lines.read_documents(
        spark, feed, landing_dir, new_scratch_path(spark, "quarantine")
    )


def scan_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match records into one row per participant.

    A record that is malformed or has no participants still produces one row.
    """
    matches_df = documents.flatten(_lines(spark, data_dir, MATCH_FEED))
    return documents.seats(matches_df, keep_empty=True).select(
        "fetch_id",
        "fetched_ts",
        "region",
        "match_id",
        *documents.HEADER_FIELDS,
        "seat",
        *documents.SEAT_FIELDS,
        "bad_line",
    )


def scan_rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rank record's solo-queue entry regardless of status, or raw text if malformed."""
    return ranks.with_solo_entry(_lines(spark, data_dir, RANK_FEED)).selectExpr(
        "fetch_id",
        "fetched_ts",
        "puuid",
        "status",
        "if(bad_line IS NULL, zeroifnull(array_size(entries)), NULL) AS n_entries",
        "if(bad_line IS NULL, standing IS NOT NULL, NULL) AS has_solo",
        "standing.*",
        "bad_line",
    )


def scan_live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants in each game's latest roster from the live feed."""
    participants_df = live.explode_rosters(
        live.get_latest_rosters(_read_feed_documents(spark, data_dir, LIVE_FEED))
    )
    return participants_df.select(
        "match_id",
        "seat",
        "fetched_ts",
        "puuid",
        "team_id",
        "champion_id",
        "team_position",
    )


def scan_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from display name to current player ID using the account feed."""
    return accounts.directory(_read_feed_documents(spark, data_dir, ACCOUNT_FEED))
