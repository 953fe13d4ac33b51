"""Read raw responses from JSON Lines files and quarantine malformed lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchcast import schemas
from matchcast.schemas import STRING, record
from matchcast.sources.files import HadoopDirectory
from matchcast.sources.literals import create_empty_df
from matchcast.sources.scratch import materialize_to_parquet
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table


@dataclass(frozen=True)
class Feed:
    """A response type, defined by its directory name, schema and required fields."""

    name: str
    schema: StructType
    required: tuple[str, ...]


MATCH_FEED = Feed("match", schemas.MATCH_LINE, ("fetch_id", "fetched_ts", "region"))
RANK_FEED = Feed("rank", schemas.RANK_PAYLOADS, ("fetch_id", "fetched_ts", "puuid"))
LIVE_FEED = Feed("live", schemas.LIVE_LINE, ("fetch_id", "fetched_ts", "gameId"))
ACCOUNT_FEED = Feed(
    "account", schemas.ACCOUNTS, ("fetch_id", "fetched_ts", "game_name", "tag_line")
)
FEEDS = (ACCOUNT_FEED, LIVE_FEED, RANK_FEED, MATCH_FEED)

QUARANTINE_SPEC = TableSpec(
    record(feed=STRING, digest=STRING, bad_line=STRING), ("feed", "digest")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def select_feed_bodies(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's non-null bodies from a ``(feed, body)`` table."""
    return lines_df.filter(F.col("feed") == feed.name).select("body").dropna()


def land_lines(lines_df: DataFrame, feed: Feed, landing_dir: str) -> None:
    """Append one feed's bodies to its landing directory as JSON Lines files."""
    select_feed_bodies(lines_df, feed).write.mode("append").text(
        f"{landing_dir}/{feed.name}"
    )


def read_lines(spark: SparkSession, feed: Feed, landing_dir: str) -> DataFrame:
    """Read a feed's landed files, if any. See :func:`parse_lines` for the output format."""
    landing = HadoopDirectory(spark, landing_dir)
    return read_files(
        spark, feed, [landing.child(feed.name)] if landing.has(feed.name) else []
    )


def read_files(spark: SparkSession, feed: Feed, paths: list[str]) -> DataFrame:
    """Read and parse the given files or directories of a feed. ``paths`` may be empty."""
    text_df = (
        spark.read.text(paths, lineSep="\n")
        if paths
        else create_empty_df(spark, record(value=STRING))
    )
    return parse_lines(text_df, feed)


def parse_lines(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a batch or stream of lines (``value``) into the feed's columns and ``bad_line``.

    Blank lines are skipped. A line that is not exactly one JSON object, has a type mismatch or
    lacks a required field keeps its raw text in ``bad_line``, with all other columns null.

    Spark's parser stops after the first object and would accept two concatenated responses.
    Each line is therefore parsed as the first element of an array whose second element is the
    line's checksum, which the parser reaches only if there is no trailing content. The checksum is
    typed as a string, which accepts any JSON value, so a line may have its own field of that name.
    """
    wrapped_json = F.expr(
        """concat('{"pair":[', value, ',{"_checksum":', crc32(value), '}]}')"""
    )
    envelope_schema = record(
        pair=ArrayType(record(feed.schema, _checksum=STRING)), corrupt=STRING
    )
    has_required = " AND ".join(
        f"get(pair, 0).{name} IS NOT NULL" for name in feed.required
    )
    is_valid = f"corrupt IS NULL AND get(pair, 1)._checksum = string(crc32(value)) AND {has_required}"
    # A generator blocks predicate pushdown, which would parse each line again for every filter.
    parsed = F.inline(
        F.array(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    return (
        text_df.filter(F.col("value").rlike(r"\S"))
        .select("value", parsed)
        .selectExpr(
            f"if({is_valid}, get(pair, 0), NULL) AS document",
            f"if({is_valid}, NULL, value) AS bad_line",
        )
        .select("document.*", "bad_line")
        .drop("_checksum")
        .withColumnRenamed("gameId", "game_id")
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the ``bad_line`` column."""
    return parsed_df.filter("bad_line IS NULL").drop("bad_line")


def get_quarantine_records(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct malformed lines as quarantine table rows."""
    return (
        parsed_df.select("bad_line")
        .dropna()
        .distinct()
        .withColumns({"feed": F.lit(feed.name), "digest": F.sha2("bad_line", 256)})
    )


def quarantine(parsed_df: DataFrame, feed: Feed, quarantine_dir: str) -> DataFrame:
    """Insert new malformed lines into the feed's quarantine table and return the inserted rows."""
    table = Table(
        parsed_df.sparkSession, f"{quarantine_dir}/{feed.name}", QUARANTINE_SPEC
    )
    return table.insert(get_quarantine_records(parsed_df, feed))


def read_documents(
    spark: SparkSession, feed: Feed, landing_dir: str, quarantine_dir: str
) -> DataFrame:
    """Read the valid records from all of a feed's files. See :func:`parse_and_quarantine`."""
    return parse_and_quarantine(
        read_lines(spark, feed, landing_dir), feed, quarantine_dir
    )


def parse_and_quarantine(
    lines_df: DataFrame, feed: Feed, quarantine_dir: str
) -> DataFrame:
    """Materialize parsed lines once, quarantine the malformed ones and return the valid records."""
    parsed_df = materialize_to_parquet(lines_df, f"{feed.name}-lines")
    quarantine(parsed_df, feed, quarantine_dir)
    return filter_valid_records(parsed_df)
