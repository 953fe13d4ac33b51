"""The four store tables populated by crawl and ingest jobs, and their deduplication rules."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast import schemas
from matchcast.operators.keyed import first_per_key
from matchcast.schemas import INT, LONG, record
from matchcast.session import run_concurrently
from matchcast.sources.dataset import Dataset, HistoryTables
from matchcast.sources.scratch import new_scratch_path
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table

# Streamed rows record their source fetch, so that a late-arriving earlier fetch can still replace
# them. Loaded and batch-inserted rows have a null origin and always take precedence.
ORIGIN_COLUMN = "_origin"
_ORIGIN_SCHEMA = record(
    **{ORIGIN_COLUMN: record(fetched_ts=LONG, fetch_id=LONG, seat=INT)}
)


def origin(seat_expr: str = "0") -> Column:
    """Build the origin struct for a row derived from a response or one of its participant slots."""
    return F.expr(
        f"struct(fetched_ts, fetch_id, {seat_expr} AS seat) AS {ORIGIN_COLUMN}"
    )


def max_origin_sentinel() -> Column:
    """Return a sentinel origin that sorts after every real fetch."""
    return F.expr(
        f"struct({2**63 - 1}L AS fetched_ts, {2**63 - 1}L AS fetch_id, 0 AS seat)"
    )


def deduplicate_by_earliest_fetch(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the row from the earliest fetch for each key."""
    return first_per_key(df, key_cols, [ORIGIN_COLUMN])


def aggregate_sightings(
    df: DataFrame, key_cols: Sequence[str] = ("puuid",)
) -> DataFrame:
    """Return each player's first-seen region and timestamp, and their last-seen timestamp."""
    earliest = F.min_by(
        F.struct("region", "first_seen_ts", ORIGIN_COLUMN), F.struct(ORIGIN_COLUMN)
    )
    return (
        df.groupBy(*key_cols)
        .agg(earliest.alias("first"), F.max("last_seen_ts").alias("last_seen_ts"))
        .select(*key_cols, "first.*", "last_seen_ts")
    )


def _build_earliest_fetch_spec(schema: StructType, *key: str, **layout) -> TableSpec:
    return TableSpec(
        record(schema, _ORIGIN_SCHEMA), key, f"{ORIGIN_COLUMN} NULLS FIRST", **layout
    )


def _build_history_spec(schema: StructType, *key: str) -> TableSpec:
    """Build a spec for full scans in training and per-batch lookups on the first key column."""
    return _build_earliest_fetch_spec(
        schema, *key, looked_up_by=key[0], spread=True, often_scanned=True
    )


# Bucket every table by its full key, so that no single player or match can skew a bucket.
TABLE_SPECS = {
    "players": _build_earliest_fetch_spec(
        schemas.PLAYERS, "puuid", totals={"last_seen_ts": "max"}, looked_up_by="puuid"
    ),
    "ranked_matches": _build_earliest_fetch_spec(
        schemas.RANKED_MATCHES, "match_id", looked_up_by="match_id"
    ),
    "participants": _build_history_spec(schemas.PARTICIPANTS, "match_id", "puuid"),
    "player_ranks": _build_history_spec(schemas.PLAYER_RANKS, "puuid", "snapshot_ts"),
}
MATCH_TABLES = ("players", "ranked_matches", "participants")

REJECTED_DOCUMENTS_SPEC = TableSpec(schemas.MATCH_LINE, ("fetch_id",))


class Store:
    """The tables in a store directory. Missing tables are created; existing ones are unchanged."""

    def __init__(
        self, spark: SparkSession, store_dir: str, base: Dataset | None = None
    ):
        """Open the store. New tables reference the data in ``base`` without copying it."""
        self.spark = spark
        self.folder = str(store_dir)
        self.tables = {
            name: Table(
                spark, f"{self.folder}/{name}", spec, base.path(name) if base else None
            )
            for name, spec in TABLE_SPECS.items()
        }
        self.players = self.tables["players"]
        self.ranked_matches = self.tables["ranked_matches"]
        self.participants = self.tables["participants"]
        self.player_ranks = self.tables["player_ranks"]

    @classmethod
    def trial(cls, dataset: Dataset) -> "Store":
        """Create a writable scratch store on top of a dataset, which is never modified."""
        return cls(
            dataset.spark, new_scratch_path(dataset.spark, "store"), base=dataset
        )

    @cached_property
    def rejected_documents(self) -> Table:
        """Ranked match documents rejected during ingestion, retained in full for repair."""
        return Table(
            self.spark, f"{self.folder}/rejected_documents", REJECTED_DOCUMENTS_SPEC
        )

    def load(self, dataset: Dataset) -> None:
        """Insert the rows of a dataset's four tables, skipping existing keys."""
        jobs = [
            partial(table.insert, getattr(dataset, name))
            for name, table in self.tables.items()
        ]
        run_concurrently(self.spark, jobs)

    def history(self) -> HistoryTables:
        """Return the stored match and rank history."""
        versions = {name: table.version for name, table in self.tables.items()}
        tables = (self.participants, self.ranked_matches, self.player_ranks)
        return HistoryTables(*(table.read() for table in tables), versions=versions)
