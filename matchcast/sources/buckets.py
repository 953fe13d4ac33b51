"""A bucketed Spark table backed by a Parquet directory, with one partition per write."""

import hashlib
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.joins import Bounded
from matchcast.session import get_shuffle_partitions
from matchcast.sources.files import HadoopDirectory, generate_unique_name
from matchcast.sources.literals import create_empty_df
from matchcast.sources.spec import TableSpec

BUCKETS_SETTING = "spark.matchcast.buckets"

# Files used for key lookups have small row groups, each with a Bloom filter that stays
# selective when probed with thousands of keys at once.
LOOKUP_ROW_GROUP_ROWS = 2048
SCAN_ROW_GROUP_ROWS = 32_768
_BLOOM_FILTER_FPP = 1e-5

# Tables up to this size are scanned in full, since pruning would cost more than it saves.
SMALL_TABLE_BYTES = 16 << 20
MOST_PUSHED_KEYS = 10_000

# IDs make up most of a table's size, and Snappy cannot compress non-repeating strings.
_CODEC = "zstd"

_PART_COLUMN = "part_id"


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new or compacted tables (default: one per shuffle partition)."""
    return int(spark.conf.get(BUCKETS_SETTING, None) or get_shuffle_partitions(spark))


class BucketedTable:
    """A bucketed external table, registered in the session catalog on first use."""

    def __init__(
        self, spark: SparkSession, table_dir: str, spec: TableSpec, n_buckets: int
    ):
        self.spark = spark
        self.spec = spec
        self.n_buckets = n_buckets
        self.schema = spec.stored_schema
        self._folder = HadoopDirectory(spark, table_dir)
        options = {"path": self._folder.qualified(), "compression": _CODEC}
        if lookup_column := spec.looked_up_by:
            row_group_rows = (
                SCAN_ROW_GROUP_ROWS if spec.often_scanned else LOOKUP_ROW_GROUP_ROWS
            )
            options |= {
                "parquet.block.row.count.limit": row_group_rows,
                f"parquet.bloom.filter.enabled#{lookup_column}": "true",
                f"parquet.bloom.filter.expected.ndv#{lookup_column}": row_group_rows,
                f"parquet.bloom.filter.fpp#{lookup_column}": _BLOOM_FILTER_FPP,
            }
        options_sql = ", ".join(
            f"{_quote_sql_string(name)} {_quote_sql_string(value)}"
            for name, value in options.items()
        )
        self._definition = f"""({self.schema.toDDL()}, {_PART_COLUMN} string) USING parquet
            OPTIONS ({options_sql}) PARTITIONED BY ({_PART_COLUMN})
            CLUSTERED BY ({", ".join(spec.bucketed_by)}) SORTED BY ({", ".join(spec.key)})
            INTO {n_buckets} BUCKETS"""
        self._name = (
            f"matchcast_{hashlib.sha256(self._definition.encode()).hexdigest()[:20]}"
        )
        self._registered: set[str] | None = None

    def alongside(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table's buckets to avoid shuffling the stored rows."""
        return df.repartition(self.n_buckets, *self.spec.bucketed_by)

    def write(self, df: DataFrame) -> dict[str, int]:
        """Write a new partition, one file per bucket. Return ``{name: bytes}``, ``{}`` if empty."""
        self._register([])
        part = generate_unique_name("write")
        bucketed_df = self.alongside(df).selectExpr(
            *self.schema.names, f"{_quote_sql_string(part)} AS {_PART_COLUMN}"
        )
        bucketed_df.write.insertInto(self._name)
        if not self._folder.has(f"{_PART_COLUMN}={part}"):
            return {}
        self._registered.add(part)
        return {
            part: HadoopDirectory(
                self.spark, self._folder.child(f"{_PART_COLUMN}={part}")
            ).size_in_bytes()
        }

    def scan(
        self, parts: Mapping[str, int], lookup_keys: Bounded | DataFrame | None = None
    ) -> DataFrame:
        """Read ``parts``. With ``lookup_keys``, return at least the rows matching those keys.

        Small key sets are pushed down as a filter to prune buckets and row groups. Larger sets are
        broadcast, or ignored if too large to broadcast. The stored rows are never shuffled.
        """
        bucketed_parts = [part for part in parts if not is_adopted(part)]
        lookup_column = self.spec.looked_up_by
        scans = [
            self.spark.read.schema(self.schema).parquet(p)
            for p in parts
            if is_adopted(p)
        ]
        if bucketed_parts:
            self._register(bucketed_parts)
            scans.append(
                self.spark.table(self._name)
                .filter(build_in_filter(_PART_COLUMN, bucketed_parts))
                .drop(_PART_COLUMN)
            )
        df = reduce(
            DataFrame.unionByName, scans or [create_empty_df(self.spark, self.schema)]
        )
        if lookup_keys is None or not is_large(parts):
            return df
        if isinstance(lookup_keys, DataFrame):
            lookup_keys = Bounded.computed(lookup_keys.distinct())
        if (
            lookup_keys.at_most <= MOST_PUSHED_KEYS
            and lookup_column in lookup_keys.rows.columns
        ):
            key_values = {
                value
                for (value,) in lookup_keys.rows.select(lookup_column)
                .dropna()
                .collect()
            }
            return df.filter(build_in_filter(lookup_column, sorted(key_values)))
        return lookup_keys.sift(df).selectExpr(self.schema.names)

    def _register(self, parts: Collection[str]) -> None:
        if self._registered is None:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name} {self._definition}"
            )
            self._registered = set()
        if unregistered := set(parts) - self._registered:
            clauses = " ".join(
                f"PARTITION ({_PART_COLUMN} = {_quote_sql_string(part)})"
                for part in unregistered
            )
            self.spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {clauses}")
            self._registered |= unregistered


def get_external_part(spark: SparkSession, path: str) -> dict[str, int]:
    """Return a part entry for external Parquet data, which is read in place and never modified."""
    location = HadoopDirectory(spark, path)
    return {location.qualified(): location.size_in_bytes()}


def is_adopted(part: str) -> bool:
    """Return whether a part is an external path rather than a partition name."""
    return "/" in part


def is_large(parts: Mapping[str, int]) -> bool:
    """Return whether the total size of ``parts`` is large enough to justify pruning."""
    return sum(parts.values()) > SMALL_TABLE_BYTES


def build_in_filter(column: str, values: Collection[str | int]) -> Column:
    """Build an IN predicate for Parquet pushdown, as SQL so that it needs only one JVM call."""
    values_sql = ", ".join(
        _quote_sql_string(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return F.expr(f"{column} IN ({values_sql})" if values else "false")


def _quote_sql_string(value: object) -> str:
    """Quote a SQL string literal, escaping ``$`` to prevent Spark's variable substitution."""
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"
