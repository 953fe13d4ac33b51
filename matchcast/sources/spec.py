"""Table specifications: schema, primary key and deduplication rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.schemas import LONG, record

FIRST_FETCH = "fetched_ts, fetch_id"
LAST_FETCH = "fetched_ts DESC, fetch_id DESC"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, deduplication rules and storage layout.

    Duplicate keys resolve to the first row in the SQL ordering ``prefer`` (last write wins by
    default), except that columns in ``totals`` are aggregated with ``min`` or ``max``. Columns
    prefixed with ``_`` are internal and excluded from reads.

    ``looked_up_by`` optimizes the layout for selective lookups on a key column.
    ``spread`` distributes each lookup value over all buckets; use it if that column can be skewed.
    ``often_scanned`` selects larger row groups for tables that also get frequent full scans.
    ``grouped_by`` clusters rows by a key column so that shared values compress well.
    """

    schema: StructType
    key: tuple[str, ...]
    prefer: str = "_version DESC"
    totals: Mapping[str, str] = field(default_factory=dict)
    looked_up_by: str | None = None
    spread: bool = False
    often_scanned: bool = False
    grouped_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema, ending with the table version that wrote each row."""
        return record(self.schema, _version=LONG)

    @property
    def bucketed_by(self) -> tuple[str, ...]:
        """The bucketing columns."""
        if self.grouped_by:
            return (self.grouped_by,)
        return (
            (self.looked_up_by,) if self.looked_up_by and not self.spread else self.key
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key according to ``prefer`` and ``totals``."""
        partition_by = f"PARTITION BY {', '.join(self.key)}"
        agg_funcs = {**self.totals, "_version": "max"} if self.totals else {}
        agg_cols = {
            name: F.expr(f"{func}({name}) OVER ({partition_by})")
            for name, func in agg_funcs.items()
        }
        row_num = F.expr(
            f"row_number() OVER ({partition_by} ORDER BY {self.prefer}, _version)"
        )
        return (
            df.withColumns({"_place": row_num, **agg_cols})
            .filter("_place = 1")
            .drop("_place")
        )
