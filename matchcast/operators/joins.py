"""Skew-tolerant joins that broadcast only inputs with a known row count bound."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.sources.scratch import checkpoint

# Maximum number of rows to broadcast: tens of megabytes for rows of ids and numbers.
BROADCAST_ROWS = 500_000

_KEY_DIGEST_COLUMN = "_key_digest"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per key.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
    shuffle, but a lookup table usually comes from an aggregate on the join key. Also joining on
    the key's hash gives each side its own shuffle, so a hot key is spread over many tasks.
    Key types must match on both sides, because ints and longs hash differently.
    """
    key_hash = F.xxhash64(*key_cols)
    joined = df.withColumn(_KEY_DIGEST_COLUMN, key_hash).join(
        lookup_df.withColumn(_KEY_DIGEST_COLUMN, key_hash),
        [_KEY_DIGEST_COLUMN, *key_cols],
        how,
    )
    return joined.drop(_KEY_DIGEST_COLUMN)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table ``df`` to ``keys_df`` on all columns of ``keys_df``.

    An anti or outer join of a batch with the table would shuffle the whole table, however small
    the batch. Filtering it first lets Spark use a broadcast join when the keys are small enough.
    """
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi").selectExpr(
        df.columns
    )


class Bounded(NamedTuple):
    """A narrow DataFrame with a guaranteed maximum row count, used to choose a join strategy."""

    rows: DataFrame
    at_most: int

    @classmethod
    def counted(cls, df: DataFrame) -> "Bounded":
        """Count and wrap a DataFrame that is cheap to count, being stored or checkpointed."""
        return cls(df, df.count())

    @classmethod
    def computed(cls, df: DataFrame) -> "Bounded":
        """Checkpoint a DataFrame and count its rows.

        Spark cannot predict that an aggregate of a huge table is small. By the time AQE detects
        it, the other side of a join has already been shuffled unnecessarily.
        """
        return cls.counted(checkpoint(df))

    @property
    def is_small(self) -> bool:
        """Whether the row count bound is within the broadcast threshold."""
        return self.at_most <= BROADCAST_ROWS

    def only(self, *columns: str) -> "Bounded":
        """Select ``columns``, keeping the same bound."""
        return Bounded(self.rows.selectExpr(*columns), self.at_most)

    def union(self, other: "Bounded") -> "Bounded":
        """Union the two DataFrames by column name and add their bounds."""
        return Bounded(self.rows.unionByName(other.rows), self.at_most + other.at_most)

    def broadcast_if_small(self) -> DataFrame:
        """Return the rows, with a broadcast hint if small; otherwise a join shuffles them."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def sift(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to these rows if they can be broadcast, else return it unchanged."""
        if not self.is_small:
            return df
        return df.join(F.broadcast(self.rows), self.rows.columns, "left_semi")
