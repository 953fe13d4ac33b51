"""Per-key deduplication and top-N. Map-side reduction keeps shuffles small for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``; nulls sort first."""
    return _select_row_per_key(df, key_cols, order_cols, "min_by")


def latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``; nulls sort first."""
    return _select_row_per_key(df, key_cols, order_cols, "max_by")


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    agg_expr = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_cols)})) AS picked"
    )
    columns = [name if name in key_cols else f"picked.{name}" for name in df.columns]
    return df.groupBy(*key_cols).agg(agg_expr).selectExpr(*columns)


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark plans this pattern as a partial ``WindowGroupLimit`` before the shuffle, so each task
    shuffles at most ``limit`` rows per key, regardless of how many it read.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
    )
    return ranked.filter(f"{rank_col} <= {limit}")
