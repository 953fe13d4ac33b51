"""Globally ordered row numbers and running totals, without a single-partition window."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import get_shuffle_partitions
from matchcast.sources.scratch import checkpoint

Materializer = Callable[[DataFrame], DataFrame]


def with_running_total(
    df: DataFrame,
    value_expr: str,
    order_cols: Sequence[str],
    max_order_value: int,
    output_col: str,
    materialize: Materializer = checkpoint,
) -> tuple[DataFrame, int]:
    """Return ``df`` with the running sum of ``value_expr`` by ``order_cols``, and the grand total.

    The first order column must be an integer from 0 to ``max_order_value``. That range is split
    into one block per shuffle partition. Each block is summed independently, then offset by the
    total of the preceding blocks. ``materialize`` stores the summed blocks, which are read more
    than once.
    """
    n_blocks = min(get_shuffle_partitions(df.sparkSession), max_order_value + 1)
    total = F.expr(f"sum({value_expr})")
    block_running_total = total.over(Window.partitionBy("_block").orderBy(*order_cols))
    block_id = F.expr(f"int({order_cols[0]} div {max_order_value // n_blocks + 1})")
    df = materialize(
        df.withColumn("_block", block_id).withColumn(output_col, block_running_total)
    )
    block_totals = dict(df.groupBy("_block").agg(total).collect())
    offsets = list(
        accumulate((block_totals.get(i, 0) for i in range(n_blocks)), initial=0)
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    return (
        df.withColumn(output_col, F.expr(f"{offset_expr} + {output_col}")).drop(
            "_block"
        ),
        offsets[-1],
    )


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    max_order_value: int,
    output_col: str,
    materialize: Materializer = checkpoint,
) -> tuple[DataFrame, int]:
    """Number rows from 1 by unique ``order_cols``; see :func:`with_running_total`."""
    return with_running_total(
        df, "1", order_cols, max_order_value, output_col, materialize
    )
