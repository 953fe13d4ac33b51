"""Skew detection: check whether a table has groups too large for one task.

Detection uses a small random sample. It affects only partitioning, never results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.session import get_shuffle_partitions

# Groups below this many rows are not worth splitting, however many tasks there are.
MIN_SLICE_SETTING = "spark.matchcast.minSliceRows"
MIN_SLICE_ROWS = 50_000

SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4


def max_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum rows of one group per task, for a table of ``n_rows`` rows."""
    target_rows = n_rows // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    return max(target_rows, int(spark.conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS))))


def get_sample_fraction(spark: SparkSession, n_rows: int) -> float:
    """Return a fraction that bounds the sampled rows per shuffle partition at any table size."""
    return min(1.0, SAMPLES_PER_SLICE / max_rows_per_slice(spark, n_rows))


def find_skewed_columns(sample: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the string columns with a hot key in a sample drawn at :func:`get_sample_fraction`."""
    hot_keys = (
        sample.unpivot([], list(columns), "name", "value")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
        .filter(f"count >= {SAMPLES_PER_SLICE}")
    )
    return {name for (name,) in hot_keys.select("name").collect()}
