"""Reproducible, exact-size random sampling without a global sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOT_BITS = 64
_BITS_PER_PASS = 12
_SORTABLE_ROWS = 10_000


def build_exact_sample_filter(
    rows: DataFrame,
    key: Sequence[str],
    size: Callable[[int], int],
    seed: int,
    together: Sequence[str] | None = None,
) -> Column:
    """Build a predicate that selects exactly ``size(n)`` of ``n`` rows that are unique by ``key``.

    The rows with the smallest seeded key hashes are selected, so the sample is independent of row
    order and partitioning. The cutoff hash is found by radix selection: each pass counts the
    remaining candidates into 4,096 buckets and keeps the bucket that contains the cutoff.

    Rows that match on the key columns ``together`` share a hash, so at most one group is split.
    """
    sample_hash = F.xxhash64(F.lit(seed), *(together or key)).alias("lot")
    candidates, rank = rows.select(sample_hash, *key), None
    for shift in range(_LOT_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix = F.shiftright("lot", shift)
        histogram = candidates.groupBy(prefix).count().collect()
        if rank is None:
            rank = size(sum(count for _, count in histogram))
        if rank == 0:
            return F.lit(False)
        bucket, bucket_size, rank = _find_bucket_for_rank(histogram, rank)
        candidates = candidates.filter(prefix == bucket)
        if bucket_size <= _SORTABLE_ROWS:
            break
    cutoff_row = candidates.orderBy("lot", *key).offset(rank - 1).first()
    bound = [
        F.lit(cutoff_row[name]).cast(dtype).alias(name)
        for name, dtype in candidates.dtypes
    ]
    return F.struct(sample_hash, *key) <= F.struct(*bound)


def _find_bucket_for_rank(histogram: list, rank: int) -> tuple[int, int, int]:
    """Return the bucket with the ``rank``-th smallest hash, its size, and the rank within it."""
    for prefix, count in sorted(histogram):
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise ValueError("cannot draw more rows than there are")
