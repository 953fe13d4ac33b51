"""Deterministic, hash-based train/test split of matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
HOLDOUT_PERCENT = 15
TRAIN = "train"
TEST = "test"


def hash_match_id(seed: int = SEED) -> Column:
    """Return a deterministic hash of ``match_id``: the first 32 bits of its seeded MD5."""
    return F.expr(
        f"bigint(conv(substr(md5(concat('{seed}:', match_id)), 1, 8), 16, 10))"
    )


def is_test_match(percent: int = HOLDOUT_PERCENT, seed: int = SEED) -> Column:
    """Return whether ``match_id`` is held out for testing.

    The split depends only on an MD5 hash of the id, so all participants of a match fall in the same
    split, assignments stay stable as data is added, and any other engine can reproduce them.
    """
    return hash_match_id(seed) % 10000 < percent * 100


def assign_match_split(percent: int = HOLDOUT_PERCENT, seed: int = SEED) -> Column:
    """Return the split name (``train`` or ``test``) for ``match_id``."""
    return F.when(is_test_match(percent, seed), TEST).otherwise(TRAIN)
