"""Encode the game's categorical values as model features and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.game import DIVISIONS, NEUTRAL_RATE, POSITIONS, TIERS

WIN = "Win"
LOSS = "Loss"
MISSING_CATEGORY = "None"


def ordinal_encode(value: Column | str, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or null if it is not found."""
    return F.nullifzero(F.find_in_set(value, F.lit(",".join(categories)))) - 1


def encode_rank(
    tier: Column | str = "tier",
    division: Column | str = "division",
    divisions: Sequence[str] = DIVISIONS,
) -> Column:
    """Encode a rank as an integer from 0 to 39, or null if the tier or division is unknown.

    Within a tier the score follows the division's numeral, so GOLD I is 12 and GOLD IV is 15.
    Pass ``divisions`` in reverse order for a score that increases monotonically with rank.
    """
    return ordinal_encode(tier, TIERS) * len(divisions) + ordinal_encode(
        division, divisions
    )


def encode_position(position: Column | str = "team_position") -> Column:
    """Encode a position as 0 to 4, or null unless it exactly matches one of ``POSITIONS``."""
    return ordinal_encode(position, POSITIONS)


def to_category_string(col_name: str) -> Column:
    """Cast a column to a categorical string, treating null as its own category."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(MISSING_CATEGORY))


def fill_missing_win_rate(rate: Column | str) -> Column:
    """Replace a null win rate with ``NEUTRAL_RATE``."""
    return F.coalesce(rate, F.lit(NEUTRAL_RATE))


def win_flag(won: Column) -> Column:
    """Return 1 for a win and 0 for a loss or a null result."""
    return F.when(won, 1).otherwise(0)


def outcome_label(won: Column) -> Column:
    """Return the win/loss label for an actual or predicted outcome."""
    return F.when(won, WIN).otherwise(LOSS)
