"""Date arithmetic on epoch timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1_000
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MILLIS_PER_DAY = MILLIS_PER_SECOND * SECONDS_PER_DAY


def floor_div(col_name: str, divisor: int) -> Column:
    """Floor-divide an integer column without converting to floating point."""
    return F.expr(f"({col_name} - pmod({col_name}, {divisor})) div {divisor}")


def utc_date(col_name: str, units_per_day: int = SECONDS_PER_DAY) -> Column:
    """Convert an epoch timestamp column to a UTC date."""
    return F.date_from_unix_date(floor_div(col_name, units_per_day).cast("int"))


def epoch_week(col_name: str) -> Column:
    """Convert a column of epoch seconds to the number of full weeks since the epoch."""
    return floor_div(col_name, SECONDS_PER_WEEK)
