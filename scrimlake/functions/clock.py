"""Date and time arithmetic on `timestamp_ntz` values interpreted as UTC.

Spark's epoch and truncation functions depend on the session time zone. These helpers use only
interval arithmetic, so their results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.try_add(
        F.expr(_EPOCH), F.try_multiply(F.expr("interval '0.001' second"), millis)
    )


def epoch_seconds(timestamp_col: str) -> Column:
    """Return exact seconds since the epoch as a decimal with microsecond precision."""
    return (F.col(timestamp_col) - F.expr(_EPOCH)).cast("decimal(20,6)")


def add_seconds(timestamp_col: str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp, returning null on overflow."""
    return F.try_add(
        timestamp_col, F.try_multiply(F.expr("interval '1' second"), F.lit(seconds))
    )


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.col(timestamp_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = F.col(timestamp_col).cast("date")
    return F.date_sub(day, F.weekday(day))
