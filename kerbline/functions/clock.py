"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` all convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, SATURDAY = 1, 7
MICROS_PER_SECOND = 1_000_000


def _midnight_sql(timestamp: str) -> str:
    return f"cast(cast({timestamp} AS date) AS timestamp_ntz)"


def time_of_day(timestamp: str) -> Column:
    """Normalise the date to 1970-01-01, so that times of day can be aggregated across dates."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({timestamp} - {_midnight_sql(timestamp)})"
    )


def wall_micros(timestamp: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, treating every day as 24 hours."""
    micros_since_midnight = (
        f"bigint(({timestamp} - {_midnight_sql(timestamp)}) * {MICROS_PER_SECOND})"
    )
    return F.expr(
        f"unix_date(cast({timestamp} AS date)) * {86_400 * MICROS_PER_SECOND}L + {micros_since_midnight}"
    )


def is_weekend(timestamp: str) -> Column:
    """Return whether the timestamp or date falls on a Saturday or Sunday."""
    return F.dayofweek(timestamp).isin(SUNDAY, SATURDAY)
