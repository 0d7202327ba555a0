"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp_col) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)
