"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round `timestamp` down to a multiple of `interval_micros` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(timestamp, DAY)) / DAY).cast("int")
    )


def utc_monday(timestamp: ColumnOrName) -> Column:
    return F.trunc(utc_date(timestamp), "week")
