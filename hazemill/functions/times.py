"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.functions.text import ColumnOrName, as_column, is_number

HOUR = 3600
DAY = 24 * HOUR

# The first second of year 1 and the last of year 9999.
EPOCH_SECONDS_RANGE = (-62135596800, 253402300799)


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(
        as_column(seconds).between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds)
    )


def epoch_to_timestamp(text: ColumnOrName) -> Column:
    """Parse an epoch-seconds string as a timestamp, or null if malformed or outside the years 1 to 9999."""
    return F.when(
        is_number(text, "bigint"),
        seconds_to_timestamp(as_column(text).try_cast("bigint")),
    )


def timestamp_to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, dropping fractional seconds."""
    return F.unix_seconds(timestamp)


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch, so that consecutive hours differ by one."""
    return F.floor(timestamp_to_epoch(timestamp) / HOUR)


def epoch_hour_to_timestamp(epoch_hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour (see `to_epoch_hour`)."""
    return F.timestamp_seconds(as_column(epoch_hour) * HOUR)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(to_epoch_hour(timestamp), F.lit(24)).cast("int")


def shift_date(date: ColumnOrName, days: int = 0, years: int = 0) -> Column:
    """Shift a date by days, then by calendar years. 29 February is clamped to the 28th in non-leap years."""
    shifted = F.date_add(date, days) if days else as_column(date)
    return F.add_months(shifted, 12 * years) if years else shifted


def calendar_day(timestamp: ColumnOrName, days: int = 0, years: int = 0) -> Column:
    """Return the UTC date of a timestamp, optionally offset with `shift_date`."""
    date = F.date_from_unix_date(
        F.floor(timestamp_to_epoch(timestamp) / DAY).cast("int")
    )
    return shift_date(date, days, years)


def calendar_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(calendar_day(timestamp), "month")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(calendar_day(timestamp)) >= 5
