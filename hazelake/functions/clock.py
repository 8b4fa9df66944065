"""Strict date and timestamp parsing and calendar arithmetic in UTC.

Spark's built-in conversions between timestamps and dates use the session time zone. These helpers
use epoch seconds instead, so results are the same in every session.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    year,
)

from hazelake.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# yyyy-MM-dd and yyyy-MM-ddTHH:mm in ASCII digits. Unlike $, \z rejects a trailing line break.
DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d\z"
TIMESTAMP_MINUTE_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d\z"

# Rejects signed years and the nonexistent year zero, both of which Spark would accept.
_MIN_YEAR = "0001"
_FULL_HOURS = ", ".join(f"'T{hour:02}:00'" for hour in range(HOURS_PER_DAY))
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00'"


def parse_day(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` as a date; null for other formats or invalid dates."""
    raw = col(column)
    return when(raw.rlike(DATE_PATTERN) & (raw >= _MIN_YEAR), raw.try_cast("date"))


def parse_minute(column: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a UTC timestamp; null for other formats or invalid times.

    Nearly all readings are on the hour and take a fast path that skips the expensive regex: once
    the positions of the first dash and the time are checked, the cast accepts no other format.
    """
    raw = f"`{column}`"
    is_full_hour = (
        f"substr({raw}, 5, 1) = '-' AND substr({raw}, 11, 7) IN ({_FULL_HOURS})"
    )
    is_well_formed = f"({is_full_hour} OR {raw} RLIKE r'{TIMESTAMP_MINUTE_PATTERN}') AND {raw} >= '{_MIN_YEAR}'"
    timestamp_ntz = (
        f"CASE WHEN {is_well_formed} THEN try_cast({raw} AS timestamp_ntz) END"
    )
    return expr(f"timestamp_seconds(cast({timestamp_ntz} - {_EPOCH} AS bigint))")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: ColumnOrName) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def day_start_literal(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return lit(datetime.combine(day, time(), UTC))


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch; consecutive hours differ by one."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_seconds(as_column(epoch_hour) * SECONDS_PER_HOUR)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Extract the UTC hour, 0 to 23."""
    return pmod(to_epoch_hour(timestamp), lit(HOURS_PER_DAY)).cast("int")


def minute_of_hour(timestamp: ColumnOrName) -> Column:
    """Extract the UTC minute, 0 to 59."""
    return (pmod(unix_seconds(timestamp), lit(SECONDS_PER_HOUR)) / 60).cast("int")


def hour_bit(timestamp: ColumnOrName) -> Column:
    """Return a bitmask with only the bit for the timestamp's hour of day set.

    Aggregating with ``bit_or`` gives the set of hours seen in a day. Like a distinct count, this
    ignores duplicates, but it shuffles one row per day instead of one per hour.
    """
    return call_function("shiftleft", lit(1), hour_of_day(timestamp))


def year_and_month(day: ColumnOrName) -> list[Column]:
    """Extract the ``year`` and ``month`` columns from a date."""
    return [year(day).alias("year"), month(day).alias("month")]


def calendar_fields(day: ColumnOrName) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a date as a mapping for ``withColumns``."""
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(_EPOCH)).cast("string")
