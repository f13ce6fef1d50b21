"""Date and time arithmetic on CRM timestamps, which are UTC wall-clock values (``timestamp_ntz``).

These functions do not depend on the session time zone, so daylight-saving transitions cannot affect results.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from funnelmill.functions import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = date(1970, 1, 1)


def time_literal(value: date | str) -> Column:
    """Create a UTC ``timestamp_ntz`` literal from a date (at midnight), naive datetime or ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return trunc(day_of(timestamp), grain)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function(
        "div", as_column(end) - as_column(start), interval(_MICROSECOND)
    )


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    micros = epoch_micros(timestamp)
    width = lit(duration // _MICROSECOND)
    return call_function("div", micros - pmod(micros, width), width)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(time_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return time_literal(_EPOCH) + interval(_MICROSECOND) * micros


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a zoned ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a zoned ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    return from_instant(current_timestamp())
