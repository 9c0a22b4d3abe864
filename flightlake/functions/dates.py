"""Date and time expressions. All flights use the same clock, so no time zone conversion is done."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Weekday numbers in the source data are 1-based (1 = Monday).
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts. Return null if it is invalid or outside years 1-9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def weekday_name(number: Column) -> Column:
    return F.when(number.between(1, 7), F.get(F.lit(list(WEEKDAYS)), number - 1))


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def clock_minutes(hhmm: Column) -> Column:
    """Convert an HHMM time (0000-2400) to minutes since midnight, or null if invalid."""
    minute = hhmm % 100
    return F.when(
        hhmm.between(0, 2400) & (minute < 60), F.floor(hhmm / 100) * 60 + minute
    )


def epoch_minute(date: Column, hhmm: Column) -> Column:
    """Convert a date and HHMM time to minutes since the Unix epoch, for integer arithmetic."""
    return F.unix_date(date).cast("long") * MINUTES_PER_DAY + clock_minutes(hhmm)


def epoch_minute_to_timestamp(minutes: Column) -> Column:
    """Convert minutes since the Unix epoch to a ``timestamp_ntz``."""
    return F.timestamp_add("MINUTE", minutes, F.lit("1970-01-01").cast("timestamp_ntz"))


def timestamp_to_epoch_minute(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to minutes since the Unix epoch, dropping the seconds."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("long")
    return epoch_day * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)
