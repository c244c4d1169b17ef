"""Wall-clock arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Several built-ins (``date_format``, ``date_trunc``, ``timestampdiff``) convert through the session
time zone and shift times around DST transitions. This module avoids that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    month,
    substring,
    substring_index,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_CLOCK_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.|\z)"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_clock_time(text: Column) -> Column:
    """Check whether ``text``, up to its first ``.``, is a valid ``HH:mm:ss`` time of day."""
    return text.rlike(_CLOCK_TIME_PATTERN)


def truncate_to_second(text: Column) -> Column:
    """Truncate a time string to whole seconds without rounding. Invalid times return null."""
    return when(is_clock_time(text), substring(text, 1, 8))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Other formats and invalid dates return null."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def second_of_day(text: Column) -> Column:
    """Convert a time string accepted by :func:`is_clock_time` to seconds since midnight."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE + seconds


def add_seconds(moment: Column, seconds: Column | int) -> Column:
    """Add wall-clock seconds to a timestamp or date. Dates are treated as midnight."""
    return moment.cast("timestamp_ntz") + lit(seconds).cast("interval second")


def combine_date_time(day: Column, text: Column) -> Column:
    """Combine a date and a time string into a whole-second timestamp.

    An invalid time returns null rather than midnight.
    """
    return when(is_clock_time(text), add_seconds(day, second_of_day(text)))


def elapsed_signed(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def elapsed_absolute(start: Column, end: Column) -> Column:
    """Return the absolute difference between two timestamps in whole seconds."""
    return F.abs(elapsed_signed(start, end))


def date_to_epoch_seconds(day: Column) -> Column:
    """Return wall-clock seconds from 1970-01-01 to the start of the given date."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def to_wall_second(moment: Column) -> Column:
    """Convert a timestamp to wall-clock epoch seconds, truncating fractional seconds."""
    day = moment.cast("date")
    return date_to_epoch_seconds(day) + elapsed_signed(
        day.cast("timestamp_ntz"), moment
    )


def from_wall_second(seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a timestamp. Inverse of :func:`to_wall_second`."""
    return add_seconds(lit("1970-01-01"), seconds)


def clock_text(moment: Column) -> Column:
    """Format a timestamp's time of day as ``HH:mm:ss``."""
    return substring(substring_index(moment.cast("string"), " ", -1), 1, 8)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(moment.cast("date"), hour(moment) * SECONDS_PER_HOUR)


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def date_parts(day: Column) -> dict[str, Column]:
    """Return year, month, day and weekday (Monday is 0) expressions for ``withColumns``."""
    return {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "weekday": weekday(day),
    }
