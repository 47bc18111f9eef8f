"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, when, window

SECONDS_PER_MINUTE = 60
SECONDS_PER_HALF_HOUR = 30 * SECONDS_PER_MINUTE
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_VALID_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def substring_to_int(text: Column, position: int, length: int) -> Column:
    """Parse a substring of ASCII text as an integer. A negative position counts from the end."""
    # Binary is sliced directly by offset, whereas a string is scanned character by character.
    return (
        substring(text.cast("binary"), position, length).cast("string").try_cast("int")
    )


def parse_time_suffix(text: Column) -> Column:
    """Return seconds since midnight for text known to be ``H:mm:ss`` or end in ``HH:mm:ss``."""
    return (
        substring_to_int(text, -8, 2) * SECONDS_PER_HOUR
        + substring_to_int(text, -5, 2) * SECONDS_PER_MINUTE
        + substring_to_int(text, -2, 2)
    )


def parse_time(text: Column) -> Column:
    """Parse ``HH:mm:ss`` or ``H:mm:ss`` into seconds since midnight, or null if invalid."""
    return when(text.rlike(_VALID_TIME_PATTERN), parse_time_suffix(text))


def interval_since_midnight(ts: Column) -> Column:
    """Return the timestamp's time of day as an interval since midnight."""
    return ts - ts.cast("date").cast("timestamp_ntz")


def second_of_day(ts: Column) -> Column:
    """Return the timestamp's time of day in whole seconds since midnight."""
    return interval_since_midnight(ts).cast("int")


def interval_since_epoch(ts: Column) -> Column:
    """Return the interval since the Unix epoch. Casting it to an integer gives seconds."""
    return ts - lit("1970-01-01").cast("timestamp_ntz")


def timestamp_from_day_seconds(date: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and the number of seconds since midnight."""
    return date.cast("timestamp_ntz") + seconds.cast("interval second")


def truncate_time(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of its time bucket, with buckets ``seconds`` long.

    This uses a tumbling window, so only one is allowed per projection and null timestamps are
    dropped. ``date_trunc`` would convert via the session time zone and shift times in a DST gap.
    """
    return window(ts, f"{seconds} seconds")["start"]


def format_time_label(minute_ts: Column) -> Column:
    """Format a minute-aligned timestamp as ``HH:mm``."""
    return substring(minute_ts.cast("string"), -len("HH:mm:ss"), len("HH:mm"))
