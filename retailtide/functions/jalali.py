"""Jalali calendar conversions, computed from the 33-year cycle to avoid a lookup table or join.

Months 1 to 6 have 31 days, months 7 to 11 have 30, and month 12 has 29, or 30 in a leap year.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    least,
    lit,
    lpad,
    unix_date,
    when,
)

from retailtide.functions.clock import (
    timestamp_from_day_seconds,
    substring_to_int,
    parse_time_suffix,
)

_CYCLE_YEARS = 33
_CYCLE_DAYS = 12053
_FIRST_HALF_DAYS = 6 * 31
_DAYS_BEFORE_UNIX_EPOCH = 492268

# Matches years 1300 to 1499, which excludes Gregorian dates. Allows 12-30 even in non-leap years.
_DATE_PATTERN = r"1[34]\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)|0[1-6]-31)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def from_jalali_date(text: Column) -> Column:
    """Parse a Jalali ``yyyy-MM-dd`` string into a date, or null if invalid."""
    return when(_is_valid_date(text, _DATE_PATTERN), _parse_date_prefix(text))


def is_jalali_timestamp(text: Column) -> Column:
    """Check for a valid Jalali ``yyyy-MM-dd HH:mm:ss`` string. These sort chronologically."""
    return _is_valid_date(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def from_jalali_timestamp(text: Column) -> Column:
    """Parse a Jalali ``yyyy-MM-dd HH:mm:ss`` string into ``timestamp_ntz``, or null if invalid."""
    return when(
        is_jalali_timestamp(text),
        timestamp_from_day_seconds(_parse_date_prefix(text), parse_time_suffix(text)),
    )


def jalali_parts(date: Column) -> tuple[Column, Column, Column]:
    """Return the date's Jalali year, month and day."""
    days = unix_date(date) + _DAYS_BEFORE_UNIX_EPOCH
    year = floor((days * _CYCLE_YEARS + 3) / _CYCLE_DAYS) + 1
    year_offset = days - _days_before_year(year)
    second_half_offset = year_offset - _FIRST_HALF_DAYS
    is_first_half = second_half_offset < 0
    month = when(is_first_half, year_offset / 31 + 1).otherwise(
        second_half_offset / 30 + 7
    )
    day = when(is_first_half, year_offset % 31).otherwise(second_half_offset % 30) + 1
    return year.cast("int"), floor(month).cast("int"), day.cast("int")


def to_jalali(date: Column) -> Column:
    """Format a date as Jalali ``yyyy-MM-dd``."""
    year, month, day = (part.cast("string") for part in jalali_parts(date))
    dash = lit("-")
    return concat(
        lpad(year, 4, "0"), dash, lpad(month, 2, "0"), dash, lpad(day, 2, "0")
    )


def month_start(date: Column) -> Column:
    """Return the first day of the date's Jalali month."""
    _, _, day = jalali_parts(date)
    return date_sub(date, day - 1)


def week_start(date: Column) -> Column:
    """Return the start of the trading week: the Saturday on or before the date."""
    return date_sub(date, dayofweek(date) % 7)


def _is_valid_date(text: Column, pattern: str) -> Column:
    is_leap_year = (substring_to_int(text, 1, 4) * 25 + 11) % _CYCLE_YEARS < 8
    return text.rlike(rf"\A{pattern}\z") & (~text.contains("-12-30") | is_leap_year)


def _parse_date_prefix(text: Column) -> Column:
    month_index = substring_to_int(text, 6, 2) - 1
    year_offset = (
        month_index * 30 + least(month_index, lit(6)) + substring_to_int(text, 9, 2) - 1
    )
    days = _days_before_year(substring_to_int(text, 1, 4)) + year_offset
    return date_from_unix_date((days - _DAYS_BEFORE_UNIX_EPOCH).cast("int"))


def _days_before_year(year: Column) -> Column:
    return floor(((year - 1) * _CYCLE_DAYS + 29) / _CYCLE_YEARS)
