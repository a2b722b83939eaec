"""Calendar expressions: dates from parts, ISO weekdays, quarters and clock fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, as the month dimension shows them.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names in ISO order, Monday = 1 .. Sunday = 7; 6 and 7 are the weekend.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND_DAYS = (6, 7)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date of three integers, or NULL when a part is NULL or the date is impossible.

    30 February, 31 April and 29 February of a common year give NULL instead
    of raising, whatever the session's ANSI setting.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def date_parts(date: Column) -> list[Column]:
    """Year, month and day of month of a date."""
    return [F.year(date), F.month(date), F.dayofmonth(date)]


def iso_weekday(date: Column) -> Column:
    """ISO day of week: Monday = 1 .. Sunday = 7."""
    return F.weekday(date) + 1


def quarter_of_month(month: Column) -> Column:
    """Calendar quarter of a month number: 1 for 1-3 .. 4 for 10-12."""
    return ((month - 1) / 3).cast("int") + 1


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of an hhmm clock value (2400 gives 1440)."""
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def valid_clock(hhmm: Column) -> Column:
    """True for 0000-2359 with minutes below 60, and for 2400 (midnight ending the day)."""
    return (
        (hhmm >= 0) & (hhmm <= 2359) & (hhmm % 100 <= 59)
    ) | (hhmm == 2400)
