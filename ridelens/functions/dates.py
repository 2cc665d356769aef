"""Dates held as text, and calendar arithmetic on parsed dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: day-first with one- or two-digit day and month, and ISO.
DAY_FIRST = "d-M-yyyy"
ISO = "yyyy-MM-dd"
# The exact text shapes of those forms; a date pattern alone would also take
# padded or signed numbers.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_HOUR = 3_600_000_000


def parse_day(text: Column | str) -> Column:
    """Day-first ``d-m-yyyy`` or ISO ``yyyy-mm-dd`` text as a date.

    Anything else, impossible dates such as 31-02-2024 included, gives NULL
    instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    day_first = F.when(col.rlike(DAY_FIRST_SHAPE), F.try_to_date(col, DAY_FIRST))
    iso = F.when(col.rlike(ISO_SHAPE), F.try_to_date(col, ISO))
    return F.coalesce(day_first, iso)


def month_start(day: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(day, "month")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday, NULL for a NULL date."""
    return F.weekday(day) >= 5


def is_weekday(day: Column) -> Column:
    """True Monday to Friday, NULL for a NULL date."""
    return F.weekday(day) < 5


def day_type_of(day: Column) -> Column:
    """``Weekend`` or ``Weekday``, as the calendar labels days."""
    return F.when(is_weekend(day), F.lit("Weekend")).when(is_weekday(day), F.lit("Weekday"))


def month_label(day: Column) -> Column:
    """Full month name and year, e.g. ``January 2024``."""
    return F.date_format(day, "MMMM yyyy")


def as_date_literal(value: str | dt.date | Column) -> Column:
    """A date parameter as a Column: a Column, a date or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def lag_micros(arrived: Column, day: Column) -> Column:
    """Microseconds from midnight starting ``day`` to the ``arrived`` timestamp."""
    midnight = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    return F.timestamp_diff("MICROSECOND", midnight, arrived)
