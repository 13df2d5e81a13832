"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column

REFERENCE_SUNDAY = date(1970, 1, 4)
ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Valid values for each timestamp field. A failed cast incurs the cost of an exception, so input is validated first.
TIME_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"0[1-9]|1[0-2]",
    "dd": r"0[1-9]|[12]\d|3[01]",
    "HH": r"[01]\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
TIME_FIELD_REGEX = re.compile("|".join(TIME_FIELD_PATTERNS))

# Month names for folders and titles. Hardcoded because Python's month names depend on the system locale.
MONTH_NAMES = "January February March April May June July August September October November December".split()


def midnight(day: date | Column) -> Column:
    """Return 00:00 on the given date as ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def to_ntz_literal(time: date | Column | None) -> Column:
    """Convert a date, datetime or null to ``timestamp_ntz``. ``F.lit`` alone would apply the system time zone."""
    return F.lit(time.isoformat() if isinstance(time, date) else time).cast(
        "timestamp_ntz"
    )


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval that can be added to a timestamp or compared with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time, "month")


def month_number(time: ColumnOrName) -> Column:
    """Return a sequential month index that increases by one each month."""
    return F.year(time) * 12 + F.month(time)


def date_sequence(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, spaced ``step`` days apart."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step)),
        F.date_from_unix_date,
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar day boundaries from ``start`` to ``end``. The result is negative if ``end`` is on an earlier date."""
    return F.datediff(end, start)


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count week boundaries from ``start`` to ``end``: Saturday to Sunday is 1, Sunday to Saturday is 0."""
    return _week_number(end) - _week_number(start)


def week_start(time: ColumnOrName) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return F.date_add(F.lit(REFERENCE_SUNDAY), _week_number(time) * 7)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a sort key that orders ``time`` descending, for mixing sort directions within one struct."""
    return midnight(REFERENCE_SUNDAY) - as_column(time).cast("timestamp_ntz")


def reverse_time(time: ColumnOrName) -> Column:
    """Map timestamps into reverse order, so that a backward as-of lookup finds the next event instead of the previous one."""
    return midnight(REFERENCE_SUNDAY) + descending_time_key(time)


def format_month(month: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """Format the month of a date or timestamp as a string, using English month names."""
    return F.date_format(month_of(month), pattern)


def parse_time(text: ColumnOrName, time_format: str = ISO_TIME_FORMAT) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null unless it is valid and matches the format exactly.

    Fields must be zero-padded, and whitespace is not trimmed. The format requires yyyy, MM and dd.
    HH, mm and ss are optional and default to 0.
    """
    fields = TIME_FIELD_REGEX.findall(time_format)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"The format {time_format!r} lacks one of yyyy, MM and dd.")
    pattern = TIME_FIELD_REGEX.sub(
        lambda field: f"({TIME_FIELD_PATTERNS[field[0]]})", re.escape(time_format)
    )
    iso_replacement = TIME_FIELD_REGEX.sub(
        lambda field: f"${fields.index(field[0]) + 1}" if field[0] in fields else "00",
        ISO_TIME_FORMAT,
    )
    text = as_column(text)
    matches_format = (F.octet_length(text) == len(time_format.encode())) & text.rlike(
        rf"\A{pattern}\z"
    )
    iso_text = (
        text
        if time_format == ISO_TIME_FORMAT
        else F.regexp_replace(text, pattern, iso_replacement)
    )
    return F.when(matches_format, iso_text).try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and matches ``yyyy-MM-dd`` exactly."""
    return parse_time(text, "yyyy-MM-dd").cast("date")


class Cutoff(Enum):
    """The month-end cutoff for including records in a cohort."""

    BEFORE_LAST_DAY = "before 00:00 of the last day"
    LAST_MIDNIGHT = "through 00:00 of the last day"
    WHOLE_MONTH = "through the end of the last day"

    def admits(self, time: ColumnOrName) -> Column:
        """Check whether ``time`` is within the cutoff for its month."""
        time = as_column(time)
        if self is Cutoff.WHOLE_MONTH:
            return time.isNotNull()
        last_day = midnight(F.last_day(time))
        return time < last_day if self is Cutoff.BEFORE_LAST_DAY else time <= last_day

    def closing_month(self, time: ColumnOrName) -> Column:
        """Return the month of ``time``, or the next month if it is past the cutoff."""
        month = month_of(time)
        return F.when(self.admits(time), month).otherwise(F.add_months(month, 1))


def _week_number(time: ColumnOrName) -> Column:
    return F.floor(F.datediff(time, F.lit(REFERENCE_SUNDAY)) / 7).cast("int")
