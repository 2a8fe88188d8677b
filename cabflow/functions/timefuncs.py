"""Time expressions on wall-clock (``timestamp_ntz``) trip times.

Everything here is independent of the session time zone: trip times carry no zone, and a
report must not change when the cluster's zone does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text; folds to a constant."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(ts: str | Column, year: int) -> Column:
    """True when ``ts`` falls in calendar ``year``.

    Written as a half-open range rather than ``year(ts) = n`` so that Parquet scans can skip
    row groups by their min/max statistics.
    """
    c = _col(ts)
    return (c >= ntz(f"{year:04d}-01-01 00:00:00")) & (c < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def in_month(ts: str | Column, year: int, month: int) -> Column:
    """True when ``ts`` falls in the given month; a pushable half-open range."""
    nyear, nmonth = (year + 1, 1) if month == 12 else (year, month + 1)
    c = _col(ts)
    return ((c >= ntz(f"{year:04d}-{month:02d}-01 00:00:00"))
            & (c < ntz(f"{nyear:04d}-{nmonth:02d}-01 00:00:00")))


def trip_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole seconds from pickup to drop-off; negative when the drop-off comes first."""
    return F.timestamp_diff("SECOND", _col(pickup), _col(dropoff))


def trip_hours(pickup: str | Column, dropoff: str | Column) -> Column:
    """Trip duration in hours as a double: seconds / 3600. May be negative."""
    return trip_seconds(pickup, dropoff) / F.lit(3600.0)


def pickup_month(ts: str | Column) -> Column:
    """Month number 1-12 of a wall-clock time, ignoring the year."""
    return F.month(_col(ts))


def pickup_hour(ts: str | Column) -> Column:
    """Hour 0-23 of a wall-clock time."""
    return F.hour(_col(ts))


def day_label(ts: str | Column) -> Column:
    """The wall-clock calendar date as ``yyyy-MM-dd`` text."""
    return F.to_date(_col(ts)).cast("string")


def month_name(ts: str | Column) -> Column:
    """English three-letter month name, such as ``Jun``."""
    return F.monthname(_col(ts))


def timestamp_text(ts: str | Column) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock."""
    return _col(ts).cast("timestamp_ntz").cast("string")


def parse_timestamp(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text into a wall-clock time; text that does not match the pattern gives null.

    Use ``HH`` for a 24-hour clock: ``hh`` without an AM/PM marker rejects hours 00 and 13-23.
    The text is read as UTC and counted from the epoch, so the session's zone plays no part and
    hours that a daylight-saving jump skips there stay as they are.
    """
    utc = F.try_to_timestamp(F.concat(_col(text), F.lit(" +00:00")), F.lit(pattern + " xxx"))
    seconds = (F.unix_micros(utc) / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def reformat_timestamp(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text with ``pattern`` and print it back in the standard 24-hour form."""
    return timestamp_text(parse_timestamp(text, pattern))
