"""Clocks: reading producer timestamps and measuring lags in seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or a space between them, an optional fraction of
# up to six digits, and an optional zone suffix Z, +hh:mm or -hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def event_time(text: Column | str) -> Column:
    """Producer time read from ISO-8601 text as a UTC timestamp; NULL when the text is not of that form.

    Text without a zone is taken as UTC, whatever the session's time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    normalised = F.regexp_replace(c, " ", "T")
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(F.when(c.rlike(ZONE), normalised).otherwise(F.concat(normalised, F.lit("Z")))))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as DOUBLE."""
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def utc_day(ts: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The beginning of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(micros(ts) - F.pmod(micros(ts), F.lit(3_600_000_000)))
