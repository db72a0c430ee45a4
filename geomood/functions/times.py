"""Time parsing and printing.

All printing is done in UTC whatever the session time zone, by shifting the
instant to UTC wall-clock time before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed layout ``EEE MMM dd HH:mm:ss +0000 yyyy``.  Spark refuses ``EEE`` in
# parse patterns, so the weekday is checked by a regular expression and the
# rest is parsed after it.
_FEED_TIME = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
              r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"\d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")

# ISO-8601 instant: date, time, optional fraction and a zone designator.
_ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|[+-]\d{2}:\d{2})$")

ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_feed_time(col: Column | str) -> Column:
    """``created_at`` of a status as a timestamp; null when it does not match."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(F.substring(c, 5, 1 << 20),
                                F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(_FEED_TIME), parsed)


def parse_iso_instant(col: Column | str) -> Column:
    """An ISO-8601 instant with its zone designator; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_INSTANT), c.try_cast("timestamp"))


def to_utc_wallclock(ts: Column) -> Column:
    """Shift an instant so that the session zone renders its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def iso_millis(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; null for a null instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(to_utc_wallclock(c), ISO_MILLIS_PATTERN)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(to_utc_wallclock(c))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(F.date_trunc("hour", to_utc_wallclock(c)),
                                F.current_timezone())


def parse_day(col: Column | str) -> Column:
    """A ``year-month-day`` date whose month and day may be unpadded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"),
                  F.try_to_date(c, "yyyy-M-d"))
