"""Parsing of the timestamp text that arrives in the raw extracts.

Accepted forms are ``YYYY-MM-DD HH:MM:SS`` (a space or ``T`` between the date and
the time, optionally with a fraction) and a bare ``YYYY-MM-DD`` meaning midnight.
The text must name a real calendar time; nothing is trimmed.  Everything else,
including empty text, ``0000-00-00 00:00:00`` and day-first dates, gives NULL.
The result is a ``timestamp_ntz`` (local wall clock, no zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of timestamp text that the extracts may legally contain.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse timestamp text to ``timestamp_ntz``; invalid text gives NULL."""
    s = _col(text)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_failed(text: Column | str) -> Column:
    """True when non-NULL text does not parse; false for NULL input."""
    s = _col(text)
    return s.isNotNull() & parse_timestamp(s).isNull()


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later`` (bigint)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("long")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated towards zero (bigint)."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def date_key(ts: Column | str) -> Column:
    """``year * 10000 + month * 100 + day`` of a timestamp or date, as int."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")
