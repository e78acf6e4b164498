"""Timestamp column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
The session time zone is UTC (see ``lanewise.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted timestamp shape; anything else (other layouts, ISO with 'T'/'Z', empty
# strings, impossible dates such as 0000-00-00) becomes NULL.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
TS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

SECONDS_PER_DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ts(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly; other shapes and impossible dates give NULL.

    A cast is faster than a parser with a format. It would ignore white space around the time, so the length is checked too
    (the pattern's end allows a line break).
    """
    c = _c(col)
    return F.when((F.length(c) == TS_LENGTH) & c.rlike(TS_PATTERN), c.try_cast("timestamp"))


def parse_day(col) -> Column:
    """Parse ``yyyy-MM-dd`` to a timestamp at 00:00; other shapes give NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def whole_days(later, earlier) -> Column:
    """Whole days between two timestamps, rounded toward minus infinity (-2 h gives -1)."""
    secs = F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def fractional_days(later, earlier) -> Column:
    """Exact difference in days as a double."""
    return (F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))) / F.lit(float(SECONDS_PER_DAY))


def week_end(col) -> Column:
    """Sunday that closes the Monday..Sunday week holding the timestamp (or date)."""
    return F.next_day(F.date_sub(F.to_date(_c(col)), 1), "Sun")


def month_label(col) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")
